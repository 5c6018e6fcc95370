"""Public byte-level vocabularies, read from rank files with one base64 token and rank per line."""

import os
from base64 import b64decode
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np

from duewatch.llm.arrays import sizes_to_offsets

ENGLISH = "byte_bpe_50k.tiktoken"
MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"

# Separates text pieces. It is outside the byte range, so no token can match across it.
_PIECE_SEPARATOR = chr(256)


def read_vocabulary(name: str = ENGLISH, folder: str | None = None) -> list[bytes]:
    """Read the tokens of a rank file in rank order. `folder` defaults to `$TOKENIZER_DIR`."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    lines = Path(folder, name).read_bytes().splitlines()
    by_rank = {
        int(rank): b64decode(token)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    if by_rank.keys() != set(range(len(by_rank))):
        raise ValueError(f"the ranks in {name} don't run from 0 without gaps")
    if sum(len(token) == 1 for token in set(by_rank.values())) != 256:
        raise ValueError(f"{name} lacks a token for some byte")
    return [by_rank[rank] for rank in range(len(by_rank))]


class TokenFinder:
    """Finds all token matches in text pieces using a lazily built Aho-Corasick automaton.

    The automaton operates on characters, so bytes are decoded as Latin-1.
    """

    def __init__(self, tokens: Sequence[bytes]):
        self._tokens = tokens

    def find(
        self, pieces: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the piece offsets and the start, end and rank of each match, ordered by end.

        Positions are UTF-8 byte offsets across all pieces, counting one separator after each piece.
        """
        latin1_pieces = [piece.encode().decode("latin-1") for piece in pieces]
        matches = chain.from_iterable(
            self._automaton.iter(_PIECE_SEPARATOR.join(latin1_pieces))
        )
        last_indices, ranks = np.fromiter(matches, np.int32).reshape(-1, 2).T
        offsets = sizes_to_offsets(np.fromiter(map(len, latin1_pieces), np.int64) + 1)
        return offsets, last_indices + 1 - self.lengths[ranks], last_indices + 1, ranks

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each token in bytes."""
        return np.fromiter(map(len, self._tokens), np.int32)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for rank, token in enumerate(self._tokens):
            automaton.add_word(token.decode("latin-1"), rank)
        automaton.make_automaton()
        return automaton
