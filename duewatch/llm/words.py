"""Word tokenization and features for batches of texts. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from duewatch.llm.arrays import (
    flag_run_starts,
    spans_to_mask,
    list_array,
    sizes_to_offsets,
    row_indices,
)
from duewatch.llm.fingerprints import mix, window_hashes, window_starts

_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: word `i` is `vocabulary[ids[i]]`; text `t` starts at `offsets[t]`."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        """Split texts into words, treating nulls as empty."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_word = ids != encoded.dictionary.index("").as_py()
        return cls(
            encoded.dictionary,
            ids[is_word],
            sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocabulary_bytes = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxh3_64_intdigest, vocabulary_bytes), np.uint64)[
            self.ids
        ]

    def joined(self, selection: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Split the selected words into rows at `offsets` and join each row with spaces."""
        return pc.binary_join(
            list_array(self.vocabulary.take(self.ids[selection]), offsets), " "
        )

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return self._per_word(pc.utf8_length(self.vocabulary))

    def symbols(self) -> np.ndarray:
        """Count the symbol characters (`#*$%&|<>`) in each word."""
        return self._per_word(
            pc.count_substring_regex(self.vocabulary, _SYMBOL_PATTERN)
        )

    def traits(self) -> dict[str, np.ndarray]:
        """Return language-agnostic word flags that distinguish prose from menus, markup and spam."""
        return {
            "separator": ~self._matches(r"[\pL\pN]"),
            "symbolic": self._matches(_SYMBOL_PATTERN),
            "numeric": self._matches(r"\pN"),
            "capitals": self._per_word(pc.utf8_is_upper(self.vocabulary)),
            "exclaimed": self._matches(r"!$"),
            "punctuated": self._matches(r"[.,;:?。、]$"),
            "short": self.lengths() <= 3,
            "stuttered": ~flag_run_starts(self.ids, row_indices(self.offsets)),
        }

    def in_repeated_window(self, ngram_size: int) -> np.ndarray:
        """Flag the words covered by an n-gram that occurs more than once in the same text."""
        text_ids = row_indices(self.offsets)
        starts = np.flatnonzero(window_starts(self.offsets, ngram_size))
        hashes = window_hashes(self.ids, ngram_size)[starts] + mix(text_ids[starts])
        order = np.argsort(hashes)
        starts = starts[order[_flag_duplicates(hashes[order])]]
        # Hashes only select candidates; compare word IDs to rule out collisions.
        columns = [text_ids[starts], *(self.ids[starts + i] for i in range(ngram_size))]
        order = np.lexsort(columns)
        starts = starts[order[_flag_duplicates(*(column[order] for column in columns))]]
        return spans_to_mask(starts, starts + ngram_size, len(self.ids))

    def _matches(self, pattern: str) -> np.ndarray:
        return self._per_word(pc.match_substring_regex(self.vocabulary, pattern))

    def _per_word(self, vocabulary_values: pa.Array) -> np.ndarray:
        return vocabulary_values.to_numpy(zero_copy_only=False)[self.ids]


def _flag_duplicates(*sorted_columns: np.ndarray) -> np.ndarray:
    is_first = flag_run_starts(*sorted_columns)
    return ~(is_first & np.roll(is_first, -1))
