"""Linear-time BPE encoding that uses backtracking instead of replaying merges.

The encoding of a byte string is the unique tokenization in which every adjacent pair is compatible:
encoding the pair's bytes in isolation yields the same two tokens. The search greedily takes the
longest token compatible with the previous one and backtracks if there is none. Only one such
sequence ends at each position, so dead-end positions are never revisited.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from duewatch.llm.arrays import list_array, sizes_to_offsets
from duewatch.llm.vocabulary import TokenFinder

_NONE = -1
# Prime size of the direct-mapped pair compatibility cache. A collision evicts the older pair.
_PAIR_CACHE_SIZE = 2_097_143


class BacktrackingEncoder:
    """Encodes pre-tokenized pieces using `vocab`, a sequence of tokens in rank order."""

    def __init__(self, vocab: Sequence[bytes]):
        self._tokens = vocab
        self._finder = TokenFinder(vocab)
        self._ranks = {token: rank for rank, token in enumerate(vocab)}
        self._shorter = np.array([self._longest_prefix(token) for token in vocab])
        self._halves: dict[int, list[int]] = {}
        self._pairs = np.full(_PAIR_CACHE_SIZE, _NONE)
        self._verdicts = np.zeros(_PAIR_CACHE_SIZE, bool)

    def encode(self, pieces: Sequence[str]) -> pa.ListArray:
        """Return the token IDs of each piece. The search is vectorized across all pieces."""
        offsets, starts, _, matches = self._finder.find(pieces)
        lengths = self._finder.lengths
        longest_match = np.full(offsets[-1], _NONE)
        # Among matches with the same start, the longest comes last and overwrites the others.
        longest_match[starts] = matches
        token_ending_at = np.full(offsets[-1], _NONE)
        dead_end = np.zeros(offsets[-1], bool)

        position = offsets[:-1]
        token = longest_match[position]
        while (is_active := token != _NONE).any():
            position = position[is_active]
            token = token[is_active]
            token_end = position + lengths[token]
            is_valid = ~dead_end[token_end] & self._compatible(
                token_ending_at[position], token
            )
            token_ending_at[token_end[is_valid]] = token[is_valid]
            position = np.where(is_valid, token_end, position)
            token = np.where(is_valid, longest_match[token_end], self._shorter[token])
            backtrack = np.flatnonzero(~is_valid & (token == _NONE))
            while len(backtrack):
                prev_token = token_ending_at[position[backtrack]]
                dead_end[position[backtrack]], token_ending_at[position[backtrack]] = (
                    True,
                    _NONE,
                )
                position[backtrack] -= lengths[prev_token]
                token[backtrack] = self._shorter[prev_token]
                backtrack = backtrack[token[backtrack] == _NONE]
        is_end = token_ending_at != _NONE
        return list_array(
            token_ending_at[is_end].astype(np.int32), sizes_to_offsets(is_end)[offsets]
        )

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each right token can follow its left token. Any token can start a piece."""
        pairs = left * len(self._tokens) + right
        slots = pairs % _PAIR_CACHE_SIZE
        is_first = left == _NONE
        is_compatible = self._verdicts[slots]
        if (is_cache_miss := (self._pairs[slots] != pairs) & ~is_first).any():
            new_pairs, inverse = np.unique_inverse(pairs[is_cache_miss])
            results = [
                self._stay_apart(*divmod(pair, len(self._tokens)))
                for pair in new_pairs.tolist()
            ]
            is_compatible[is_cache_miss] = np.array(results)[inverse]
            slots, first = np.unique(new_pairs % _PAIR_CACHE_SIZE, return_index=True)
            self._pairs[slots], self._verdicts[slots] = (
                new_pairs[first],
                np.array(results)[first],
            )
        return is_compatible | is_first

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether encoding the concatenated bytes of two tokens yields the same two tokens.

        Merges at their shared boundary are undone in reverse order. The pair is incompatible if
        two subtokens would have merged across the boundary before either merged within its token.
        """
        next_merge_rank = len(self._tokens)
        while True:
            left_bytes = self._tokens[left]
            right_bytes = self._tokens[right]
            if (
                self._ranks.get(left_bytes + right_bytes, next_merge_rank)
                < next_merge_rank
            ):
                return False
            if len(left_bytes) > 1 and (left > right or len(right_bytes) == 1):
                next_merge_rank = left
                left = self._last_merge(left)[1]
            elif len(right_bytes) > 1:
                # Rank ties go to the leftmost merge, which is the one across the boundary.
                next_merge_rank = right + 1
                right = self._last_merge(right)[0]
            else:
                return True

    def _last_merge(self, token: int) -> list[int]:
        """Return the two tokens that merge to form a multi-byte token."""
        if token not in self._halves:
            parts = [bytes([byte]) for byte in self._tokens[token]]
            while len(parts) > 2:
                ranks = [
                    self._ranks.get(left + right, token)
                    for left, right in pairwise(parts)
                ]
                merge_idx = ranks.index(min(ranks))
                if ranks[merge_idx] >= token:
                    raise ValueError(
                        f"token {token} doesn't arise from merges of earlier tokens"
                    )
                parts[merge_idx : merge_idx + 2] = [
                    parts[merge_idx] + parts[merge_idx + 1]
                ]
            self._halves[token] = [self._ranks[part] for part in parts]
        return self._halves[token]

    def _longest_prefix(self, token: bytes) -> int:
        for length in range(len(token) - 1, 0, -1):
            if token[:length] in self._ranks:
                return self._ranks[token[:length]]
        return _NONE
