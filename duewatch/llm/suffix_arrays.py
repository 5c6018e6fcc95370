"""Build per-shard suffix arrays and longest common prefix (LCP) arrays, and merge sorted runs."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from duewatch.llm.arrays import flag_run_starts

# One sort key fits seven 9-bit symbols, each a byte or the end-of-data sentinel.
_INITIAL_DEPTH = 7
_LANE_LENGTH = 64
_COMPARED_BYTES = (8, 64, 512)
# Maximum average number of windows per byte for which windows are compared directly.
_DENSEST_COVER = 100
# Most groups split within this many leading bytes, so computing their LCP sooner is not worthwhile.
_SHALLOW = 16
# Window bytes compared per batch, sized to fit in the CPU cache.
_BATCH_BYTES = 2**17
# Sorting beats pairwise merging when the run count is above this and the mean run length below it.
_SHORT_RUN = 32


def build_sparse_suffix_array(
    data: np.ndarray, is_window_start: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the flagged suffixes by their first `width` bytes. Each must be at least that long.

    Also returns each suffix's LCP with its predecessor, capped at `width`. Heavily overlapping
    windows are selected from the full suffix array, whose cost does not depend on `width`.
    """
    if np.count_nonzero(is_window_start) * width <= _DENSEST_COVER * len(data):
        suffixes = _sort_windows(data, np.flatnonzero(is_window_start), width)
        return suffixes, _compute_window_lcp(data, suffixes, width)
    suffixes = build_suffix_array(data)
    ranks = np.flatnonzero(is_window_start[suffixes])
    lcp = build_lcp_array(data, suffixes, width)[: ranks[-1] + 1]
    return suffixes[ranks], np.minimum.reduceat(lcp, np.append(0, ranks[:-1] + 1))


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of the byte array `data`, in lexicographic order.

    Uses prefix doubling, following Larsson and Sadakane, "Faster suffix sorting" (2007). Suffixes
    with a common prefix form a group, ranked by its position in the array. Each pass sorts only
    the groups that still have ties, by the rank of the suffix `depth` bytes ahead, which doubles
    the sorted depth.
    """
    size = len(data)
    symbols = np.pad(data.astype(np.uint16) + 1, (0, _INITIAL_DEPTH))
    keys = np.zeros(size, np.int64)
    for offset in range(_INITIAL_DEPTH):
        keys <<= 9
        keys |= symbols[offset : offset + size]

    suffixes = np.arange(size, dtype=np.int32)
    unsorted = suffixes.copy()
    ranks = np.zeros(size + 1, np.int32)
    depth = _INITIAL_DEPTH
    while len(unsorted):
        order = np.argsort(keys)
        suffixes[unsorted] = members = suffixes[unsorted[order]]
        is_group_start = flag_run_starts(keys[order])
        ranks[members] = np.maximum.accumulate(
            np.where(is_group_start, unsorted + 1, 0)
        )
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        unsorted = unsorted[is_tied]
        members = members[is_tied]
        keys = ranks[members].astype(np.int64) << 32 | ranks[members + depth]
        depth *= 2
    return suffixes


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix array entry with its predecessor, capped at `limit`.

    Follows Kasai et al., "Linear-time longest-common-prefix computation" (2001). In text order,
    the LCP drops by at most one byte from one suffix to the next, so comparison resumes there.
    The text is split into short lanes that are processed together with vectorised operations.
    """
    size = len(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    padded = np.pad(data, (0, _COMPARED_BYTES[-1]))
    views = [sliding_window_view(padded, width) for width in _COMPARED_BYTES]
    lcp = np.zeros(size, np.int32)
    for offset in range(min(_LANE_LENGTH, size)):
        starts = np.arange(offset, size, _LANE_LENGTH)
        prev_starts = predecessors[starts]
        max_lcp = np.minimum(size - np.maximum(starts, prev_starts), limit)
        match_len = (
            np.maximum(lcp[starts - 1] - 1, 0)
            if offset
            else np.zeros(len(starts), np.int32)
        )
        active = np.flatnonzero(match_len < max_lcp)
        iteration = 0
        while len(active):
            view = views[min(iteration, len(views) - 1)]
            skipped = match_len[active]
            mismatches = (
                view[starts[active] + skipped] != view[prev_starts[active] + skipped]
            )
            first_mismatch = mismatches.argmax(axis=1)
            all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
            match_len[active] += np.where(all_equal, view.shape[1], first_mismatch)
            active = active[all_equal & (match_len[active] < max_lcp[active])]
            iteration = iteration + 1
        lcp[starts] = np.minimum(match_len, max_lcp)
    return lcp[suffixes]


def merge_runs(runs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of distinct strings by binary search.

    Returns the sorted distinct strings and a mask of those that occur in more than one run.
    """
    if len(runs) == 1:
        return runs[0], np.zeros(len(runs[0]), bool)
    if len(runs) > _SHORT_RUN > sum(map(len, runs)) / len(runs):
        merged, counts = np.unique(np.concatenate(runs), return_counts=True)
        return merged, counts > 1
    left, left_is_dup = merge_runs(runs[: len(runs) // 2])
    right, right_is_dup = merge_runs(runs[len(runs) // 2 :])
    idx = np.searchsorted(left, right)
    is_new = left[np.minimum(idx, len(left) - 1)] != right
    left_is_dup[idx[~is_new]] = True
    return np.insert(left, idx[is_new], right[is_new]), np.insert(
        left_is_dup, idx[is_new], right_is_dup[is_new]
    )


def _sort_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return `starts` sorted by the `width`-byte window at each position.

    Windows with a common prefix form a group. Each pass sorts only the groups that still have
    ties, by the bytes after that prefix, and then skips ahead to the end of each group's LCP.
    """
    uint64_view, starts, unsorted = (
        _sliding_windows(data, 8).view(">u8"),
        starts.copy(),
        np.arange(len(starts)),
    )
    group_ids = np.zeros(len(starts), np.uint64)
    depth = np.zeros(len(starts), np.int64)
    while len(unsorted):
        members = starts[unsorted]
        key_bytes = (63 - int(group_ids[-1]).bit_length()) // 8
        keys = (
            group_ids << 8 * key_bytes
            | uint64_view[members + depth] >> 64 - 8 * key_bytes
        )
        order = np.argsort(keys)
        starts[unsorted] = members = members[order]
        is_group_start = flag_run_starts(keys[order])
        tied_idx = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        is_group_start = is_group_start[tied_idx]
        depth = depth[tied_idx] + key_bytes
        group_ids = np.cumsum(is_group_start, dtype=np.uint64) - 1
        if len(tied_idx) and depth.min() >= _SHALLOW:
            lcp = np.where(
                is_group_start,
                width,
                _compute_window_lcp(data, members[tied_idx], width),
            )
            depth = np.minimum.reduceat(lcp, np.flatnonzero(is_group_start))[group_ids]
        active = np.flatnonzero(depth < width)
        unsorted = unsorted[tied_idx[active]]
        group_ids = group_ids[active]
        depth = depth[active]
    return starts


def _compute_window_lcp(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the LCP length of each `width`-byte window with its predecessor."""
    windows = _sliding_windows(data, width + 1)
    batch_size = max(1, _BATCH_BYTES // width)
    lcp = np.zeros(len(starts), np.int64)
    for i in range(1, len(starts), batch_size):
        batch = (
            windows[starts[i - 1 : i + batch_size]]
            .view(np.uint8)
            .reshape(-1, width + 1)
        )
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, width] = True
        lcp[i : i + batch_size] = mismatches.argmax(axis=1)
    return lcp


def _sliding_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return the `width`-byte window at each position as one element, zero-padded past the end."""
    return np.ndarray(len(data), f"V{width}", np.pad(data, (0, width)), strides=1)
