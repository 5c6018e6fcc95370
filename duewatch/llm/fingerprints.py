"""Sliding-window hashes and minimizers over bytes or words."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from duewatch.llm.arrays import flag_run_starts, spans_to_mask, run_offsets

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Windows hashed per batch, chosen so that the working set fits in the CPU cache.
_WINDOW_BATCH_SIZE = 16_000


def mix(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit values using SplitMix64."""
    mixed = values.astype(np.uint64) + _GOLDEN_RATIO_64
    for multiplier in _MULTIPLIERS:
        mixed ^= mixed >> 30
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of `width` symbols."""
    return _sliding_reduce(
        symbols.astype(np.uint64) * _GOLDEN_RATIO_64, width, _combine_hashes
    )


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions whose window of `width` symbols fits within one text."""
    fits = np.diff(offsets) >= width
    return spans_to_mask(offsets[:-1][fits], offsets[1:][fits] - width + 1, offsets[-1])


@dataclass(frozen=True)
class MinimizerRuns:
    """Runs of `size` consecutive windows from `start` that share a minimizer (`anchor`).

    A window's minimizer is the smallest hash among its k-grams, where k is half the window width
    (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003). Equal windows have equal minimizers,
    so a run whose minimizer occurs only once in the corpus cannot contain a duplicate window.
    """

    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    anchored_twice: np.ndarray

    def occurrences(self) -> np.ndarray:
        """Return each run's minimizer, followed by the minimizers that repeat within their run."""
        return np.concatenate([self.anchor, self.anchor[self.anchored_twice]])


def find_minimizer_runs(
    symbols: np.ndarray, offsets: np.ndarray, width: int
) -> MinimizerRuns:
    """Assign each window of `width` symbols that fits within one text to exactly one run."""
    k = (width + 1) // 2
    is_window = window_starts(offsets, width)
    batches = [
        tuple(np.empty(0, dtype) for dtype in (np.int64, np.int64, np.uint64, bool))
    ]
    for batch_start in range(0, len(symbols) - width + 1, _WINDOW_BATCH_SIZE):
        hashes = window_hashes(
            symbols[batch_start : batch_start + _WINDOW_BATCH_SIZE + width - 1], k
        )
        minimizers = _sliding_reduce(hashes, width - k + 1, np.minimum)
        valid = is_window[batch_start : batch_start + len(minimizers)]
        is_start = flag_run_starts(minimizers, valid)
        runs = run_offsets(is_start)
        repeated = np.logical_or.reduceat(
            (hashes[width - k :] == minimizers) & ~is_start, runs[:-1]
        )
        keep = valid[runs[:-1]]
        run_starts = runs[:-1][keep]
        batches.append(
            (
                batch_start + run_starts,
                np.diff(runs)[keep],
                minimizers[run_starts],
                repeated[keep],
            )
        )
    start, size, minimizers, repeated = map(np.concatenate, zip(*batches))
    return MinimizerRuns(start, size, mix(minimizers), repeated)


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * _MULTIPLIERS[0]
    combined += right
    combined ^= combined >> 29
    return combined


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly doubling the reduced span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values
