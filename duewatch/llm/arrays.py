"""Task-local helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each row, or 0 for an empty row. Booleans count as 0 or 1."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(
        values, offsets[nonempty_rows], dtype=sums.dtype
    )
    return sums


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first position and every position where any column changes value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true inside any of the half-open spans."""
    boundaries = np.column_stack(merge_spans(starts, ends)).ravel()
    lengths = np.diff(boundaries, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def spans_by_row(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return each row's maximal runs of true values as row-relative `start` and exclusive `end`."""
    is_run_start = flag_run_starts(mask)
    is_run_start[offsets[offsets < len(mask)]] = True
    runs = run_offsets(is_run_start)
    is_set = mask[runs[:-1]]
    starts, ends = runs[:-1][is_set], runs[1:][is_set]
    span_offsets = np.searchsorted(starts, offsets)
    row_starts = offsets[row_indices(span_offsets)]
    return list_array(
        struct_array(start=starts - row_starts, end=ends - row_starts), span_offsets
    )


def list_array(values: ArrayLike, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: ArrayLike) -> pa.StructArray:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack a ragged array into a binary column to avoid per-element serialization in Spark."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and offsets. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


class StringIdMapper:
    """Assigns integer IDs to strings in first-seen order, consistently across batches."""

    def __init__(self) -> None:
        self._numbers: dict[str, int] = defaultdict()

    def number(
        self, rows: Iterable[Sequence[str]]
    ) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Return the flattened string IDs, the row offsets and the previously unseen strings."""
        num_known = len(self._numbers)
        self._numbers.default_factory = count(num_known).__next__
        ids = [
            np.fromiter(map(self._numbers.__getitem__, row), int, len(row))
            for row in rows
        ]
        offsets = sizes_to_offsets([len(row) for row in ids])
        new_strings = list(islice(self._numbers, num_known, None))
        return np.concatenate([np.empty(0, int), *ids]), offsets, new_strings
