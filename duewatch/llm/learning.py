"""Sparse feature matrices and a gradient descent optimiser for training small models."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from duewatch.llm import arrays

SPARSE_TYPE = "struct<slots: array<int>, values: array<float>>"


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format.

    The column indices (`slots`) and `values` of row `r` both start at `offsets[r]`.
    """

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> Self:
        num_rows, num_cols = matrix.shape
        return cls(
            np.tile(np.arange(num_cols), num_rows),
            matrix.ravel(),
            np.arange(num_rows + 1) * num_cols,
        )

    @classmethod
    def from_sets(cls, rows: Sequence[Iterable[int]]) -> Self:
        """Build a multi-hot matrix from each row's column indices."""
        indices = np.fromiter((index for row in rows for index in row), np.int32)
        return cls(
            indices,
            np.ones(len(indices)),
            arrays.sizes_to_offsets([len(row) for row in rows]),
        )

    @classmethod
    def from_arrow(cls, column: pa.StructArray) -> Self:
        indices, values = column.flatten()
        offsets = arrays.sizes_to_offsets(indices.value_lengths().to_numpy())
        return cls(
            indices.flatten().to_numpy().astype(int),
            values.flatten().to_numpy(),
            offsets,
        )

    def to_arrow(self) -> pa.StructArray:
        """Convert to an Arrow array with one `SPARSE_TYPE` struct per row."""
        return arrays.struct_array(
            slots=arrays.list_array(self.slots.astype(np.int32), self.offsets),
            values=arrays.list_array(self.values.astype(np.float32), self.offsets),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, row_indices: np.ndarray) -> Self:
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entries = arrays.ranges(self.offsets[row_indices], sizes)
        return type(self)(
            self.slots[entries], self.values[entries], arrays.sizes_to_offsets(sizes)
        )

    def squared(self) -> Self:
        return type(self)(self.slots, self.values**2, self.offsets)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return arrays.row_sums(weights[self.slots] * self.values, self.offsets)

    def transposed_dot(self, row_weights: np.ndarray, num_cols: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one weight per original row."""
        entry_weights = np.repeat(row_weights, np.diff(self.offsets))
        return np.bincount(self.slots, entry_weights * self.values, num_cols)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimise_with_adam(
    initial_params: np.ndarray,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    steps: int,
    rate: float,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero.

    Epsilon is large so that a feature seen in one example gets smaller updates than a common one.
    """
    params = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        step_size = rate * (1 - (step - 1) / steps) / (1 - 0.9**step)
        params -= (
            step_size
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
    return params
