"""A second-order factorisation machine (Rendle, "Factorization machines", ICDM 2010)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from duewatch.llm.learning import SparseRows, minimise_with_adam, sigmoid

_BATCH_ROWS = 128


@dataclass(frozen=True)
class FactorisationMachine:
    """Row 0 of `parameters` holds the linear weights; the other rows hold the latent factors.

    The interaction weight of two features is the inner product of their factors.
    """

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        targets: np.ndarray,
        n_features: int,
        rank: int = 8,
        steps: int = 250,
        l2_strength: float = 0.4,
    ) -> Self:
        """Minimise the logistic loss for targets in [0, 1]. Empty input gives all-zero logits.

        `l2_strength` is relative to the summed loss, so its effect decreases with more rows.
        """
        if not len(rows):
            return cls(np.zeros((rank + 1, n_features)))
        rng = np.random.default_rng(0)
        penalty = l2_strength / len(rows)

        def gradient(parameters: np.ndarray) -> np.ndarray:
            batch = rng.integers(len(rows), size=_BATCH_ROWS)
            return (
                cls(parameters).gradient(rows.take(batch), targets[batch])
                + penalty * parameters
            )

        return cls(
            minimise_with_adam(
                rng.normal(0, 0.01, (rank + 1, n_features)), gradient, steps, rate=0.05
            )
        )

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return each row's linear term plus all of its pairwise feature interactions.

        Per factor, the interactions equal half the difference between the squared sum and the sum
        of squares, so the running time is linear in the number of features.
        """
        return self._logits(rows, self._sums(rows))

    def gradient(self, rows: SparseRows, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss with respect to the parameters."""
        n_features = self.parameters.shape[1]
        sums = self._sums(rows)
        error = (sigmoid(self._logits(rows, sums)) - targets) / len(rows)
        grad = np.array(
            [rows.transposed_dot(error * total, n_features) for total in (1, *sums[1:])]
        )
        grad[1:] -= self.parameters[1:] * rows.squared().transposed_dot(
            error, n_features
        )
        return grad

    def _sums(self, rows: SparseRows) -> np.ndarray:
        return np.array([rows.dot(weights) for weights in self.parameters])

    def _logits(self, rows: SparseRows, sums: np.ndarray) -> np.ndarray:
        sum_of_squares = rows.squared().dot((self.parameters[1:] ** 2).sum(axis=0))
        return sums[0] + ((sums[1:] ** 2).sum(axis=0) - sum_of_squares) / 2
