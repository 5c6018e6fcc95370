"""A linear-chain conditional random field that labels items as content (1) or boilerplate (0).

See Lafferty, McCallum and Pereira, "Conditional random fields", ICML 2001. Training supports
partially labelled chains, as in Tsuboi et al., "Training conditional random fields using
incomplete annotations", COLING 2008.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.llm import arrays
from duewatch.llm.learning import SPARSE_TYPE, SparseRows, minimise_with_adam

BOILERPLATE, CONTENT, UNLABELLED = 0, 1, -1
EXAMPLES_TYPE = f"array<array<struct<features: {SPARSE_TYPE}, label: int>>>"

# Chains are split into chunks of this length to bound the size of a training example.
_CHUNK_LENGTH = 48
_LOG_ZERO = -1e4


@dataclass(frozen=True)
class Chains:
    """A batch of sequences: the `features` of all items and the start `offsets` of each chain."""

    features: SparseRows
    offsets: np.ndarray

    def examples(self, labels: np.ndarray) -> pa.ListArray:
        """Split each chain into chunks of labelled items, returned as `EXAMPLES_TYPE`."""
        items = arrays.struct_array(
            features=self.features.to_arrow(), label=labels.astype("i4")
        )
        positions = (
            np.arange(len(labels)) - self.offsets[arrays.row_indices(self.offsets)]
        )
        chunk_offsets = arrays.run_offsets(positions % _CHUNK_LENGTH == 0)
        chain_offsets = np.searchsorted(chunk_offsets, self.offsets)
        return arrays.list_array(arrays.list_array(items, chunk_offsets), chain_offsets)


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: `weights` score an item as content; `transitions[a, b]` scores `a` to `b`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        chains: Chains,
        labels: np.ndarray,
        n_features: int,
        penalty: float = 1e-4,
        steps: int = 60,
    ) -> Self:
        """Maximise the likelihood of the known labels, with L2 regularisation set by `penalty`."""
        allowed = np.column_stack([labels != CONTENT, labels != BOILERPLATE])
        n_labelled = max(np.count_nonzero(labels != UNLABELLED), 1)

        def gradient(parameters: np.ndarray) -> np.ndarray:
            model = cls(parameters[:n_features], parameters[n_features:].reshape(2, 2))
            count_diff = model.expectations(chains) - model.expectations(
                chains, allowed
            )
            return count_diff / n_labelled + penalty * parameters

        fitted = minimise_with_adam(np.zeros(n_features + 4), gradient, steps, rate=0.5)
        return cls(fitted[:n_features], fitted[n_features:].reshape(2, 2))

    @classmethod
    def fit_examples(
        cls, examples: DataFrame, n_features: int, max_chunks: int, **fit_kwargs
    ) -> Self:
        """Fit on at most `max_chunks` chunks of a single-column DataFrame of `Chains.examples`."""
        chunks = examples.toDF("pieces").select(
            F.explode_outer("pieces").alias("piece")
        )
        sample = chunks.orderBy(F.isnull("piece"), F.xxhash64("piece")).limit(
            max_chunks
        )
        column = sample.toArrow()["piece"].combine_chunks().drop_null()
        features, labels = column.flatten().flatten()
        offsets = arrays.sizes_to_offsets(column.value_lengths().to_numpy())
        chains = Chains(SparseRows.from_arrow(features), offsets)
        return cls.fit(chains, labels.to_numpy(), n_features, **fit_kwargs)

    def expectations(
        self, chains: Chains, allowed: np.ndarray | bool = True
    ) -> np.ndarray:
        """Compute expected feature and transition counts over the `allowed` labellings.

        Uses the forward-backward algorithm, with each step vectorised across all chains.
        """
        scores = chains.features.dot(self.weights)
        emission = np.where(
            allowed, np.column_stack([np.zeros_like(scores), scores]), _LOG_ZERO
        )
        emission = np.exp(emission - np.maximum(emission[:, :1], emission[:, 1:]))
        transition = np.exp(self.transitions)
        starts = chains.offsets[:-1]
        sizes = np.diff(chains.offsets)
        steps = [starts[sizes > step] + step for step in range(1, sizes.max(initial=0))]

        forward = _normalise(emission)
        backward = np.ones_like(emission)
        pair_counts = np.zeros((2, 2))
        for items in steps:
            forward[items] = _normalise(
                forward[items - 1] @ transition * emission[items]
            )
        for items in reversed(steps):
            prev_fwd = forward[items - 1]
            weighted_bwd = emission[items] * backward[items]
            prev_bwd = weighted_bwd @ transition.T
            backward[items - 1] = _normalise(prev_bwd)
            pair_counts += transition * (
                prev_fwd.T @ (weighted_bwd / _row_totals(prev_fwd * prev_bwd))
            )
        content_prob = _normalise(forward * backward)[:, CONTENT]
        return np.append(
            chains.features.transposed_dot(content_prob, len(self.weights)), pair_counts
        )

    def decode(self, chains: Chains) -> np.ndarray:
        """Viterbi-decode each chain and return a mask of content items. Ties resolve to content."""
        scores = chains.features.dot(self.weights).tolist()
        offsets = chains.offsets.tolist()
        paths = (
            self._viterbi(scores[start:end]) for start, end in zip(offsets, offsets[1:])
        )
        return np.fromiter((label for path in paths for label in path), bool)

    def _viterbi(self, scores: list[float]) -> list[bool]:
        if not scores:
            return []
        (out_to_out, out_to_in), (in_to_out, in_to_in) = self.transitions.tolist()
        best_out = 0.0
        best_in = scores[0]
        backpointers = []
        for score in scores[1:]:
            out_scores = (best_out + out_to_out, best_in + in_to_out)
            in_scores = (best_out + out_to_in, best_in + in_to_in)
            backpointers.append(
                (out_scores[1] >= out_scores[0], in_scores[1] >= in_scores[0])
            )
            best_out = max(out_scores)
            best_in = max(in_scores) + score
        path = [best_in >= best_out]
        for prev_labels in reversed(backpointers):
            path.append(prev_labels[path[-1]])
        return path[::-1]


def _row_totals(weights: np.ndarray) -> np.ndarray:
    return weights[:, :1] + weights[:, 1:]


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / _row_totals(weights)
