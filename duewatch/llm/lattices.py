"""Lattices for summing over all subword segmentations of words without enumerating them."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from duewatch.llm import arrays
from duewatch.llm.vocabulary import TokenFinder


class Lattice:
    """A graph with a node per byte boundary and an edge per token (`piece`) matched in a `word`.

    Each word is prefixed with a space. Traversal is vectorised across words and advances one byte
    position at a time.
    """

    def __init__(self, token_finder: TokenFinder, words: Sequence[str]):
        offsets, *matches = token_finder.find([f" {word}" for word in words])
        tails, heads, token_ids = (column.astype(np.int64) for column in matches)
        word_ids = arrays.row_indices(offsets)[heads]
        depths = (heads - offsets[word_ids]).astype(np.int16)
        order = np.argsort(depths, kind="stable")
        self.piece = token_ids[order]
        self.word = word_ids[order]
        self._tail = tails[order]
        self._head = heads[order]
        self._nodes = offsets[-1]
        self._last = offsets[1:] - 1
        level_offsets = arrays.run_offsets(arrays.flag_run_starts(depths[order]))
        self._levels = [slice(start, end) for start, end in pairwise(level_offsets)]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations.

        `log_probs` holds a log probability for each edge, optionally with one column per model.
        """
        return self._forward(log_probs)[self._last]

    def posteriors(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability given its word, using forward-backward."""
        forward = self._forward(log_probs)
        edge_posteriors = np.exp(forward[self._tail] + log_probs - forward[self._head])
        node_posteriors = np.zeros(self._nodes)
        node_posteriors[self._last] = 1
        for edges in reversed(self._levels):
            edge_posteriors[edges] *= node_posteriors[self._head[edges]]
            node_posteriors[self._tail[edges]] += edge_posteriors[edges]
        return edge_posteriors

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each node's forward log probability over all paths from the start of its word."""
        forward = np.zeros((self._nodes, *log_probs.shape[1:]))
        for edges in self._levels:
            heads = self._head[edges]
            offsets = arrays.run_offsets(arrays.flag_run_starts(heads))
            path_scores = forward.take(self._tail[edges], axis=0) + log_probs[edges]
            max_scores = np.maximum.reduceat(path_scores, offsets[:-1])
            scaled_probs = np.exp(
                path_scores - max_scores.repeat(np.diff(offsets), axis=0),
                dtype=np.float32,
            )
            forward[heads[offsets[:-1]]] = max_scores + np.log(
                np.add.reduceat(scaled_probs, offsets[:-1])
            )
        return forward
