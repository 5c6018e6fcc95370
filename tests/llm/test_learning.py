"""Tests for the CRF and the factorisation machine against brute-force reference calculations."""

from itertools import combinations, pairwise, product

import numpy as np
import pytest

from duewatch.llm.crf import BOILERPLATE, CONTENT, UNLABELLED, ChainModel, Chains
from duewatch.llm.factorisation import FactorisationMachine
from duewatch.llm.learning import SparseRows


def compute_feature_counts(features: np.ndarray, labels: tuple[int, ...]) -> np.ndarray:
    transitions = np.zeros((2, 2))
    for pair in pairwise(labels):
        transitions[pair] += 1
    return np.append(np.array(labels) @ features, transitions)


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 6, 6, 7, 11])
    features = rng.normal(size=(11, 3))
    parameters = rng.normal(size=7)
    best_labels, expected_counts = [], 0
    for chain in np.split(features, offsets[1:-1]):
        labellings = list(product([0, 1], repeat=len(chain)))
        counts = np.array(
            [compute_feature_counts(chain, labels) for labels in labellings]
        )
        weights = np.exp(counts @ parameters)
        best_labels += labellings[weights.argmax()]
        expected_counts += weights @ counts / weights.sum()

    model = ChainModel(parameters[:3], parameters[3:].reshape(2, 2))
    chains = Chains(SparseRows.from_dense(features), offsets)
    assert model.decode(chains).tolist() == best_labels
    np.testing.assert_allclose(model.expectations(chains), expected_counts)


def test_item_without_features_takes_label_of_neighbours():
    features = SparseRows.from_sets([[0], [0], [], [0], [0], [1], [1], [], [1], [1]])
    chains = Chains(features, np.array([0, 5, 10]))
    labels = np.repeat([CONTENT, BOILERPLATE], 5)
    labels[[2, 7]] = UNLABELLED
    assert (
        ChainModel.fit(chains, labels, 2).decode(chains).tolist()
        == [True] * 5 + [False] * 5
    )


def test_logits_match_explicit_pairwise_interactions():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(4, 6))
    parameters = rng.normal(size=(4, 6))
    weights, factors = parameters[0], parameters[1:].T
    pairs = list(combinations(range(6), 2))
    expected = [
        weights @ row + sum(factors[i] @ factors[j] * row[i] * row[j] for i, j in pairs)
        for row in features
    ]
    logits = FactorisationMachine(parameters).logits(SparseRows.from_dense(features))
    np.testing.assert_allclose(logits, expected)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    targets = np.array([0, 1, 1, 0.5])
    rows = SparseRows.from_dense(rng.normal(size=(4, 5)))
    parameters = rng.normal(size=(3, 5))

    def compute_loss(params: np.ndarray) -> float:
        logits = FactorisationMachine(params).logits(rows)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    steps = 1e-6 * np.eye(15).reshape(15, 3, 5)
    expected = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in steps
    ]
    gradient = FactorisationMachine(parameters).gradient(rows, targets)
    np.testing.assert_allclose(gradient.ravel(), expected, atol=1e-6)


def test_factorisation_machine_learns_xor():
    rows = SparseRows.from_sets([[0, 2], [0, 3], [1, 2], [1, 3]])
    targets = np.array([1, 0, 0, 1])
    assert (
        (FactorisationMachine.fit(rows, targets, 4).logits(rows) > 0) == targets
    ).all()
