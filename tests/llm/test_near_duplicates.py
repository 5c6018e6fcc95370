"""Tests for near-duplicate clustering against all-pairs weighted Jaccard similarity."""

import math
from collections import Counter
from itertools import combinations, permutations
from random import Random

import numpy as np
import pytest

from duewatch.llm import near_duplicates
from duewatch.llm.crowds import split_crowds
from duewatch.llm.fingerprints import mix
from duewatch.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    near_duplicate_classes,
)
from duewatch.llm.tasks import ScratchTables
from duewatch.llm.weighted_sets import WeightedSets, compute_weighted_minhash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORDS,
    documents,
    prose,
    with_colliding_columns,
)


def compute_weighted_shingles(texts):
    term_freqs = []
    for text in texts:
        words = (text or "").lower().encode().split()
        term_freqs.append(
            Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        )
    doc_freqs = Counter(shingle for shingles in term_freqs for shingle in shingles)
    prior = 1 + len(texts) / 100
    idf = {
        key: 1 + math.log((len(texts) + prior) / (n + prior))
        for key, n in doc_freqs.items()
    }
    return [
        Counter({shingle: n * idf[shingle] for shingle, n in tf.items()})
        for tf in term_freqs
    ]


def cluster_brute_force(texts):
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(
        enumerate(compute_weighted_shingles(texts)), 2
    ):
        overlap = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
        if overlap / (left.total() + right.total() - overlap) >= 0.8:
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return [(doc_id, label, labels.count(label)) for doc_id, label in enumerate(labels)]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


@pytest.mark.parametrize("spread", [0.1, 0.5, 2])
def test_minhash_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(1)
    keys = mix(np.arange(300))
    weights_a = rng.uniform(1, 20, 300).astype(np.float32)
    weights_b = (weights_a * rng.lognormal(0, spread, 300)).astype(np.float32)
    weights_b[:20] = 0
    expected = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    sets = [keys, keys[20:]], [weights_a, weights_b[20:]]
    assert WeightedSets(*sets).similarity(0, np.array([1])) == pytest.approx(
        [expected], 1e-5
    )
    signature_a, signature_b = (
        compute_weighted_minhash(*members, 4000) for members in zip(*sets)
    )
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.025)


def test_clusters_match_brute_force_for_hot_buckets_chains_and_edge_cases(strained):
    rng = Random(4)
    original = prose(rng, 200)
    chain = [prose(rng, 150)]
    footer = prose(rng, 60)
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [apply_random_edits(rng, original, rng.randrange(6)) for _ in range(60)]
    texts += [
        *chain,
        *(f"{prose(rng, 12)} {footer}" for _ in range(25)),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "Two words",
        "two\nWORDS",
        "two words more",
        *(prose(rng, 80) for _ in range(40)),
    ]
    rng.shuffle(texts)
    settings = MinHash(block_bytes=30_000, tile_shingles=3000)
    clusters_df = near_duplicate_classes(
        documents(strained, enumerate(texts)), settings
    )
    expected = cluster_brute_force(texts)
    assert sorted(clusters_df.collect()) == expected
    assert expected[texts.index(chain[0])][1:] == expected[texts.index(chain[-1])][1:]


def collect_candidate_pairs(assignments):
    probes, members = (
        assignments.filter(side) for side in ("is_probe", "NOT is_probe")
    )
    pairs = probes.select("group", "node").join(
        members.select("group", "node"), "group"
    )
    return {(probe, member) for _, probe, member in pairs.collect()}


def test_splitting_hot_bucket_keeps_similar_pairs_and_prunes_candidates(strained):
    rng, centre = Random(6), set(range(100))
    sets = [centre, set(range(80)), set(range(75)), set(range(99)) | {1000}]
    for _ in range(150):
        edits = [rng.randrange(400) for _ in range(rng.randint(1, 3))]
        removed = {edit % 20 * 5 + i for edit in edits for i in range(5)}
        sets.append(
            centre - removed | {2000 + edit * 5 + i for edit in edits for i in range(5)}
        )
    shingles = [
        (
            node,
            np.array(sorted(keys), np.uint64).tobytes(),
            np.ones(len(keys), "f4").tobytes(),
        )
        for node, keys in enumerate(sets)
    ]
    shingles = strained.createDataFrame(
        shingles, "node long, keys binary, weights binary"
    )
    assignments = [
        (node, 100, node, 0, is_probe)
        for node in range(len(sets))
        for is_probe in (False, True)
    ]
    schema = "node long, size long, component long, group long, is_probe boolean"
    with ScratchTables() as scratch:
        assignments = scratch.store(strained.createDataFrame(assignments, schema))
        candidates = collect_candidate_pairs(
            split_crowds(assignments, scratch.store(shingles), 0.8, 1000, scratch)
        )
    pairs = list(permutations(range(len(sets)), 2))
    similar = {
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
    }
    assert similar <= candidates
    distant_nodes = {node for node in range(1, len(sets)) if (node, 0) not in similar}
    assert any(probe in distant_nodes for probe, _ in similar)
    assert (
        sum(probe in distant_nodes for probe, _ in candidates)
        < len(distant_nodes) * len(sets) / 10
    )


def test_clusters_match_brute_force_when_hot_bucket_is_split(spark, monkeypatch):
    def spy(assignments, *args):
        split_df = split_crowds(assignments, *args)
        pair_ratios.append(
            len(collect_candidate_pairs(split_df))
            / len(collect_candidate_pairs(assignments))
        )
        return split_df

    rng, pair_ratios = Random(7), []
    original = prose(rng, 200)
    texts = [apply_random_edits(rng, original, rng.randrange(6)) for _ in range(150)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:15]]
    texts += [" ".join(original.split()[:length]) for length in (170, 150, 130)]
    texts += [prose(rng, 10) for _ in range(300)]
    monkeypatch.setattr(near_duplicates, "split_crowds", spy)
    clusters_df = near_duplicate_classes(
        documents(spark, enumerate(texts)), MinHash(tile_shingles=2000)
    )
    assert sorted(clusters_df.collect()) == cluster_brute_force(texts)
    assert max(pair_ratios) < 0.1


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    first, second, third, fourth = (prose(Random(seed), 100) for seed in range(4))
    rows = [
        (7, first),
        (5, f"{first} more"),
        (None, first),
        (2, second),
        (2, second),
        (2, third),
    ]
    rows += [(None, fourth), (None, fourth), (8, None), (9, "")]
    docs = with_colliding_columns(
        documents(spark, rows), "node", "row", "keeper", "text_hash", "_" * 10
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        (5, f"{first} more"),
        (2, second),
        (2, third),
        (None, fourth),
        (8, None),
    ]
    assert Counter(map(tuple, deduped_df.collect())) == {
        (*row, *["mine"] * 6): 1 for row in expected
    }
