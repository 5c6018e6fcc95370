"""Tests for multi-index nearest-neighbour search against brute force."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from duewatch.llm import queries
from duewatch.llm.multi_index import Codebooks
from duewatch.llm.nearest_neighbours import (
    build_index,
    estimate_cells_for_recall,
    search,
)
from tests.llm.corpora import with_colliding_columns


def table(spark, rows):
    ids, vectors = zip(*rows)
    columns = {
        "vec_id": pa.array(ids),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return with_colliding_columns(
        spark.createDataFrame(pa.table(columns)), "vector", "cell", "score"
    )


def recall(hits, vectors, k):
    retrieved = defaultdict(set)
    for hit in hits:
        assert hit.score == pytest.approx(
            vectors[hit.query_id] @ vectors[hit.vec_id], abs=1e-9
        )
        retrieved[hit.query_id].add(hit.vec_id)
    assert {len(neighbour_ids) for neighbour_ids in retrieved.values()} == {k}
    nearest = {
        q: [n for n in np.argsort(-vectors @ vectors[q]) if n != q][:k]
        for q in retrieved
    }
    return np.mean([len(retrieved[q].intersection(nearest[q])) / k for q in retrieved])


def test_traverses_cells_by_descending_inner_product():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(5, 3)), rng.normal(size=(7, 2)))
    query = np.arange(5.0)
    products = np.add.outer(codebooks.first @ query[:3], codebooks.second @ query[3:])
    assert list(codebooks.traverse(query)) == np.argsort(-products.ravel()).tolist()


def test_recall_exceeds_90_percent(spark, large_sample_dir):
    rows = (
        queries.read_corpus(spark, large_sample_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    hits = queries.similar_vectors(spark, large_sample_dir).collect()
    assert {hit.query_id for hit in hits} == set(range(0, len(rows), 20))
    assert recall(hits, np.array([row.embedding for row in rows]), 20) > 0.9


def test_clustered_vectors_with_varying_norms_need_few_cells(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))[rng.integers(30, size=4000)]
    vectors = (centres + rng.normal(0, 0.2, centres.shape)) * rng.uniform(
        0.5, 2, (4000, 1)
    )
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, sample_size=1000)
    queries_df = vectors_df.filter("vec_id % 7 = 0")
    num_cells = estimate_cells_for_recall(index, queries_df, 10, trials=50)
    assert num_cells < index.codebooks.cells / 4
    assert recall(search(index, queries_df, 10, num_cells).collect(), vectors, 10) > 0.9


def test_duplicate_vectors_spread_across_shards_and_ties_break_by_id(strained):
    rng = np.random.default_rng(2)
    vectors = [
        [0.7, 1.1, 0.9] if n % 3 == 0 else rng.uniform(-0.5, 0.5, 3) for n in range(150)
    ]
    vectors_df = table(strained, enumerate(vectors))
    index = build_index(vectors_df, shard_rows=10)
    assert (
        max(row["count"] for row in index.entries.groupBy("shard").count().collect())
        < 25
    )
    hits = search(
        index, vectors_df.filter("vec_id = 3"), 4, index.codebooks.cells
    ).collect()
    assert sorted((hit.rank, hit.vec_id) for hit in hits) == [
        (1, 0),
        (2, 6),
        (3, 9),
        (4, 12),
    ]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [1, -math.inf]]
    valid_rows = [(10, [1, 2, 3]), (11, [-2]), (11, [-2]), (12, [1, 1])]
    vectors_df = table(
        spark, [*enumerate(invalid_vectors), (None, [1, 1]), *valid_rows]
    )
    assert sorted(
        search(build_index(vectors_df), vectors_df, 20, cells=0).collect()
    ) == [
        (10, 1, 12, 3),
        (10, 2, 11, -2),
        (11, 1, 10, -2),
        (11, 2, 12, -2),
        (12, 1, 10, 3),
        (12, 2, 11, -2),
    ]
