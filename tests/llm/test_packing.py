"""Tests for bucket limits against exhaustive search, and for batch invariants."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from duewatch.llm.packing import (
    plan_bucketed_batches,
    fill_batches,
    find_optimal_bucket_limits,
)
from tests.llm.corpora import with_colliding_columns


def count_padded_tokens(histogram, limits):
    return sum(
        n * min(x for x in limits if x >= length) for length, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 99), min_size=1, max_size=9),
    st.data(),
)
def test_bucket_limits_minimise_padding(histogram, data):
    num_buckets = data.draw(st.integers(1, len(histogram) + 1))
    *shorter, longest = sorted(histogram)
    candidates = [
        (*subset, longest)
        for n in range(num_buckets)
        for subset in combinations(shorter, n)
    ]
    limits = find_optimal_bucket_limits(histogram, num_buckets)
    assert tuple(limits) in candidates
    assert count_padded_tokens(histogram, limits) == min(
        count_padded_tokens(histogram, c) for c in candidates
    )


def test_assigns_each_token_to_one_batch_within_budget(spark, strained):
    rng = Random(1)
    rows = [(n, rng.choice([17, rng.randint(1, 50), 40])) for n in range(300)]
    rows += [(300, 5003), (301, 0), (302, None), (None, 9), (None, 9), *[(303, 12)] * 3]

    def collect_batch_plan(session):
        lengths_df = session.createDataFrame(rows, "doc_id long, n_tokens int")
        return plan_bucketed_batches(
            with_colliding_columns(lengths_df, "bucket", "part"), 50, 4, 400
        ).collect()

    sequences = collect_batch_plan(strained)
    assert Counter(sequences) == Counter(collect_batch_plan(spark))
    tokens = Counter(
        (s.doc_id, s.token_start + i) for s in sequences for i in range(s.n_tokens)
    )
    assert tokens == Counter(
        (doc_id, i) for doc_id, size in rows for i in range(size or 0)
    )
    unassigned = sorted(row for row in sequences if row.batch_id is None)
    assert unassigned == [
        (doc_id, 0, 0, 0, None, None, None, None) for doc_id in (301, 302)
    ]

    assigned = [row for row in sequences if row.batch_id is not None]
    limits = find_optimal_bucket_limits(Counter(row.n_tokens for row in assigned), 4)
    assert all(
        row.padded_length == min(x for x in limits if x >= row.n_tokens)
        for row in assigned
    )
    expected, batch_offset = [], 0
    for bucket, size in sorted(Counter(row.bucket for row in assigned).items()):
        positions = [divmod(i, 400 // limits[bucket]) for i in range(size)]
        expected += [(bucket, batch_offset + batch, slot) for batch, slot in positions]
        batch_offset = expected[-1][1] + 1
    assert sorted((row.bucket, row.batch_id, row.slot) for row in assigned) == expected


def test_filled_batches_contain_all_token_ids_and_padding(spark):
    rows = [(1, [1, 2, 3, 4, 5, 6, 7], 7), (2, [8], 1), (3, [], 0)]
    encoded_df = spark.createDataFrame(
        rows, "doc_id long, token_ids array<int>, n_tokens long"
    )
    short_batch, long_batch = sorted(
        fill_batches(
            plan_bucketed_batches(encoded_df, 5, 2, 9), encoded_df, -1
        ).collect()
    )
    assert sorted(zip(short_batch.input_ids, short_batch.lengths)) == [
        ([6, 7], 2),
        ([8, -1], 1),
    ]
    assert long_batch == (1, [[1, 2, 3, 4, 5]], [5])


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError, match="longest sequence"):
        plan_bucketed_batches(spark.range(1), max_length=100, token_budget=99)
