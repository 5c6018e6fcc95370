"""Length-bucketed training batches that minimise padding for a given number of buckets."""

from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.llm.tasks import ScratchTables
from duewatch.operators.ordered import row_number, scan_in_order


def plan_bucketed_batches(
    lengths_df: DataFrame,
    max_length: int = 4096,
    num_buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Assign every token of the documents in `lengths_df` (`doc_id`, `n_tokens`) to a batch.

    Documents are split into sequences of at most `max_length` tokens. Each sequence produces one
    row with `doc_id`, `part`, `token_start`, `n_tokens`, `bucket`, the bucket's `padded_length`,
    `batch_id` and `slot`. All indices are zero-based. A batch holds as many padded sequences from
    one bucket as fit in `token_budget`, so only a bucket's last batch can be partial. Sequences
    are shuffled deterministically within each bucket.

    A document with a zero or null token count is not batched: it produces one row with `n_tokens`
    0 and nulls from `bucket` onwards. Null ids and duplicate rows are packed like any other row.
    """
    if not 1 <= max_length <= token_budget or num_buckets < 1:
        raise ValueError(
            "there must be a bucket, and a batch must hold the longest sequence"
        )
    with ScratchTables() as scratch:
        sequences_df = scratch.store(_split_into_sequences(lengths_df, max_length))
        # Safe to collect: there is at most one row per length up to `max_length`.
        histogram = dict(sequences_df.groupBy("n_tokens").count().collect())
        num_empty = histogram.pop(0, 0)
        limits = find_optimal_bucket_limits(histogram, num_buckets)
        bucket = (
            F.size(
                F.filter(
                    _long_array([0, *limits]), lambda limit: limit < F.col("n_tokens")
                )
            )
            - 1
        )
        shuffle_key = F.xxhash64("doc_id", "part")
        # Duplicate rows are interchangeable, so any unique value works as a tiebreaker.
        tiebreaker = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        sequences_df = sequences_df.withColumns(
            {"bucket": bucket, "draw": shuffle_key, "copy": tiebreaker}
        )
        sort_cols = ["bucket", "draw", "doc_id", "part", "n_tokens", "copy"]
        ranked_df = scan_in_order(sequences_df, [], sort_cols, rank=row_number())

    bucket_offsets = [
        sum(n for length, n in histogram.items() if length <= limit)
        for limit in [0, *limits]
    ]
    batch_sizes = [token_budget // limit for limit in limits]
    batch_counts = [
        -(-bucket_size // batch_size)
        for bucket_size, batch_size in zip(np.diff(bucket_offsets), batch_sizes)
    ]
    index_in_bucket = F.col("rank") - 1 - num_empty - _lookup_by_bucket(bucket_offsets)
    batch_offset = _lookup_by_bucket(list(accumulate(batch_counts, initial=0)))
    batch_size = _lookup_by_bucket(batch_sizes)
    return ranked_df.select(
        "doc_id",
        "part",
        "token_start",
        "n_tokens",
        F.nullif(F.col("bucket"), F.lit(-1)).alias("bucket"),
        _lookup_by_bucket(limits).alias("padded_length"),
        (batch_offset + F.call_function("div", index_in_bucket, batch_size)).alias(
            "batch_id"
        ),
        (index_in_bucket % batch_size).alias("slot"),
    )


def fill_batches(plan_df: DataFrame, encoded_df: DataFrame, pad_id: int) -> DataFrame:
    """Build padded batches from a `plan_bucketed_batches` plan and the `token_ids` in `encoded_df`.

    Each batch produces one row with its `batch_id`, padded `input_ids` ordered by slot, and their
    unpadded `lengths`. The join key is `doc_id`, so documents with a null id are dropped and each
    id must identify a single text.
    """
    token_ids = F.slice("token_ids", F.col("token_start") + 1, F.col("n_tokens"))
    padding = F.array_repeat(F.lit(pad_id), F.expr("int(padded_length - n_tokens)"))
    sequence = F.struct("slot", "n_tokens", F.concat(token_ids, padding).alias("ids"))
    tokens_df = encoded_df.select("doc_id", "token_ids").dropDuplicates(["doc_id"])
    # The token budget bounds the size of each batch's `collect_list`.
    return (
        plan_df.filter(F.isnotnull("batch_id"))
        .join(tokens_df, "doc_id")
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_list(sequence)).alias("rows"))
        .select("batch_id", "rows.ids", "rows.n_tokens")
        .toDF("batch_id", "input_ids", "lengths")
    )


def find_optimal_bucket_limits(
    histogram: Mapping[int, int], num_buckets: int
) -> list[int]:
    """Return the upper length limits that minimise padding with at most `num_buckets` buckets.

    `histogram` maps lengths to sequence counts. Uses dynamic programming: the minimum cost of the
    shortest `j` lengths in `k` buckets is the minimum, over all shorter prefixes, of that prefix's
    cost in `k - 1` buckets plus one bucket for the remainder. Ties favour lower limits.
    """
    lengths = sorted(histogram)
    prefix_counts = np.array(
        [0, *accumulate(histogram[length] for length in lengths)], float
    )
    num_buckets = min(num_buckets, len(lengths))
    min_costs = np.full((num_buckets + 1, len(lengths) + 1), np.inf)
    min_costs[0, 0] = 0
    split_points = np.zeros(min_costs.shape, int)
    for end, length in enumerate(lengths, 1):
        costs = min_costs[:-1, :end] + length * (
            prefix_counts[end] - prefix_counts[:end]
        )
        split_points[1:, end], min_costs[1:, end] = costs.argmin(axis=1), costs.min(
            axis=1
        )

    limits, end = [], len(lengths)
    for remaining_buckets in range(num_buckets, 0, -1):
        limits.append(lengths[end - 1])
        end = split_points[remaining_buckets, end]
    return limits[::-1]


def _split_into_sequences(lengths_df: DataFrame, max_length: int) -> DataFrame:
    totals_df = lengths_df.select(
        "doc_id", F.greatest("n_tokens", F.lit(0)).cast("long").alias("total")
    )
    last_token_index = F.greatest(F.col("total") - 1, F.lit(0))
    starts = F.posexplode_outer(
        F.sequence(F.lit(0), last_token_index, F.lit(max_length))
    )
    sequences_df = totals_df.select("*", starts.alias("part", "token_start"))
    sequence_length = F.least(F.col("total") - F.col("token_start"), F.lit(max_length))
    return sequences_df.withColumn("n_tokens", sequence_length).drop("total")


def _long_array(values: list[int]) -> Column:
    return F.lit([int(value) for value in values]).cast("array<long>")


def _lookup_by_bucket(values: list[int]) -> Column:
    return F.get(_long_array(values), "bucket")
