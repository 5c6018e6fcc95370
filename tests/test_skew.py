"""Test join and scan correctness and partition balance when one key holds a third of all rows."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from duewatch.operators import ordered
from duewatch.operators.joins import balanced_join, lookup_join
from duewatch.operators.skew import find_hot_keys
from tests.builders import collect_sorted_rows


def create_skewed_df(spark, num_rows: int):
    """Create a DataFrame with key 0 in a third of rows, null keys in a tenth, and some null values."""
    return spark.range(num_rows, numPartitions=6).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 <> 0 THEN id % 101 END AS key",
        "pmod(hash(id), 20) AS tied",
        "CASE WHEN id % 5 <> 0 THEN CAST(hash(id) / 1000 AS decimal(18,4)) END AS value",
    )


def get_max_partition_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(strained, how):
    fact_df = create_skewed_df(strained, 3000)
    dim_df = strained.range(60).selectExpr("id % 50 AS key", "id AS name")
    assert collect_sorted_rows(
        lookup_join(fact_df, dim_df, ["key"], how)
    ) == collect_sorted_rows(fact_df.join(dim_df, "key", how))


def test_lookup_join_rejects_join_types_that_duplicate_dimension_rows(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("key", ["0", "CAST(NULL AS int)"])
def test_lookup_join_distributes_duplicate_rows_across_partitions(strained, key):
    duplicates_df = strained.range(6000, numPartitions=40).selectExpr(
        f"if(id < 0, 1, {key}) AS key"
    )
    counts_df = (
        strained.range(100).groupBy(F.col("id").cast("int").alias("key")).count()
    )
    assert get_max_partition_share(duplicates_df.join(counts_df, "key", "left")) == 1
    assert get_max_partition_share(lookup_join(duplicates_df, counts_df, ["key"])) < 0.5


def test_find_hot_keys_flags_only_keys_exceeding_partition_size(strained):
    hot_keys = find_hot_keys(create_skewed_df(strained, 30_000), ["key"])
    assert sorted(hot_keys.pieces_by_hash.values()) == [2, 7]
    assert not find_hot_keys(strained.range(30_000), ["id"])


def test_balanced_join_matches_native_join(strained):
    left_df = create_skewed_df(strained, 400)
    right_df = create_skewed_df(strained, 300).selectExpr("key", "id AS other")
    assert collect_sorted_rows(
        balanced_join(left_df, right_df, ["key"])
    ) == collect_sorted_rows(left_df.join(right_df, "key"))


@pytest.mark.parametrize("keys", [[], ["key"], ["key", "tied"]])
def test_ordered_scan_matches_window_functions(strained, keys):
    df = create_skewed_df(strained, 2000).withColumn(
        "rare", F.when(F.col("id") % 700 == 3, F.col("id"))
    )
    scanned_df = ordered.scan_in_order(
        df,
        keys,
        ["value", "id"],
        place=ordered.row_number(),
        so_far=ordered.running_total("value"),
        highest=ordered.running_max("rare"),
        size=ordered.group_size(),
        overall=ordered.group_total("value"),
        before=ordered.previous_non_null("rare"),
        up_to=ordered.previous_non_null("rare", with_current=True),
        after=ordered.next_non_null("id"),
        onward=ordered.next_non_null("rare", with_current=True),
    )
    partition_window = Window.partitionBy(*keys)
    ordered_window = partition_window.orderBy("value", "id")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    expected_df = df.select(
        "*",
        F.row_number().over(ordered_window),
        F.sum("value").over(ordered_window),
        F.max("rare").over(ordered_window),
        F.count("*").over(partition_window),
        F.sum("value").over(partition_window),
        F.last("rare", ignorenulls=True).over(ordered_window.rowsBetween(start, -1)),
        F.last("rare", ignorenulls=True).over(ordered_window),
        F.lead("id").over(ordered_window),
        F.first("rare", ignorenulls=True).over(ordered_window.rowsBetween(0, end)),
    )
    assert collect_sorted_rows(scanned_df) == collect_sorted_rows(expected_df)


def test_ordered_scan_distributes_single_group_across_partitions(strained):
    df = strained.range(5000).withColumn("key", F.lit(1))
    scanned_df = ordered.scan_in_order(df, ["key"], ["id"], place=ordered.row_number())
    assert get_max_partition_share(scanned_df.filter("place = id + 1")) < 0.3


def test_medians_are_exact(strained):
    floored_value = F.floor("value").cast("decimal(18,4)")
    df = create_skewed_df(strained, 2000).dropna().withColumn("value", floored_value)
    partition_window = Window.partitionBy("key")
    expected_df = df.select(
        "*",
        F.count("*").over(partition_window),
        F.median("value").over(partition_window),
    )
    assert collect_sorted_rows(
        ordered.with_median(df, "key", "value", "id", "median")
    ) == collect_sorted_rows(expected_df)


def test_task_retries_do_not_change_results(strained):
    @F.udf("boolean")
    def fail_on_first_attempt(row_id):
        if row_id % 400 == 399 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made to fail")
        return True

    def join_and_number_rows(df):
        joined_df = lookup_join(df, strained.range(101).toDF("key"), ["key"], "inner")
        return collect_sorted_rows(
            ordered.scan_in_order(
                joined_df, ["key"], ["id"], place=ordered.row_number()
            )
        )

    df = create_skewed_df(strained, 2000)
    assert join_and_number_rows(
        df.filter(fail_on_first_attempt("id"))
    ) == join_and_number_rows(df)


def test_salting_is_deterministic_after_shuffle_file_loss(strained):
    # With nondeterministic salting, a partial stage retry would drop some rows and duplicate others.
    keys_df = create_skewed_df(strained, 3000).repartition("id").select("key")
    joined_df = lookup_join(keys_df, strained.range(101).toDF("key"), ["key"], "inner")
    assignments_df = joined_df.withColumn("task", F.spark_partition_id())
    initial_assignments = collect_sorted_rows(assignments_df)
    spark_env = strained._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        len({partition_id for key, partition_id in initial_assignments if key == 0}) > 1
    )
    assert collect_sorted_rows(assignments_df) == initial_assignments
