"""Equi-joins that handle data skew, including skew on null keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
which is not the case when one side has just been aggregated by the join key. These joins
therefore apply salting, to the hot keys only.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.operators.skew import HotKeys, find_hot_keys, fits_broadcast_threshold


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to a `dimension` that has few rows per join key.

    `how` is `left`, `inner`, `left_semi` or `left_anti`. Spark broadcasts a dimension that fits
    the session's broadcast threshold. Otherwise, detecting skew takes an extra scan of the keys
    of `facts`. If that is expensive, pass a table with a similar key distribution as `keys_like`,
    such as the one that `facts` is derived from.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup can't be a {how} join")
    if fits_broadcast_threshold(dimension):
        return facts.join(dimension, list(keys), how)
    hot_keys = find_hot_keys(facts if keys_like is None else keys_like, keys)
    facts, dimension, salt_columns = _salt(facts, dimension, hot_keys, "_salt")
    return facts.join(dimension, [*keys, *salt_columns], how).drop(*salt_columns)


def balanced_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on either side. Both may be scanned twice."""
    left_hot_keys = find_hot_keys(left, keys)
    right_hot_keys = find_hot_keys(right, keys)
    left, right, left_salt = _salt(left, right, left_hot_keys, "_left_salt")
    right, left, right_salt = _salt(right, left, right_hot_keys, "_right_salt")
    return left.join(right, [*keys, *left_salt, *right_salt]).drop(
        *left_salt, *right_salt
    )


def _salt(
    skewed_df: DataFrame, other_df: DataFrame, hot_keys: HotKeys, salt_column: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of `skewed_df` and replicate matching `other_df` rows per salt value."""
    if not hot_keys:
        return skewed_df, other_df, []
    num_splits = hot_keys.pieces()
    # Hashing the partition ID spreads out duplicate rows. Unlike a random number, it stays the
    # same when a task is retried.
    salt = F.pmod(
        F.xxhash64(*skewed_df.columns, F.spark_partition_id()), num_splits
    ).cast("int")
    all_salts = F.explode(F.sequence(F.lit(0), num_splits - 1))
    return (
        skewed_df.withColumn(salt_column, salt),
        other_df.withColumn(salt_column, all_salts),
        [salt_column],
    )
