"""Resolve effective credit limits from the limit export and the limit system's change log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.operators.exports import FILE_ORDER
from duewatch.operators.joins import lookup_join


def null_if_zero_limit(credit_limit: Column) -> Column:
    """Convert a limit of 0, which means "not set", to null. Negative limits are valid."""
    return F.nullif(credit_limit, F.lit(0))


def last_listed_limit() -> Column:
    """Aggregate typed limit records to the last limit in file order, even if it is 0."""
    return F.max_by("credit_limit", F.struct(*FILE_ORDER))


def current_limits(limits: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each listed customer's last `credit_limit`, or null if that limit is 0.

    `extra_aggs` are additional aggregates to compute over each customer's records.
    """
    current_limit = null_if_zero_limit(last_listed_limit()).alias("credit_limit")
    return limits.groupBy("customer_id").agg(current_limit, *extra_aggs)


def attach_credit_limit(df: DataFrame, limits: DataFrame) -> DataFrame:
    """Left join the current `credit_limit` to `df` on `customer_id`."""
    joined = lookup_join(df, current_limits(limits), ["customer_id"])
    return joined.select(*df.columns, "credit_limit")


def get_latest_changes(changes: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the latest change per customer, optionally also grouping by `extra_keys`.

    Ties on `effective_at` are broken by the highest `change_id`, so duplicates and arrival order
    don't affect the result. Also supports streaming DataFrames.
    """
    latest = F.max(F.struct("effective_at", "change_id", "credit_limit")).alias(
        "latest"
    )
    latest_changes = changes.groupBy("customer_id", *extra_keys).agg(latest)
    return latest_changes.select("*", "latest.*").drop("latest")


def daily_limits(changes: DataFrame) -> DataFrame:
    """Return the end-of-day `credit_limit` (or null) per `customer_id` and `day` with changes."""
    return get_latest_changes(
        changes, F.col("effective_at").cast("date").alias("day")
    ).select(
        "customer_id",
        "day",
        null_if_zero_limit(F.col("credit_limit")).alias("credit_limit"),
    )
