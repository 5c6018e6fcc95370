"""Build an SCD Type 2 credit limit history from the change log for point-in-time lookups."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.operators.limits import null_if_zero_limit
from duewatch.operators.ordered import next_non_null, previous_non_null, scan_in_order
from duewatch.plans.inputs import Inputs


def limit_history(changes: DataFrame) -> DataFrame:
    """Return one row per constant-limit period. `valid_to` is exclusive, or null if open-ended."""
    effective_changes = changes.groupBy(
        "customer_id", F.col("effective_at").alias("valid_from")
    ).agg(
        F.zeroifnull(F.max_by("credit_limit", "change_id")).alias("new_limit"),
        F.max("change_id").alias("change_id"),
    )
    scan_by_customer = partial(
        scan_in_order, keys=["customer_id"], order=["valid_from"], keys_like=changes
    )
    with_previous = scan_by_customer(
        effective_changes, old_limit=previous_non_null("new_limit")
    )
    period_starts = with_previous.filter(
        ~F.col("new_limit").eqNullSafe(F.col("old_limit"))
    ).drop("old_limit")
    return scan_by_customer(period_starts, valid_to=next_non_null("valid_from")).select(
        "customer_id",
        "valid_from",
        "valid_to",
        null_if_zero_limit(F.col("new_limit")).alias("credit_limit"),
        "change_id",
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Build validity periods from the full `limit_changes` table."""
    return limit_history(Inputs(spark, data_dir, settings).table("limit_changes"))
