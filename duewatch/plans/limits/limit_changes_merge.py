"""Merge credit limit changes made since the export into the stored limits table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.dates import timestamp_ntz_literal
from duewatch.operators.limits import get_latest_changes, last_listed_limit
from duewatch.plans.inputs import Inputs
from duewatch.sources.stored import KeyedTable
from duewatch.sources.workspace import make_temp_path


def build_initial_limits(limits: DataFrame) -> DataFrame:
    """Build the initial snapshot from each customer's last listed limit, including zero limits."""
    latest_limits = limits.groupBy("customer_id").agg(
        last_listed_limit().alias("credit_limit")
    )
    return latest_limits.withColumn("change_id", F.lit(None).cast("bigint"))


def merge_changes(target: KeyedTable, changes: DataFrame, since: datetime) -> None:
    """Upsert each customer's latest change at or after `since`. A null limit deletes the row."""
    latest_changes = get_latest_changes(
        changes.filter(F.col("effective_at") >= timestamp_ntz_literal(since))
    )
    target.merge(
        latest_changes.select("customer_id", "credit_limit", "change_id"),
        delete_where=F.col("credit_limit").isNull(),
    )


def run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Merge `limit_changes` into the `output` table, creating it from `limit_export` if missing."""
    inputs = Inputs(spark, data_dir, settings)
    target = KeyedTable(
        spark, output or make_temp_path(spark, "limits"), ["customer_id"]
    )
    if not target.exists():
        target.replace(build_initial_limits(inputs.limits()))
    merge_changes(target, inputs.table("limit_changes"), settings.as_of)
    return target.read()
