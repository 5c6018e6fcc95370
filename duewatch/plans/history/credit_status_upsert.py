"""Maintain a table of each customer's current credit status by upserting every report."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.dates import timestamp_ntz_literal
from duewatch.plans.inputs import Inputs
from duewatch.sources.report_tables import as_report
from duewatch.sources.stored import SnapshotTable
from duewatch.sources.workspace import make_temp_path

_STATUS_COLUMNS = ("Total_Open", "Total_Due", "Oldest_Invoice", "Blocked")


def build_initial_status(history: DataFrame) -> DataFrame:
    """Build each customer's initial status from their latest row in the report history."""
    latest_values = [
        F.max_by(name, "Import_Date").alias(name) for name in _STATUS_COLUMNS
    ]
    by_customer = as_report(history).groupBy("KdNr")
    status = by_customer.agg(*latest_values, F.max("Import_Date").alias("Import_Date"))
    return status.withColumn("action", F.lit("loaded"))


def upsert_report(
    status_table: SnapshotTable, report: DataFrame, as_of: datetime
) -> None:
    """Upsert the report's customers. All others have no open balance and are reset to zero.

    Every row gets the new timestamp, so the whole table is overwritten atomically.
    """
    existing_keys = status_table.read().select("KdNr", F.lit(True).alias("known"))
    action = (
        F.when(F.col("Blocked").isNull(), "cleared")
        .when(F.col("known"), "updated")
        .otherwise("inserted")
    )
    status_table.replace(
        existing_keys.join(report, "KdNr", "full").select(
            "KdNr",
            *(F.zeroifnull(name).alias(name) for name in _STATUS_COLUMNS),
            timestamp_ntz_literal(as_of).alias("Import_Date"),
            action.alias("action"),
        )
    )


def run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Upsert today's report into `output`, initializing a missing table from `report_history`."""
    inputs = Inputs(spark, data_dir, settings)
    status_table = SnapshotTable(spark, output or make_temp_path(spark, "status"))
    if not status_table.exists():
        status_table.replace(build_initial_status(inputs.table("report_history")))
    upsert_report(status_table, inputs.report(), settings.as_of)
    return status_table.read()
