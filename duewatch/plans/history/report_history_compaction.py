"""Deduplicate reruns and retries in the report history, keeping one row per customer and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.plans.inputs import Inputs
from duewatch.sources.stored import SnapshotTable
from duewatch.sources.workspace import make_temp_path

_VALUE_COLUMNS = (
    "due_in_percent_of_total",
    "oldest_invoice",
    "credit_limit_exhaustion",
    "credit_limit",
    "total_open",
    "total_due",
    "import_date",
    "blocked",
)


def get_latest_daily_decisions(history: DataFrame) -> DataFrame:
    """Return the latest row per customer and `run_date`, with the number of `rows_removed`."""
    return history.groupBy(
        "kdnr", F.col("import_date").cast("date").alias("run_date")
    ).agg(
        *(F.max_by(name, "import_date").alias(name) for name in _VALUE_COLUMNS),
        (F.count("*") - 1).alias("rows_removed"),
    )


def run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write a compacted copy of `report_history` to `output` and return it."""
    target = SnapshotTable(spark, output or make_temp_path(spark, "compacted-reports"))
    target.replace(
        get_latest_daily_decisions(
            Inputs(spark, data_dir, settings).table("report_history")
        )
    )
    return target.read()
