"""Export newly blocked or released customers as semicolon-delimited CSV for the order system."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.dates import timestamp_ntz_literal
from duewatch.functions.fields import SEPARATOR, format_limit_customer
from duewatch.operators.report import rename_customer_key
from duewatch.plans.inputs import Inputs
from duewatch.sources.stored import SnapshotTable
from duewatch.sources.workspace import make_temp_path

_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def find_block_transitions(
    report: DataFrame, history: DataFrame, as_of: datetime
) -> DataFrame:
    """Return status changes since the last decision before `as_of`. No row means not blocked."""
    previous_decisions = (
        history.filter(F.col("import_date") < timestamp_ntz_literal(as_of))
        .groupBy(F.col("kdnr").alias("customer_id"))
        .agg(
            F.max_by("blocked", "import_date").alias("was_blocked"),
            F.max("import_date").alias("previous_import_date"),
        )
    )
    is_blocked = F.col("Blocked").eqNullSafe(1)
    joined = rename_customer_key(report).join(previous_decisions, "customer_id", "full")
    return joined.filter(is_blocked != F.col("was_blocked").eqNullSafe(1)).select(
        "customer_id",
        format_limit_customer(F.col("customer_id")).alias("limit_key"),
        F.when(is_blocked, "blocked").otherwise("released").alias("transition"),
        "previous_import_date",
        F.col("Total_Due").alias("total_due"),
    )


def run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Compare today's report with `report_history` and overwrite `output` with the transitions."""
    inputs = Inputs(spark, data_dir, settings)
    target = SnapshotTable(
        spark, output or make_temp_path(spark, "transitions"), "csv", **_CSV_OPTIONS
    )
    history = inputs.table("report_history")
    target.replace(find_block_transitions(inputs.report(), history, settings.as_of))
    return target.read()
