"""Backfill month-end credit reports from the ledger, settlements and credit limit change log."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.credit import position_aggregates
from duewatch.functions.dates import month_ends
from duewatch.operators.limits import daily_limits
from duewatch.operators.past_days import build_invoice_snapshots
from duewatch.operators.report import build_report_rows
from duewatch.plans.inputs import Inputs
from duewatch.sources.stored import DatePartitionedTable
from duewatch.sources.workspace import make_temp_path

DATE_COLUMN = "report_date"


def past_reports(
    ledger: DataFrame,
    settlements: DataFrame,
    limit_changes: DataFrame,
    days: Sequence[date],
    settings: Settings,
) -> DataFrame:
    """Build reports for all `days` at once, stamped with the time of day of `settings.as_of`."""
    balances = _merge_partial_aggregates(
        build_invoice_snapshots(ledger, settlements, days, open_by_customer=True)
        .withColumn("amount", F.col("remainder"))
        .groupBy("customer_id", "piece", "day")
        .agg(*position_aggregates(F.col("day")))
    )
    # The array has at most one entry per calendar day, regardless of how often a limit changed.
    timeline = F.collect_list(F.struct("day", "credit_limit")).alias("timeline")
    limit_history = daily_limits(limit_changes).groupBy("customer_id").agg(timeline)
    effective_limit = F.array_max(
        F.filter("timeline", lambda change: change["day"] <= F.col("day"))
    )
    positions = balances.join(limit_history, "customer_id", "left")
    positions = positions.withColumn("credit_limit", effective_limit["credit_limit"])
    time_of_day = settings.as_of - datetime.combine(settings.today, time.min)
    import_date = F.col("day").cast("timestamp_ntz") + F.lit(time_of_day)
    return build_report_rows(positions, import_date, settings.policy)


def backfill(
    inputs: Inputs,
    target: DatePartitionedTable,
    days: Sequence[date],
    recompute: bool = False,
    days_per_step: int = 12,
) -> list[date]:
    """Write reports for the `days` missing from the target and return the dates written.

    With `recompute`, all `days` are overwritten; other partitions are never modified. Each batch
    reads the ledger and settlements once and is committed separately, so a restart resumes after
    the last completed batch.
    """
    pending_days = sorted(set(days) if recompute else set(days) - target.dates())
    limit_changes = inputs.table("limit_changes")
    for batch in batched(pending_days, days_per_step):
        reports = past_reports(*inputs.books(), limit_changes, batch, inputs.settings)
        dated_reports = reports.withColumn(
            DATE_COLUMN, F.col("Import_Date").cast("date")
        )
        target.replace_dates(dated_reports, batch)
    return pending_days


def run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Backfill the table in `output` for the 11 month ends before the reporting date."""
    target = DatePartitionedTable(
        spark, output or make_temp_path(spark, "past-reports"), DATE_COLUMN
    )
    report_dates = month_ends(settings.today - timedelta(days=1), months=11)
    backfill(Inputs(spark, data_dir, settings), target, report_dates)
    return target.read().drop(DATE_COLUMN)


def _merge_partial_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per customer and day."""
    # Unlike a groupBy, a window needs only the shuffle and sort that the join by customer requires.
    window = Window.partitionBy("customer_id", "day")
    totals = {
        "open_sum": F.sum("open_sum").over(window),
        "due_sum": F.sum("due_sum").over(window),
        "first_due": F.min("first_due").over(window),
        "is_first": F.col("piece") == F.min("piece").over(window),
    }
    merged = partial_aggregates.repartition("customer_id").withColumns(totals)
    return merged.filter("is_first").drop("piece", "is_first")
