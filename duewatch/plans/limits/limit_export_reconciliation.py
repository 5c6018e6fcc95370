"""Reconcile the limit export with the change log and show how mismatches affect blocking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.credit import blocks
from duewatch.functions.dates import timestamp_ntz_literal
from duewatch.operators.limits import (
    current_limits,
    get_latest_changes,
    null_if_zero_limit,
)
from duewatch.operators.metrics import aggregate_by_customer
from duewatch.operators.report import with_report_metrics
from duewatch.plans.inputs import Inputs


def limit_export_reconciliation(
    invoices: DataFrame, limits: DataFrame, changes: DataFrame, settings: Settings
) -> DataFrame:
    """Return limit mismatches as of the reporting time, with the blocking decision for each limit.

    Null means no limit. Customers without unpaid invoices are not blocked under either limit.
    """
    exported = current_limits(limits).withColumnRenamed(
        "credit_limit", "exported_limit"
    )
    latest_changes = get_latest_changes(
        changes.filter(F.col("effective_at") <= timestamp_ntz_literal(settings.as_of))
    )
    logged_limit = null_if_zero_limit(F.col("credit_limit")).alias("logged_limit")
    mismatches = (
        exported.join(
            latest_changes.select("customer_id", logged_limit), "customer_id", "full"
        )
        .filter(~F.col("exported_limit").eqNullSafe(F.col("logged_limit")))
        .join(aggregate_by_customer(invoices, settings.today), "customer_id", "left")
    )
    blocked = (F.col("open_sum").isNotNull() & blocks(settings.policy)).cast("int")
    for source in ("exported", "logged"):
        with_limit = mismatches.withColumn("credit_limit", F.col(f"{source}_limit"))
        with_metrics = with_report_metrics(with_limit, F.lit(settings.today))
        mismatches = with_metrics.withColumn(f"blocked_if_{source}", blocked)
    return mismatches.select(
        "customer_id",
        "exported_limit",
        "logged_limit",
        "blocked_if_exported",
        "blocked_if_logged",
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Reconcile `limit_export` with `limit_changes`, using balances from `invoice_export`."""
    inputs = Inputs(spark, data_dir, settings)
    changes = inputs.table("limit_changes")
    return limit_export_reconciliation(
        inputs.invoices(), inputs.limits(), changes, settings
    )
