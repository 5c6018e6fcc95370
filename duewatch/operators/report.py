"""The credit report: five metrics and a credit block flag for every invoiced customer."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.config import CreditPolicy
from duewatch.functions import credit
from duewatch.functions.dates import timestamp_ntz_literal
from duewatch.operators.limits import current_limits
from duewatch.operators.metrics import aggregate_by_customer


def credit_report(
    invoices: DataFrame,
    limits: DataFrame,
    as_of: datetime,
    policy: CreditPolicy = CreditPolicy(),
) -> DataFrame:
    """Build the credit report from typed invoices and limit records.

    Each input is scanned once and shuffled once, after partial aggregation by customer, so the
    join has one row per customer on each side. Very large customers therefore cause no skew.
    """
    positions = customer_positions(invoices, limits, as_of.date())
    return build_report_rows(positions, timestamp_ntz_literal(as_of), policy)


def customer_positions(
    invoices: DataFrame, limits: DataFrame, today: date, *extra_aggs: Column
) -> DataFrame:
    """Return each invoiced customer's exact totals and limit, plus `extra_aggs` over invoices."""
    return aggregate_by_customer(invoices, today, *extra_aggs).join(
        current_limits(limits), "customer_id", "left"
    )


def build_report_rows(
    positions: DataFrame, import_date: Column, policy: CreditPolicy
) -> DataFrame:
    """Convert customer positions to report rows as of `import_date`."""
    metrics = with_report_metrics(positions, import_date.cast("date"))
    return flag_blocked(format_report(metrics, import_date), policy)


def with_report_metrics(positions: DataFrame, today: Column) -> DataFrame:
    """Add the five rounded metrics to `positions`, keeping all other columns."""
    exhaustion = credit.exhaustion(F.col("Total_Open"), F.col("credit_limit"))
    metrics = positions.withColumns(credit.invoice_metrics(today))
    return metrics.withColumn("Credit_Limit_Exhaustion", exhaustion)


def format_report(metrics: DataFrame, import_date: Column) -> DataFrame:
    """Rename and order the metric and limit columns to match the report table's schema."""
    return metrics.select(
        F.col("customer_id").alias("KdNr"),
        "Due_In_Percent_Of_Total",
        F.coalesce("Oldest_Invoice", F.lit(0)).alias("Oldest_Invoice"),
        "Credit_Limit_Exhaustion",
        F.coalesce("credit_limit", F.lit(credit.NO_LIMIT)).alias("Credit_Limit"),
        "Total_Open",
        "Total_Due",
        import_date.alias("Import_Date"),
    )


def flag_blocked(report: DataFrame, policy: CreditPolicy = CreditPolicy()) -> DataFrame:
    """Set `Blocked` to 1 where the policy blocks further orders, else to 0."""
    return report.withColumn("Blocked", credit.blocks(policy).cast("int"))


def rename_customer_key(report: DataFrame) -> DataFrame:
    """Rename `KdNr` to `customer_id`, the join key used by other tables."""
    return report.withColumnRenamed("KdNr", "customer_id")
