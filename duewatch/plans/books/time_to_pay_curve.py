"""The share of invoices still unpaid at each age, by segment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.operators.books import is_receipt, ledger_invoices, with_segment
from duewatch.plans.inputs import Inputs


def time_to_pay_curve(
    ledger: DataFrame, settlements: DataFrame, debtors: DataFrame, today: date
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the time from an invoice to its first payment.

    Unpaid invoices are right-censored at their cancellation date, or at `today` if not cancelled.
    """
    # Duplicate settlements don't affect the minimum date, so no deduplication is needed.
    event_dates = (
        settlements.filter(F.col("value_date") <= today)
        .groupBy("invoice_id")
        .agg(
            F.min(F.when(is_receipt(), F.col("value_date"))).alias("paid_on"),
            F.min(F.when(F.col("kind") == "cancel", F.col("value_date"))).alias(
                "cancelled_on"
            ),
        )
    )
    end_date = F.coalesce("paid_on", "cancelled_on", F.lit(today))
    age_days = F.greatest(F.datediff(end_date, "invoice_date"), F.lit(0)).alias(
        "age_days"
    )
    customer_counts = (
        ledger_invoices(
            ledger.filter((F.col("amount") > 0) & (F.col("invoice_date") <= today))
        )
        .join(event_dates, "invoice_id", "left")
        .groupBy("customer_id", age_days)
        .agg(F.count("*").alias("ended"), F.count("paid_on").alias("paid"))
    )
    # Aggregating to one row per segment and age bounds the window partitions by the date range.
    segment_window = Window.partitionBy("segment")
    survival_factor = 1 - F.col("paid_count") / F.col("at_risk")
    return (
        with_segment(customer_counts, debtors)
        .groupBy("segment", "age_days")
        .agg(F.sum("ended").alias("ended"), F.sum("paid").alias("paid_count"))
        .withColumn(
            "at_risk", F.sum("ended").over(segment_window.orderBy(F.desc("age_days")))
        )
        .filter(F.col("paid_count") > 0)
        .withColumn(
            "unpaid_share",
            F.product(survival_factor).over(segment_window.orderBy("age_days")),
        )
        .select("segment", "age_days", "at_risk", "paid_count", "unpaid_share")
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate the time-to-pay curves as of the reporting date."""
    inputs = Inputs(spark, data_dir, settings)
    return time_to_pay_curve(*inputs.books(), inputs.table("debtors"), settings.today)
