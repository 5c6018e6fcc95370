"""Payment delay statistics per customer, used to set credit limits and lift blocks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.money import ratio, total
from duewatch.operators.books import delay_histogram
from duewatch.plans.inputs import Inputs


def payment_behavior(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return each customer's payment count and total, and weighted, median and maximum delay."""
    # Pre-aggregate by delay so the exact median sorts distinct delays instead of payments.
    histogram = delay_histogram(ledger, settlements)
    customer_window = Window.partitionBy("customer_id")
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("count").over(customer_window.orderBy("delay")),
            "payments": F.sum("count").over(customer_window),
        }
    )

    def min_delay_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("delay")))

    median_offset = 2 * F.col("up_to") - F.col("payments")
    late_count = F.sum(F.when(F.col("delay") > 0, F.col("count")).otherwise(0))
    return cumulative_counts.groupBy("customer_id", "payments").agg(
        total("amount").alias("paid_amount"),
        ratio(F.sum(F.col("amount") * F.col("delay")), F.sum("amount")).alias(
            "weighted_delay"
        ),
        (
            (min_delay_where(median_offset >= 0) + min_delay_where(median_offset > 0))
            / 2
        ).alias("median_delay"),
        F.max("delay").alias("max_delay"),
        ratio(late_count, "payments").alias("late_share"),
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute payment statistics for every customer who has paid an invoice in the ledger."""
    return payment_behavior(*Inputs(spark, data_dir, settings).books())
