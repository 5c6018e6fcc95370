"""Payment delay percentiles by segment and month, used to validate the age threshold."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.operators.books import invoice_payments, with_segment
from duewatch.plans.inputs import Inputs


def compute_delay_percentiles(
    ledger: DataFrame, settlements: DataFrame, debtors: DataFrame
) -> DataFrame:
    """Return the payment count and the `p50`, `p90` and `p99` delays per segment and month.

    Delays are whole days, so their histogram is as compact and mergeable as a quantile sketch,
    and yields exact percentiles.
    """
    month_start = F.trunc("value_date", "month").alias("month_start")
    payments = invoice_payments(ledger, settlements)
    customer_counts = payments.groupBy("customer_id", month_start, "delay").count()
    segment_month_window = Window.partitionBy("segment", "month_start")
    histogram = (
        with_segment(customer_counts, debtors)
        .groupBy("segment", "month_start", "delay")
        .agg(F.sum("count").alias("count"))
        .withColumn("up_to", F.sum("count").over(segment_month_window.orderBy("delay")))
        .withColumn("payments", F.sum("count").over(segment_month_window))
    )

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = 100 * F.col("up_to") >= percent * F.col("payments")
        return F.min(F.when(reaches_percentile, F.col("delay"))).alias(f"p{percent}")

    return histogram.groupBy("segment", "month_start", "payments").agg(
        compute_percentile(50), compute_percentile(90), compute_percentile(99)
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute delay percentiles over all payments, using the segments in `debtors`."""
    inputs = Inputs(spark, data_dir, settings)
    return compute_delay_percentiles(*inputs.books(), inputs.table("debtors"))
