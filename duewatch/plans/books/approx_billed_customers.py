"""Approximate distinct counts of billed customers over trailing windows, per invoice date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.plans.inputs import Inputs

# HyperLogLog with 2**14 registers: 16 KB per daily sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14


def estimate_billed_customers(
    ledger: DataFrame, window_sizes: Sequence[int] = (30, 90)
) -> DataFrame:
    """Return a `customers_<n>d` estimate for each n-day window ending on the `invoice_date`.

    Only one sketch per day is shuffled. Sketches ignore duplicates, so no deduplication is needed.
    """
    daily_sketches = (
        ledger.filter(F.col("amount") > 0)
        .groupBy(F.col("invoice_date").alias("billed_on"))
        .agg(F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("customers"))
    )

    def estimate_distinct(window_size: int) -> Column:
        merged_sketch = F.hll_union_agg(
            F.when(F.col("days_ago") < window_size, F.col("customers"))
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"customers_{window_size}d")

    return (
        daily_sketches.withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
        )
        .groupBy(F.date_add("billed_on", "days_ago").alias("invoice_date"))
        .agg(
            F.min("days_ago").alias("idle_days"), *map(estimate_distinct, window_sizes)
        )
        .filter(F.col("idle_days") == 0)
        .drop("idle_days")
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate distinct billed customers in the ledger over trailing 30- and 90-day windows."""
    return estimate_billed_customers(
        Inputs(spark, data_dir, settings).table("invoice_ledger")
    )
