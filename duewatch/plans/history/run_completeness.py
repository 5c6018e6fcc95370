"""Detect incomplete credit runs and duplicate writes in the report history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.money import ratio
from duewatch.plans.inputs import Inputs


def run_completeness(
    history: DataFrame, min_coverage: float = 0.75, window_radius: int = 6
) -> DataFrame:
    """Return completeness metrics for each run date.

    `coverage` is the date's customer count divided by the maximum over that date and
    `window_radius` run dates on either side. Customer counts change slowly, so a date below
    `min_coverage` is flagged as `looks_stopped`. `repeated_rows` counts exact duplicates from
    retried writes; `decided_again` counts customers with multiple timestamps on that date.
    """
    # With one row per day, the size of this unpartitioned window is bounded by the number of days.
    window = Window.orderBy("run_date").rowsBetween(-window_radius, window_radius)
    return (
        history.groupBy("kdnr", F.col("import_date").cast("date").alias("run_date"))
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("import_date").alias("decisions"),
        )
        .groupBy("run_date")
        .agg(
            F.count("*").alias("customers"),
            F.sum(F.col("rows") - F.col("decisions")).alias("repeated_rows"),
            F.count_if(F.col("decisions") > 1).alias("decided_again"),
        )
        .withColumn("coverage", ratio("customers", F.max("customers").over(window)))
        .withColumn("looks_stopped", F.col("coverage") < min_coverage)
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Check the runs in `report_history` for completeness."""
    return run_completeness(Inputs(spark, data_dir, settings).table("report_history"))
