"""Find each customer's continuous blocked periods and their release dates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.plans.history.report_history_compaction import get_latest_daily_decisions
from duewatch.plans.inputs import Inputs


def block_spells(history: DataFrame) -> DataFrame:
    """Return one row per blocked period. Days with no row for the customer do not end a period."""
    # With one row per customer and day, window partition size is bounded by the number of days.
    window = Window.partitionBy("kdnr").orderBy("run_date")
    is_blocked = F.col("blocked") == 1
    return (
        get_latest_daily_decisions(history)
        .withColumn("spell", F.count_if(~is_blocked).over(window))
        .withColumn("next_day", F.lead("run_date").over(window))
        .filter(is_blocked)
        .groupBy("kdnr", "spell")
        .agg(
            F.min("run_date").alias("first_day"),
            F.max("run_date").alias("last_day"),
            F.count("*").alias("runs"),
            F.max("total_due").alias("peak_total_due"),
            F.max_by("next_day", "run_date").alias("released_on"),
        )
        .drop("spell")
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Find the blocked periods in `report_history`."""
    return block_spells(Inputs(spark, data_dir, settings).table("report_history"))
