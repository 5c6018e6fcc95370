"""Restate month-end balances affected by late-posted entries."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.dates import month_ends, month_starts
from duewatch.functions.money import TOTAL_TYPE
from duewatch.operators.books import account_entries
from duewatch.plans.inputs import Inputs


def late_posting_restatement(
    ledger: DataFrame, settlements: DataFrame, today: date
) -> DataFrame:
    """Return reported and restated balances per customer and month end with late entries.

    Covers the last year. An entry is included in the restated balance from the first month end on
    or after its entry date, and in the reported balance from the first month end on or after its
    posting date. In between, it counts as late.
    """
    month_end_dates = month_ends(today)
    entry_month = F.greatest(F.last_day("entry_date"), F.lit(month_end_dates[0]))
    posting_month = F.greatest(F.last_day(F.col("posted_at").cast("date")), entry_month)

    def build_delta(
        month_end: Column, late: int, restated: Column, reported: Column
    ) -> Column:
        return F.struct(
            month_end.alias("since"),
            F.lit(late).alias("late"),
            restated.alias("restated"),
            reported.alias("reported"),
        )

    amount, zero = F.col("amount"), F.lit(0)
    deltas = F.array(
        build_delta(entry_month, 1, amount, zero),
        build_delta(posting_month, -1, zero, amount),
    )
    measures = ("late", "restated", "reported")
    # Aggregation leaves one row per customer and month, which bounds the window partition size.
    window = Window.partitionBy("customer_id").orderBy("since")
    period_end = F.coalesce(
        F.add_months(F.lead("since").over(window), -1), F.lit(month_end_dates[-1])
    )
    restatements = (
        account_entries(ledger, settlements)
        .select("customer_id", F.inline(deltas))
        .filter(F.col("since") <= month_end_dates[-1])
        .groupBy("customer_id", "since")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumns(
            {
                "until": period_end,
                **{name: F.sum(name).over(window) for name in measures},
            }
        )
        .filter(F.col("late") > 0)
        .withColumn("month", F.explode(month_starts(F.col("since"), F.col("until"))))
    )
    return restatements.select(
        "customer_id",
        F.last_day("month").alias("month_end"),
        F.col("late").alias("late_entries"),
        F.col("reported").cast(TOTAL_TYPE).alias("reported_balance"),
        F.col("restated").cast(TOTAL_TYPE).alias("restated_balance"),
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Restate the twelve month ends up to the reporting date."""
    return late_posting_restatement(
        *Inputs(spark, data_dir, settings).books(), settings.today
    )
