"""Each customer's average and peak daily balance per month, which point-in-time reports miss."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.dates import month_ends, month_starts
from duewatch.functions.money import TOTAL_TYPE, ratio
from duewatch.operators.books import account_entries
from duewatch.plans.inputs import Inputs


def monthly_peak_exposure(
    ledger: DataFrame, settlements: DataFrame, today: date, months: int = 12
) -> DataFrame:
    """Return one row per invoiced customer for each of the last `months` complete months."""
    end_dates = month_ends(today, months)
    intervals = compute_balance_intervals(
        account_entries(ledger, settlements), end_dates[0].replace(day=1), end_dates[-1]
    )
    overlap_start = F.greatest("since", "month_start")
    overlap_days = (
        F.datediff(F.least("until", F.last_day("month_start")), overlap_start) + 1
    )
    peak = F.min(F.struct(-F.col("balance"), overlap_start.alias("day")))
    return (
        intervals.withColumn(
            "month_start", F.explode(month_starts(F.col("since"), F.col("until")))
        )
        .groupBy("customer_id", "month_start")
        .agg(
            ratio(F.sum(F.col("balance") * overlap_days), F.sum(overlap_days)).alias(
                "average_balance"
            ),
            F.max("balance").alias("peak_balance"),
            peak["day"].alias("peak_date"),
            F.max_by("balance", "since").alias("closing_balance"),
        )
    )


def compute_balance_intervals(
    entries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each invoiced customer's intervals of constant `balance`, from `since` to `until`.

    The intervals cover the period without gaps and avoid generating a row per customer and day.
    """
    # Clamp entry dates to the period boundaries to bound the window partitions below.
    end_exclusive = end_date + timedelta(days=1)
    clamped_date = F.least(
        F.greatest("entry_date", F.lit(start_date)), F.lit(end_exclusive)
    ).alias("day")
    daily_totals = entries.groupBy("customer_id", clamped_date).agg(
        F.sum("amount").alias("moved"),
        F.max(F.col("entry_type") == "invoice").alias("billed"),
    )
    customer_window = Window.partitionBy("customer_id")
    ordered_window = customer_window.orderBy("day")
    running_balances = daily_totals.withColumns(
        {
            "invoiced": F.max("billed").over(customer_window),
            "is_first": F.row_number().over(ordered_window) == 1,
            "next_day": F.coalesce(
                F.lead("day").over(ordered_window), F.lit(end_exclusive)
            ),
            "owed": F.sum("moved").over(ordered_window),
        }
    )
    interval_schema = f"struct<since: date, until: date, balance: {TOTAL_TYPE}>"
    current_interval = F.struct("day", F.date_sub("next_day", 1), "owed").cast(
        interval_schema
    )
    initial_interval = F.struct(F.lit(start_date), F.date_sub("day", 1), F.lit(0)).cast(
        interval_schema
    )
    return (
        running_balances.filter("invoiced")
        .select(
            "customer_id",
            F.inline(
                F.array(current_interval, F.when(F.col("is_first"), initial_interval))
            ),
        )
        .filter(F.col("since") <= F.col("until"))
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute monthly exposure for the twelve months up to the reporting date."""
    return monthly_peak_exposure(
        *Inputs(spark, data_dir, settings).books(), settings.today
    )
