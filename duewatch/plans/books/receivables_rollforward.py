"""Receivables roll-forward from opening to closing balance, by month and segment."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.dates import date_array, month_ends
from duewatch.functions.money import ratio, total
from duewatch.operators.books import with_segment
from duewatch.operators.feeds import deduplicate_by_key
from duewatch.plans.inputs import Inputs

_MOVEMENT_COLUMNS = ("billed", "paid", "written_off", "other_settled")


def receivables_rollforward(
    ledger: DataFrame, settlements: DataFrame, debtors: DataFrame, today: date
) -> DataFrame:
    """Return one row per segment and month of the last year, with days sales outstanding (`dso`)."""
    sum_exprs = [total(name).alias(name) for name in _MOVEMENT_COLUMNS]
    customer_totals = (
        _build_movements(ledger, settlements)
        .groupBy("customer_id", "month")
        .agg(*sum_exprs)
    )
    segment_totals = (
        with_segment(customer_totals, debtors)
        .groupBy("segment", "month")
        .agg(*sum_exprs)
    )

    month = F.col("month")
    month_start = F.col("month_start")
    net_change = (
        F.col("billed") - F.col("paid") - F.col("written_off") - F.col("other_settled")
    )
    start_dates = date_array(
        month_end.replace(day=1) for month_end in month_ends(today)
    )
    dso = ratio("closing", "billed") * F.dayofmonth(F.last_day(month_start))
    return (
        segment_totals.withColumn("month_start", F.explode(start_dates))
        .groupBy("segment", "month_start")
        .agg(
            total(net_change, month < month_start).alias("opening"),
            *(
                total(name, month == month_start).alias(name)
                for name in _MOVEMENT_COLUMNS
            ),
            total(net_change, month <= month_start).alias("closing"),
        )
        .withColumn("dso", F.when(F.col("billed") > 0, dso))
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the roll-forward for the twelve months up to the reporting date."""
    inputs = Inputs(spark, data_dir, settings)
    return receivables_rollforward(
        *inputs.books(), inputs.table("debtors"), settings.today
    )


def _build_movements(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return deduplicated entries, with each amount in the column for its movement type."""

    def select_entries(
        feed: DataFrame, key: str, date_col: str, **amounts: Column
    ) -> DataFrame:
        amount_cols = [amount.alias(name) for name, amount in amounts.items()]
        month = F.trunc(date_col, "month").alias("month")
        return deduplicate_by_key(feed, key, "customer_id", month, *amount_cols).drop(
            key
        )

    amount, kind = F.col("amount"), F.col("kind")
    settled = select_entries(
        settlements,
        "settlement_id",
        "value_date",
        paid=F.when(kind == "payment", amount),
        written_off=F.when(kind == "write_off", amount),
        other_settled=F.when(~kind.isin("payment", "write_off"), amount),
    )
    billed = select_entries(ledger, "invoice_id", "invoice_date", billed=amount)
    return billed.unionByName(settled, allowMissingColumns=True)
