"""Point-in-time invoice snapshots, built with one ledger-settlement join for all dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.aging import aging_bucket
from duewatch.functions.dates import date_array
from duewatch.functions.money import TOTAL_TYPE
from duewatch.operators.books import (
    applied_settlements,
    filter_effective_as_of,
    ledger_invoices,
)
from duewatch.operators.skew import find_hot_keys


def build_invoice_snapshots(
    ledger: DataFrame,
    settlements: DataFrame,
    days: Sequence[date],
    open_by_customer: bool = False,
) -> DataFrame:
    """Return each invoice's end-of-day `remainder` for every snapshot `day` since it was issued.

    `next_remainder` and `next_written_off` hold the values as of the next date in `days`.

    `open_by_customer` keeps only rows with a non-zero remainder, partitioned by `customer_id` and
    an extra salt column, `piece`, that splits hot customers. An invoice is then shuffled once per
    interval between settlements instead of once per day.
    """
    days = sorted(days)
    day_index, step, start, stop = map(F.col, ("day_number", "step", "first", "stop"))

    def get_total_as_of(as_of_index: Column, amount_column: str) -> Column:
        prior_total = F.col(f"{amount_column}_before")
        running_total = F.col(f"{amount_column}_so_far")
        return F.zeroifnull(
            F.when(as_of_index < step, prior_total).otherwise(running_total)
        )

    # Each row covers the days in [previous_step, step). The last row also covers all later days.
    prior_interval = ("previous_step", step)
    final_interval = (step, F.when(F.col("is_last"), len(days)))
    intervals = (
        _settlement_steps(ledger, settlements, days)
        .select(
            "*",
            F.stack(F.lit(2), *prior_interval, *final_interval).alias("first", "stop"),
        )
        .withColumn(
            "first", F.greatest(start, _first_day_index_from("invoice_date", days))
        )
        .filter(start < stop)
        .withColumn(
            "remainder",
            (F.col("amount") - get_total_as_of(start, "settled")).cast(TOTAL_TYPE),
        )
    )
    if open_by_customer:
        intervals = _repartition_by_customer(
            intervals.filter(F.col("remainder") != 0), keys_like=ledger
        )
    return intervals.withColumn(
        "day_number", F.explode(F.sequence(start, stop - 1))
    ).select(
        "invoice_id",
        "customer_id",
        *(["piece"] if open_by_customer else []),
        "due_date",
        "amount",
        date_array(days)[day_index].alias("day"),
        "remainder",
        (F.col("amount") - get_total_as_of(day_index + 1, "settled"))
        .cast(TOTAL_TYPE)
        .alias("next_remainder"),
        get_total_as_of(day_index + 1, "written_off").alias("next_written_off"),
    )


def monthly_bucket_transitions(
    ledger: DataFrame, settlements: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Return each open invoice's current and next aging bucket at every `month_end` but the last.

    `to_bucket` is null once the invoice is fully settled. `mostly_written_off` is true if
    write-offs exceed half of the invoice amount by the next month end.
    """
    due_date, day = F.col("due_date"), F.col("day")
    next_bucket = aging_bucket(due_date, F.last_day(F.date_add(day, 1)))
    snapshots = build_invoice_snapshots(ledger, settlements, month_ends)
    return snapshots.filter((day < max(month_ends)) & (F.col("remainder") > 0)).select(
        day.alias("month_end"),
        "remainder",
        aging_bucket(due_date, day).alias("from_bucket"),
        F.when(F.col("next_remainder") > 0, next_bucket).alias("to_bucket"),
        (2 * F.col("next_written_off") > F.col("amount")).alias("mostly_written_off"),
    )


def _repartition_by_customer(invoices: DataFrame, keys_like: DataFrame) -> DataFrame:
    """Repartition by `customer_id` and the salt column `piece`. Only hot customers are salted."""
    hot_keys = find_hot_keys(keys_like, ["customer_id"])
    if not hot_keys:
        return invoices.repartition("customer_id").withColumn("piece", F.lit(0))
    salt = F.pmod(F.xxhash64("invoice_id"), hot_keys.pieces()).cast("int")
    return invoices.withColumn("piece", salt).repartition("customer_id", "piece")


def _first_day_index_from(column: str, days: list[date]) -> Column:
    """Return the index of the first date in `days` that is on or after the date in `column`."""
    return F.coalesce(
        *(F.when(F.col(column) <= day, index) for index, day in enumerate(days))
    )


def _settlement_steps(
    ledger: DataFrame, settlements: DataFrame, days: list[date]
) -> DataFrame:
    """Return each invoice's `settled` and `written_off` totals before and through each `step`.

    A settlement's step is the index of the first snapshot day on or after its value date. A step
    may have several rows. An invoice without settlements has one row with a null step.
    """
    ledger, settlements = filter_effective_as_of(ledger, settlements, days[-1])
    invoice_window = Window.partitionBy("invoice_id").orderBy("step")
    preceding_window = invoice_window.rangeBetween(Window.unboundedPreceding, -1)
    invoices = ledger_invoices(ledger).join(
        _with_steps(settlements, days), "invoice_id", "left"
    )
    return invoices.withColumns(
        {
            "previous_step": F.lag("step", default=0).over(invoice_window),
            "is_last": F.lead("step").over(invoice_window).isNull(),
            "settled_before": F.sum("settled").over(preceding_window),
            "settled_so_far": F.sum("settled").over(invoice_window),
            "written_off_before": F.sum("written_off").over(preceding_window),
            "written_off_so_far": F.sum("written_off").over(invoice_window),
        }
    )


def _with_steps(settlements: DataFrame, days: list[date]) -> DataFrame:
    """Return `invoice_id`, `step`, `settled` and `written_off` for the applied settlements.

    Pre-aggregating by step costs a shuffle, so it is done only for hot invoices, which would
    otherwise overload a task.
    """
    columns = (
        _first_day_index_from("value_date", days).alias("step"),
        F.col("amount").alias("settled"),
        F.when(F.col("kind") == "write_off", F.col("amount")).alias("written_off"),
    )
    hot_keys = find_hot_keys(
        settlements.filter(F.col("invoice_id").isNotNull()), ["invoice_id"]
    )
    regular_df = applied_settlements(
        settlements.filter(~hot_keys.is_hot()), *columns
    ).drop("settlement_id")
    if not hot_keys:
        return regular_df
    return regular_df.unionByName(
        applied_settlements(settlements.filter(hot_keys.is_hot()), *columns)
        .groupBy("invoice_id", "step")
        .agg(
            F.sum("settled").alias("settled"), F.sum("written_off").alias("written_off")
        )
    )
