"""Compute the late-payment interest accrued on invoices that were paid late or are still overdue."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.money import TOTAL_TYPE, ratio, round2, total
from duewatch.operators.books import applied_settlements, ledger_invoices
from duewatch.plans.inputs import Inputs


def late_payment_interest(
    ledger: DataFrame,
    settlements: DataFrame,
    today: date,
    yearly_rate: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Return `late_days` and the simple `interest` for each invoice that was ever overdue.

    Interest accrues from the due date until `today` at 1/365 of the rate on each end-of-day
    balance. A partial payment lowers that balance from its value date; a bounced one restores it.
    """
    daily_settlements = (
        applied_settlements(
            settlements.filter(F.col("value_date") < today), "value_date", "amount"
        )
        .groupBy("invoice_id", "value_date")
        .agg(F.sum("amount").alias("settled"))
    )
    overdue = ledger_invoices(
        ledger.filter((F.col("amount") > 0) & (F.col("due_date") < today))
    )
    # With one row per invoice and day, window partition size is bounded by the number of days.
    window = Window.partitionBy("invoice_id").orderBy("value_date")
    balances = overdue.join(daily_settlements, "invoice_id", "left").withColumns(
        {
            "is_first": F.row_number().over(window) == 1,
            "remainder": F.col("amount") - F.sum("settled").over(window),
            "next_date": F.coalesce(F.lead("value_date").over(window), F.lit(today)),
        }
    )
    period_type = f"struct<nights: int, owed: {TOTAL_TYPE}>"
    initial_days = F.datediff(F.coalesce("value_date", F.lit(today)), "due_date")
    initial_period = F.when(
        F.col("is_first"), F.struct(initial_days, "amount").cast(period_type)
    )
    next_period = F.struct(
        F.datediff("next_date", F.greatest("value_date", "due_date")), "remainder"
    )
    interest = ratio(
        total(F.col("owed") * F.col("nights")) * F.lit(yearly_rate), F.lit(365)
    )
    return (
        balances.select(
            "invoice_id",
            "customer_id",
            F.inline(F.array(initial_period, next_period.cast(period_type))),
        )
        .filter((F.col("nights") > 0) & (F.col("owed") > 0))
        .groupBy("invoice_id", "customer_id")
        .agg(F.sum("nights").alias("late_days"), round2(interest).alias("interest"))
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Accrue 5% annual interest on the full ledger up to the reporting date."""
    return late_payment_interest(
        *Inputs(spark, data_dir, settings).books(), settings.today
    )
