"""Forecast weekly cash receipts by customer segment.

Historical collection rates give the share of a week's billing that is paid at each weekly lag.
Expected receipts come from applying these rates to existing billing and to future billing projected
at the recent average. Each segment's recent mean residual is then added as a bias correction.

Weeks are offsets from the cutoff: week 0 ends on it, and week 1 is the first forecast week.
"""

import json
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.money import TOTAL_TYPE, round2, total
from duewatch.operators.books import applied_settlements, with_segment
from duewatch.operators.feeds import deduplicate_by_key
from duewatch.operators.joins import lookup_join
from duewatch.plans.inputs import Inputs
from duewatch.sources.workspace import materialize

_RECENT_WEEKS = 8


def forecast_cash_receipts(
    ledger: DataFrame,
    settlements: DataFrame,
    debtors: DataFrame,
    cutoff: date,
    weeks: int = 8,
) -> DataFrame:
    """Return `forecast_amount` and `actual_amount` per segment and week after `cutoff`.

    The forecast uses no data dated after the cutoff. Segments with no payments by then are omitted.
    """
    week, target_week = F.col("week"), F.col("target")
    is_recent = week.between(1 - _RECENT_WEEKS, 0)
    forecast_weeks = F.explode(F.sequence(F.lit(1), F.lit(weeks)))
    sales = ledger.withColumn("week", _week_offset("invoice_date", cutoff))
    sales = sales.filter((F.col("amount") > 0) & (week <= 0))
    payments = settlements.withColumn("week", _week_offset("value_date", cutoff))
    payments = payments.filter(F.col("kind") == "payment")

    billed = materialize(_aggregate_weekly(sales, "invoice_id", debtors))
    collection_rates = _compute_collection_rates(
        sales, payments.filter(week <= 0), billed
    )
    avg_weekly_billing = (
        (F.sum("amount") / _RECENT_WEEKS).cast(TOTAL_TYPE).alias("amount")
    )
    projected_billing = (
        billed.filter(is_recent).groupBy("segment").agg(avg_weekly_billing)
    )
    expected_receipts = (
        billed.unionByName(projected_billing.withColumn("week", forecast_weeks))
        .withColumn(
            "target", F.explode(F.sequence(F.lit(1 - _RECENT_WEEKS), F.lit(weeks)))
        )
        .select(
            "segment",
            target_week,
            (F.col("amount") * collection_rates[target_week - week]).cast(TOTAL_TYPE),
        )
        .toDF("segment", "week", "expected")
    )

    mean_residual = (
        total("amount", is_recent) - total("expected", is_recent)
    ) / _RECENT_WEEKS
    forecast = F.greatest(
        round2(total("expected", week == target_week) + mean_residual), F.lit(0.0)
    )
    return (
        _aggregate_weekly(payments, "settlement_id", debtors)
        .unionByName(expected_receipts, allowMissingColumns=True)
        .withColumn("target", forecast_weeks)
        .groupBy(
            "segment",
            F.date_add(F.lit(cutoff), 7 * target_week - 6).alias("week_start"),
        )
        .agg(
            forecast.alias("forecast_amount"),
            total("amount", week == target_week).alias("actual_amount"),
            F.bool_or(F.col("amount").isNotNull() & (week <= 0)).alias("has_paid"),
        )
        .filter("has_paid")
        .drop("has_paid")
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Backtest on the last eight full weeks, using the preceding Sunday as the cutoff."""
    inputs = Inputs(spark, data_dir, settings)
    cutoff = settings.today - timedelta(days=settings.today.isoweekday(), weeks=8)
    return forecast_cash_receipts(
        *inputs.books(), inputs.table("debtors"), cutoff, weeks=8
    )


def _week_offset(day: str, cutoff: date) -> Column:
    return F.ceil(F.datediff(day, F.lit(cutoff)) / 7)


def _aggregate_weekly(feed: DataFrame, key: str, debtors: DataFrame) -> DataFrame:
    """Deduplicate `feed` on `key` and sum `amount` by `segment` and `week`."""
    total_amount = total("amount").alias("amount")
    deduplicated = deduplicate_by_key(feed, key, "customer_id", "week", "amount")
    by_customer = deduplicated.groupBy("customer_id", "week").agg(total_amount)
    return (
        with_segment(by_customer, debtors).groupBy("segment", "week").agg(total_amount)
    )


def _compute_collection_rates(
    sales: DataFrame, payments: DataFrame, billed: DataFrame
) -> Column:
    """Map each lag in weeks to the amount paid at that lag divided by billing at least that old.

    Both collected DataFrames have one row per week, so the date range bounds their size.
    """
    invoices = deduplicate_by_key(
        sales, "invoice_id", F.col("week").alias("billing_week")
    )
    applied = applied_settlements(payments, "week", "amount")
    matched = lookup_join(
        applied, invoices, ["invoice_id"], "inner", keys_like=payments
    )
    lag_weeks = F.greatest(F.col("week") - F.col("billing_week"), F.lit(0))
    paid_by_lag = dict(matched.groupBy(lag_weeks).agg(F.sum("amount")).collect())
    billed_by_week = dict(billed.groupBy("week").agg(F.sum("amount")).collect())

    def compute_rate(lag: int) -> float:
        eligible_billing = sum(
            amount for week, amount in billed_by_week.items() if week <= -lag
        )
        return float(paid_by_lag[lag] / eligible_billing) if eligible_billing else 0.0

    # Pass a single JSON string, since a list literal would need one JVM call per element.
    rates_json = json.dumps(
        [{"lag": lag, "share": compute_rate(lag)} for lag in paid_by_lag]
    )
    return F.map_from_entries(
        F.from_json(F.lit(rates_json), "array<struct<lag long, share double>>")
    )
