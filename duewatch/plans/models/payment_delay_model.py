"""Predict the number of days from due date to first payment for each unpaid invoice.

A customer's typical delay (`habit`) is their median delay, shrunk towards the segment median when
they have few payments. The prediction adds the median historical residual from the typical delay,
conditional on the invoice still being unpaid at the cutoff.
"""

from collections import Counter
from collections.abc import Mapping
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.dates import month_ends
from duewatch.operators.books import (
    filter_effective_as_of,
    delay_histogram,
    ledger_invoices,
    with_segment,
)
from duewatch.operators.joins import lookup_join
from duewatch.plans.inputs import Inputs
from duewatch.sources.workspace import materialize

# Weight of the segment prior, as an equivalent number of customer payments.
_PRIOR_PAYMENTS = 0.5


def predict_payment_delays(
    ledger: DataFrame, settlements: DataFrame, debtors: DataFrame, cutoff: date
) -> DataFrame:
    """Return a `predicted_delay` for each positive invoice with no settlements as of `cutoff`.

    Data dated after the cutoff is excluded to avoid leakage when backtesting.
    """
    ledger, settlements = filter_effective_as_of(ledger, settlements, cutoff)
    settled_ids = settlements.select("invoice_id").distinct()
    unpaid = ledger_invoices(ledger.filter(F.col("amount") > 0)).join(
        settled_ids, "invoice_id", "anti"
    )
    delays = materialize(delay_histogram(ledger, settlements).drop("amount"))
    typical_delays = materialize(
        _estimate_typical_delays(
            delays, ledger.select("customer_id").distinct(), debtors
        )
    )

    min_residual = F.datediff(F.lit(cutoff), "due_date") + 1 - F.col("habit")
    open_invoices = lookup_join(
        unpaid, typical_delays, ["customer_id"], keys_like=ledger
    )
    open_invoices = materialize(open_invoices.withColumn("soonest", min_residual))

    # Both collected DataFrames have one row per day offset, so the date range bounds their size.
    by_residual = delays.join(typical_delays, "customer_id").groupBy(
        F.col("delay") - F.col("habit")
    )
    counts = dict(by_residual.agg(F.sum("count")).collect())
    lower_bounds = open_invoices.select("soonest").distinct().toArrow()["soonest"]
    medians = pa.table(
        {
            "soonest": lower_bounds,
            "expected": compute_conditional_medians(counts, lower_bounds.to_numpy()),
        }
    )
    predicted_delay = (
        (F.col("habit") + F.col("expected")).cast("double").alias("predicted_delay")
    )
    return lookup_join(
        open_invoices, ledger.sparkSession.createDataFrame(medians), ["soonest"]
    ).select("invoice_id", "customer_id", "due_date", predicted_delay)


def compute_conditional_medians(
    counts: Mapping[int, int], lower_bounds: np.ndarray
) -> np.ndarray:
    """Return the weighted median of residuals at or above each bound, or the bound if none are."""
    # Add a pseudocount at zero so that an empty payment history predicts the typical delay.
    residuals, weights = np.array(sorted((Counter(counts) + Counter([0])).items())).T
    cum_weights = weights.cumsum()
    weight_below = np.append(0, cum_weights)[np.searchsorted(residuals, lower_bounds)]
    return np.maximum(
        residuals[np.searchsorted(cum_weights, (weight_below + cum_weights[-1]) / 2)],
        lower_bounds,
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Predict as of three months before the latest month end, so that most outcomes are known."""
    inputs = Inputs(spark, data_dir, settings)
    cutoff = month_ends(settings.today, 4)[0]
    return predict_payment_delays(*inputs.books(), inputs.table("debtors"), cutoff)


def _estimate_typical_delays(
    delays: DataFrame, customers: DataFrame, debtors: DataFrame
) -> DataFrame:
    median = F.percentile("delay", 0.5, F.col("count"))
    customer_medians = delays.groupBy("customer_id").agg(
        median.alias("own"), F.sum("count").alias("payments")
    )
    segment_medians = (
        with_segment(delays, debtors).groupBy("segment").agg(median.alias("trade"))
    )
    priors = lookup_join(with_segment(customers, debtors), segment_medians, ["segment"])
    weight = F.col("payments") / (F.col("payments") + _PRIOR_PAYMENTS)
    typical_delay = weight * F.col("own") + (1 - weight) * F.col("trade")
    return (
        priors.join(customer_medians, "customer_id", "left")
        .fillna(0)
        .select("customer_id", F.round(typical_delay).cast("int").alias("habit"))
    )
