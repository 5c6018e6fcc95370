"""Detect unusually high invoice amounts per customer, such as misplaced decimal points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.money import ratio
from duewatch.operators.feeds import deduplicate_by_key
from duewatch.operators.ordered import with_median
from duewatch.plans.inputs import Inputs


def invoice_amount_outliers(
    ledger: DataFrame, min_invoices: int = 10, max_score: int = 20
) -> DataFrame:
    """Return invoices more than `max_score` MADs above their customer's median.

    Unlike means, the median and the median absolute deviation (MAD) are robust to outliers. Both
    are computed exactly, even for the largest customer.
    """
    positive_invoices = ledger.filter(F.col("amount") > 0)
    invoices = deduplicate_by_key(
        positive_invoices, "invoice_id", "customer_id", "amount"
    )
    deviation = F.col("amount") - F.col("median")
    mad = F.col("spread")
    with_deviation = (
        with_median(
            invoices, "customer_id", "amount", "invoice_id", "median", positive_invoices
        )
        .filter(F.col("size") >= min_invoices)
        .withColumn("distance", F.abs(deviation))
        .drop("size")
    )
    with_mad = with_median(
        with_deviation,
        "customer_id",
        "distance",
        "invoice_id",
        "spread",
        positive_invoices,
    )
    return with_mad.filter((mad > 0) & (deviation > max_score * mad)).select(
        "invoice_id",
        "customer_id",
        "amount",
        F.col("median").cast("double").alias("median_amount"),
        mad.cast("double").alias("median_deviation"),
        ratio(deviation, mad).alias("score"),
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Scan the full ledger for outlier amounts."""
    return invoice_amount_outliers(
        Inputs(spark, data_dir, settings).table("invoice_ledger")
    )
