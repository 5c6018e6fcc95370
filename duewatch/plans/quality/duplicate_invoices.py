"""Detect likely duplicate invoices: same customer and amount within a few days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.operators.feeds import deduplicate_by_key
from duewatch.operators.ordered import previous_non_null, scan_in_order
from duewatch.plans.inputs import Inputs


def duplicate_invoices(ledger: DataFrame, within_days: int = 7) -> DataFrame:
    """Return each suspected duplicate with the previous matching invoice, excluding reissues."""
    originals = ledger.filter((F.col("amount") > 0) & F.col("replaces_id").isNull())
    with_previous = scan_in_order(
        deduplicate_by_key(
            originals, "invoice_id", "customer_id", "amount", "invoice_date"
        ),
        ["customer_id", "amount"],
        ["invoice_date", "invoice_id"],
        keys_like=originals,
        previous_id=previous_non_null("invoice_id"),
        previous_date=previous_non_null("invoice_date"),
    )
    return (
        with_previous.withColumn(
            "days_apart", F.datediff("invoice_date", "previous_date")
        )
        .filter(F.col("days_apart") <= within_days)
        .select("invoice_id", "previous_id", "customer_id", "amount", "days_apart")
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Scan the full ledger for duplicate invoices at most a week apart."""
    return duplicate_invoices(Inputs(spark, data_dir, settings).table("invoice_ledger"))
