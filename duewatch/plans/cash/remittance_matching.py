"""Match unapplied payments to the invoices referenced in their remittance text."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.operators.feeds import deduplicate_by_key
from duewatch.operators.joins import lookup_join
from duewatch.plans.inputs import Inputs

# An invoice number is exactly ten consecutive digits.
_INVOICE_NUMBER_PATTERN = "(?<![0-9])[0-9]{10}(?![0-9])"


def match_remittances(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return one row per payment and referenced invoice number.

    `status` is 'matched', 'other_customer' or 'unknown_invoice'. `amount_agrees` indicates whether
    the matched invoices sum to the exact payment amount.
    """
    invoice_ids = F.regexp_extract_all(
        "remittance", F.lit(_INVOICE_NUMBER_PATTERN), 0
    ).cast("array<bigint>")
    unapplied = settlements.filter(
        (F.col("kind") == "payment") & F.col("invoice_id").isNull()
    )
    references = unapplied.select(
        "settlement_id",
        "customer_id",
        "amount",
        F.explode(invoice_ids).alias("quoted_id"),
    )
    invoices = deduplicate_by_key(ledger, "invoice_id", "customer_id", "amount")
    invoices = invoices.toDF("quoted_id", "invoice_customer_id", "billed")
    status = (
        F.when(F.col("invoice_customer_id").isNull(), "unknown_invoice")
        .when(F.col("customer_id") != F.col("invoice_customer_id"), "other_customer")
        .otherwise("matched")
    )
    # Each window partition holds only the references from one remittance text.
    payment_window = Window.partitionBy("settlement_id")
    matched_sum = F.sum(F.when(status == "matched", F.col("billed"))).over(
        payment_window
    )
    return lookup_join(
        references.distinct(), invoices, ["quoted_id"], keys_like=references
    ).select(
        "settlement_id",
        "quoted_id",
        status.alias("status"),
        "invoice_customer_id",
        matched_sum.eqNullSafe(F.col("amount")).alias("amount_agrees"),
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Match the invoice numbers referenced in unapplied `settlements` against the ledger."""
    return match_remittances(*Inputs(spark, data_dir, settings).books())
