"""Apply payments with no invoice reference to the customer's oldest unpaid invoices (FIFO)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from duewatch.operators.books import open_items, unapplied_receipts
from duewatch.operators.ordered import (
    next_non_null,
    previous_non_null,
    running_total,
    scan_in_order,
)
from duewatch.plans.inputs import Inputs


def fifo_cash_application(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return the amount applied per receipt and invoice. Any excess has a null `invoice_id`.

    Each customer's receipts and debts get separate running totals. Once merged and sorted, each
    interval between consecutive totals maps to at most one receipt and debt, avoiding a cross join.
    """
    receipts = unapplied_receipts(settlements)
    debts = open_items(ledger, settlements, receipts).filter(F.col("remainder") > 0)
    entries = (
        receipts.select(
            "customer_id", F.lit(True), "value_date", "settlement_id", "amount"
        )
        .union(
            debts.select(
                "customer_id", F.lit(False), "due_date", "invoice_id", "remainder"
            )
        )
        .toDF("customer_id", "is_receipt", "day", "id", "amount")
    )
    running_totals = scan_in_order(
        entries,
        ["customer_id", "is_receipt"],
        ["day", "id"],
        end=running_total("amount"),
    )
    intervals = scan_in_order(
        running_totals.select(
            "customer_id", "is_receipt", "id", F.col("end").cast(TOTAL_TYPE)
        ),
        ["customer_id"],
        ["end", "is_receipt"],
        start=previous_non_null("end"),
        settlement_id=next_non_null(
            F.when(F.col("is_receipt"), F.col("id")), with_current=True
        ),
        invoice_id=next_non_null(
            F.when(~F.col("is_receipt"), F.col("id")), with_current=True
        ),
    )
    applied_amount = F.col("end") - F.zeroifnull("start")
    return intervals.filter(
        (applied_amount > 0) & F.col("settlement_id").isNotNull()
    ).select(
        "settlement_id",
        "invoice_id",
        "customer_id",
        applied_amount.cast(AMOUNT_TYPE).alias("applied_amount"),
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Apply the unapplied `settlements` to open items in the ledger."""
    return fifo_cash_application(*Inputs(spark, data_dir, settings).books())
