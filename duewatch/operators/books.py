"""Views over the invoice ledger and settlement feeds.

Both feeds have at-least-once delivery. These functions take the raw feeds and deduplicate by ID
after filtering and column pruning, so memo and bank text is never shuffled.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.dates import timestamp_ntz_literal
from duewatch.functions.debtors import or_unknown
from duewatch.functions.money import TOTAL_TYPE
from duewatch.operators.feeds import deduplicate_by_key
from duewatch.operators.joins import lookup_join


def filter_posted_as_of(feed: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows posted at or before `as_of`."""
    return feed.filter(F.col("posted_at") <= timestamp_ntz_literal(as_of))


def filter_effective_as_of(
    ledger: DataFrame, settlements: DataFrame, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Filter the ledger and settlements to entries effective on or before `as_of`."""
    return ledger.filter(F.col("invoice_date") <= as_of), settlements.filter(
        F.col("value_date") <= as_of
    )


def is_receipt() -> Column:
    """Check whether a settlement is an incoming payment rather than a reversal or a book entry."""
    return (F.col("kind") == "payment") & (F.col("amount") > 0)


def ledger_invoices(ledger: DataFrame) -> DataFrame:
    """Return deduplicated invoices with their customer, dates and amount."""
    return deduplicate_by_key(
        ledger, "invoice_id", "customer_id", "invoice_date", "due_date", "amount"
    )


def applied_settlements(settlements: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated settlements that reference an invoice, with `invoice_id` and `columns`."""
    applied = settlements.filter(F.col("invoice_id").isNotNull())
    return deduplicate_by_key(applied, "settlement_id", "invoice_id", *columns)


def unapplied_receipts(settlements: DataFrame) -> DataFrame:
    """Return deduplicated receipts that have a customer but no invoice reference."""
    is_unapplied = F.col("customer_id").isNotNull() & F.col("invoice_id").isNull()
    receipts = settlements.filter(is_receipt() & is_unapplied)
    return deduplicate_by_key(
        receipts, "settlement_id", "customer_id", "value_date", "amount"
    )


def invoice_remainders(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return each invoice with its outstanding balance (`remainder`) after applied settlements."""
    applied = applied_settlements(settlements, "amount")
    settled = applied.groupBy("invoice_id").agg(F.sum("amount").alias("settled"))
    remainder = F.col("amount") - F.coalesce("settled", F.lit(0))
    invoices = ledger_invoices(ledger).join(settled, "invoice_id", "left")
    return invoices.withColumn("remainder", remainder.cast(TOTAL_TYPE)).drop("settled")


def open_items(
    ledger: DataFrame, settlements: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return invoices and credit notes with a non-zero `remainder` for the given customers."""
    items = invoice_remainders(ledger, settlements).filter(F.col("remainder") != 0)
    customer_ids = customers.select("customer_id").distinct()
    return lookup_join(
        items, customer_ids, ["customer_id"], "left_semi", keys_like=ledger
    )


def account_entries(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return all entries that affect a customer's balance: invoices and negated settlements."""
    invoices = deduplicate_by_key(
        ledger, "invoice_id", "customer_id", "invoice_date", "amount", "posted_at"
    )
    customer_settlements = settlements.filter(F.col("customer_id").isNotNull())
    credits = deduplicate_by_key(
        customer_settlements,
        "settlement_id",
        "customer_id",
        "value_date",
        "amount",
        "posted_at",
    )

    def to_entries(
        feed: DataFrame, entry_type: str, date_column: str, amount: Column
    ) -> DataFrame:
        return feed.select(
            F.lit(entry_type).alias("entry_type"),
            F.col(f"{entry_type}_id").alias("entry_id"),
            "customer_id",
            F.col(date_column).alias("entry_date"),
            amount.alias("amount"),
            "posted_at",
        )

    return to_entries(invoices, "invoice", "invoice_date", F.col("amount")).unionByName(
        to_entries(credits, "settlement", "value_date", -F.col("amount"))
    )


def invoice_payments(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Join receipts to known invoices, adding the invoice's customer and the `delay` in days."""
    receipts = settlements.filter(is_receipt())
    payments = lookup_join(
        applied_settlements(receipts, "value_date", "amount"),
        deduplicate_by_key(ledger, "invoice_id", "customer_id", "due_date"),
        ["invoice_id"],
        "inner",
        keys_like=receipts.filter(F.col("invoice_id").isNotNull()),
    )
    return payments.withColumn("delay", F.datediff("value_date", "due_date"))


def delay_histogram(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Count and sum payments by customer and `delay`. The date range bounds the rows per customer."""
    by_delay = invoice_payments(ledger, settlements).groupBy("customer_id", "delay")
    return by_delay.agg(F.count("*").alias("count"), F.sum("amount").alias("amount"))


def with_segment(df: DataFrame, debtors: DataFrame) -> DataFrame:
    """Add the customer's `segment`, or 'unknown'. Aggregate `df` by customer before calling."""
    joined = df.join(debtors.select("customer_id", "segment"), "customer_id", "left")
    return joined.withColumn("segment", or_unknown(F.col("segment")))
