"""Track customer balances against credit limits, using the invoice and settlement streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duewatch.functions.credit import max_allowed_balance
from duewatch.functions.money import total
from duewatch.operators.books import account_entries
from duewatch.operators.limits import current_limits
from duewatch.sources.stored import KeyedTable
from duewatch.sources.workspace import materialize
from duewatch.streaming.runner import StreamRun


def compute_running_balances(ledger: DataFrame, settlements: DataFrame) -> DataFrame:
    """Compute each customer's entry counts, balance and latest posting time.

    Duplicates can arrive at any time, so IDs are never evicted from the deduplication state.
    """
    by_customer = account_entries(ledger, settlements).groupBy("customer_id")
    return by_customer.agg(
        F.count_if(F.col("entry_type") == "invoice").alias("invoice_count"),
        F.count_if(F.col("entry_type") == "settlement").alias("settlement_count"),
        total("amount").alias("balance"),
        F.max("posted_at").alias("last_posted_at"),
    )


def start(run: StreamRun) -> list[StreamingQuery]:
    """Stream invoices and settlements, and upsert the balances updated by each micro-batch."""
    sink = _get_balances_table(run)
    limit = F.col("credit_limit")
    limits = materialize(current_limits(run.inputs.limits()).filter(limit > 0))
    over_limit = (
        F.col("balance") > max_allowed_balance(limit, run.settings.policy)
    ).eqNullSafe(True)

    def write_batch(updates: DataFrame, _batch_id: int) -> None:
        enriched = updates.join(limits, "customer_id", "left").withColumn(
            "over_limit", over_limit
        )
        sink.merge(enriched.drop("credit_limit"))

    balances = compute_running_balances(
        run.feed("invoice_ledger"), run.feed("settlements")
    )
    return [run.store_batches(balances, "update", write_batch)]


def result(run: StreamRun) -> DataFrame:
    """Return one row per customer seen so far in either stream."""
    return _get_balances_table(run).read()


def _get_balances_table(run: StreamRun) -> KeyedTable:
    return KeyedTable(run.spark, run.path_of("balances"), ["customer_id"])
