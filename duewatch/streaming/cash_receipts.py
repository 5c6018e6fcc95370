"""Cash receipts in sliding 7-day windows by value date. Late postings update their windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duewatch.functions.money import total
from duewatch.operators.feeds import deduplicate_by_key
from duewatch.sources.stored import KeyedTable
from duewatch.streaming.runner import StreamRun


def aggregate_sliding_receipts(settlements: DataFrame, days: int = 7) -> DataFrame:
    """Aggregate payments over windows of `days` days that slide by one day.

    No watermark is set because lateness has no known bound and no payment may be dropped.
    """
    payments = settlements.filter(F.col("kind") == "payment")
    window_starts = F.sequence(F.date_sub("value_date", days - 1), "value_date")
    return (
        deduplicate_by_key(
            payments, "settlement_id", "invoice_id", "value_date", "amount", "posted_at"
        )
        .withColumn("window_start", F.explode(window_starts))
        .groupBy("window_start")
        .agg(
            F.count("*").alias("payments"),
            total("amount").alias("net_amount"),
            total("amount", F.col("invoice_id").isNull()).alias("unapplied_amount"),
            F.count_if(F.col("posted_at").cast("date") > F.col("value_date")).alias(
                "posted_late"
            ),
        )
    )


def start(run: StreamRun) -> list[StreamingQuery]:
    """Stream `settlements` and upsert the windows updated by each micro-batch."""
    windows = aggregate_sliding_receipts(run.feed("settlements"))
    sink = _get_windows_table(run)
    return [
        run.store_batches(windows, "update", lambda updates, _: sink.merge(updates))
    ]


def result(run: StreamRun) -> DataFrame:
    """Return one row per window that contains a payment."""
    return _get_windows_table(run).read()


def _get_windows_table(run: StreamRun) -> KeyedTable:
    return KeyedTable(run.spark, run.path_of("windows"), ["window_start"])
