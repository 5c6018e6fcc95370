"""Track each customer's current credit limit, handling out-of-order and duplicate changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duewatch.operators.limits import get_latest_changes, null_if_zero_limit
from duewatch.sources.stored import KeyedTable
from duewatch.streaming.runner import StreamRun


def get_latest_limits(changes: DataFrame) -> DataFrame:
    """Return the latest limit change per customer, which is the only state kept.

    A removed limit is retained as a row with a null limit, so an older change can't restore it.
    """
    credit_limit = null_if_zero_limit(F.col("credit_limit")).alias("credit_limit")
    latest_changes = get_latest_changes(changes)
    return latest_changes.select(
        "customer_id", credit_limit, "change_id", "effective_at"
    )


def start(run: StreamRun) -> list[StreamingQuery]:
    """Stream `limit_changes` and upsert the limits of the customers in each micro-batch."""
    limits = get_latest_limits(run.feed("limit_changes"))
    sink = _get_limits_table(run)
    return [run.store_batches(limits, "update", lambda updates, _: sink.merge(updates))]


def result(run: StreamRun) -> DataFrame:
    """Return one row per customer seen so far."""
    return _get_limits_table(run).read()


def _get_limits_table(run: StreamRun) -> KeyedTable:
    return KeyedTable(run.spark, run.path_of("limits"), ["customer_id"])
