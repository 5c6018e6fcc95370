"""Alert on invoices that were still unpaid after the maximum number of days past due.

Both streams are unioned and aggregated by invoice, so neither has to wait for the other. The state
keeps settled amounts with their value dates, since the invoice and its deadline may arrive later.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duewatch.config import Settings
from duewatch.functions.money import TOTAL_TYPE
from duewatch.operators.books import applied_settlements
from duewatch.operators.feeds import sum_within_partitions
from duewatch.sources.stored import KeyedTable
from duewatch.streaming.runner import StreamRun


def find_unpaid_at_deadline(
    ledger: DataFrame, settlements: DataFrame, settings: Settings
) -> DataFrame:
    """Return invoices that have reached `alert_date`, with `unpaid_amount` as of the day before.

    Only settlements are deduplicated, because duplicate invoices don't affect the aggregates.
    """
    alert_date = F.date_add("due_date", settings.policy.max_age_days + 1)
    invoices = ledger.filter(
        (F.col("amount") > 0) & (alert_date <= settings.today)
    ).select(
        "invoice_id",
        "customer_id",
        alert_date.alias("alert_date"),
        F.col("amount").alias("billed"),
    )
    past_settlements = settlements.filter(F.col("value_date") < settings.today)
    credits = applied_settlements(past_settlements, "value_date", "amount").drop(
        "settlement_id"
    )
    credit = F.struct(
        "value_date", F.col("amount").cast(TOTAL_TYPE).alias("amount")
    ).alias("credit")
    credits = sum_within_partitions(credits, "amount").select("invoice_id", credit)

    invoice_fields = [
        F.max(name).alias(name) for name in ("customer_id", "alert_date", "billed")
    ]
    credits_before_alert = F.filter(
        "credits", lambda credit: credit["value_date"] < F.col("alert_date")
    )
    billed = F.col("billed").cast(TOTAL_TYPE)
    unpaid = F.aggregate(
        credits_before_alert["amount"],
        billed,
        lambda acc, x: (acc - x).cast(TOTAL_TYPE),
    )
    return (
        invoices.unionByName(credits, allowMissingColumns=True)
        .groupBy("invoice_id")
        .agg(*invoice_fields, F.collect_list("credit").alias("credits"))
        .filter(F.col("billed").isNotNull())
        .select(
            "invoice_id", "customer_id", "alert_date", unpaid.alias("unpaid_amount")
        )
    )


def start(run: StreamRun) -> list[StreamingQuery]:
    """Upsert and delete alerts as invoices and settlements arrive, regardless of lateness."""
    unpaid = find_unpaid_at_deadline(
        run.feed("invoice_ledger"), run.feed("settlements"), run.settings
    )
    sink = _get_alerts_table(run)

    def write_batch(updates: DataFrame, _batch_id: int) -> None:
        sink.merge(updates, delete_where=F.col("unpaid_amount") <= 0)

    return [run.store_batches(unpaid, "update", write_batch)]


def result(run: StreamRun) -> DataFrame:
    """Return the active alerts."""
    return _get_alerts_table(run).read()


def _get_alerts_table(run: StreamRun) -> KeyedTable:
    return KeyedTable(run.spark, run.path_of("alerts"), ["invoice_id"])
