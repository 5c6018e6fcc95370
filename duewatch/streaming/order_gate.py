"""Apply today's credit blocks to incoming orders, routing each to passed, held or review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duewatch.functions.credit import limit_rule
from duewatch.functions.dates import timestamp_ntz_literal
from duewatch.operators.feeds import deduplicate_by_key
from duewatch.operators.joins import lookup_join
from duewatch.operators.report import rename_customer_key
from duewatch.sources.stored import BatchTable
from duewatch.sources.workspace import materialize
from duewatch.streaming.runner import StreamRun, held


def route_orders(orders: DataFrame, blocked: DataFrame) -> DataFrame:
    """Add `outcome` and `reason` to each order by looking up its customer in `blocked`."""
    outcome = (
        F.when(F.col("customer_id").isNull(), "review")
        .when(F.col("reason").isNotNull(), "held")
        .otherwise("passed")
    )
    joined = lookup_join(orders, blocked, ["customer_id"])
    return joined.select(*orders.columns, outcome.alias("outcome"), "reason")


def start(run: StreamRun) -> list[StreamingQuery]:
    """Route orders placed at or after the as-of time into a table partitioned by outcome."""
    reason = (
        F.when(limit_rule(run.settings.policy), "limit")
        .otherwise("arrears")
        .alias("reason")
    )
    report = rename_customer_key(run.inputs.report())
    blocked = materialize(
        report.filter(F.col("Blocked") == 1).select("customer_id", reason)
    )
    sink = _get_routed_orders_table(run)

    def write_batch(orders: DataFrame, batch_id: int) -> None:
        with held(orders):
            sink.append(
                route_orders(orders, blocked), batch_id, partition_by=["outcome"]
            )

    new_orders = run.feed("order_requests").filter(
        F.col("placed_at") >= timestamp_ntz_literal(run.settings.as_of)
    )
    deduplicated = deduplicate_by_key(
        new_orders, "order_id", "customer_id", "amount", "placed_at"
    )
    return [run.store_batches(deduplicated, "append", write_batch)]


def result(run: StreamRun) -> DataFrame:
    """Return one row per routed order, with its outcome."""
    return _get_routed_orders_table(run).read()


def _get_routed_orders_table(run: StreamRun) -> BatchTable:
    return BatchTable(run.spark, run.path_of("orders"))
