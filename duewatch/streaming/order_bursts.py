"""Detect bursts of orders from a customer, such as a purchase split to evade a credit check.

Spark's session windows would shuffle all of a customer's orders to one task, drop late data, and
not emit open sessions. Instead, the stream pre-aggregates orders by customer and short tumbling
window (slot), and each micro-batch upserts the updated slots. Slots are sessionized into bursts at
read time, so the result doesn't depend on arrival order.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duewatch.functions.money import total
from duewatch.operators.feeds import deduplicate_by_key
from duewatch.sources.stored import KeyedTable
from duewatch.streaming.runner import StreamRun


@dataclass(frozen=True)
class BurstRule:
    """Burst thresholds: at least `min_orders` orders, each placed within `max_gap` of the last.

    Orders received more than `max_delay` after they were placed are ignored.
    """

    min_orders: int = 3
    max_gap: timedelta = timedelta(minutes=30)
    max_delay: timedelta = timedelta(hours=24)


def aggregate_orders_by_slot(
    orders: DataFrame, rule: BurstRule = BurstRule()
) -> DataFrame:
    """Aggregate batch or streaming orders by customer and `slot`. No slot spans two bursts."""
    is_on_time = F.col("received_at") <= F.col("placed_at") + F.lit(rule.max_delay)
    valid_orders = orders.filter(is_on_time & F.col("customer_id").isNotNull())
    slot = F.window("placed_at", f"{rule.max_gap // timedelta(seconds=1)} seconds")[
        "start"
    ]
    return (
        deduplicate_by_key(
            valid_orders,
            "order_id",
            "customer_id",
            "placed_at",
            "amount",
            slot.alias("slot"),
        )
        .groupBy("customer_id", "slot")
        .agg(*_build_burst_aggregates("placed_at", "placed_at", F.lit(1), "amount"))
    )


def detect_bursts(slots: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """Sessionize the output of `aggregate_orders_by_slot` into bursts.

    The time range bounds the number of slots per customer, and thus the window partition size.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    gap_cutoff = F.lag("last_placed_at").over(customer_window) + F.lit(rule.max_gap)
    return (
        slots.withColumn("follows_pause", F.col("first_placed_at") > gap_cutoff)
        .withColumn("burst", F.count_if("follows_pause").over(customer_window))
        .groupBy("customer_id", "burst")
        .agg(
            *_build_burst_aggregates(
                "first_placed_at", "last_placed_at", "order_count", "total_amount"
            )
        )
        .filter(F.col("order_count") >= rule.min_orders)
        .drop("burst")
    )


def start(run: StreamRun, rule: BurstRule = BurstRule()) -> list[StreamingQuery]:
    """Stream `order_requests` and upsert the slots updated by each micro-batch."""
    slots = aggregate_orders_by_slot(run.feed("order_requests"), rule)
    sink = _get_slots_table(run)
    return [run.store_batches(slots, "update", lambda updates, _: sink.merge(updates))]


def result(run: StreamRun, rule: BurstRule = BurstRule()) -> DataFrame:
    """Return all bursts so far, including open ones. Pass the same `rule` as to `start`."""
    return detect_bursts(_get_slots_table(run).read(), rule)


def _get_slots_table(run: StreamRun) -> KeyedTable:
    return KeyedTable(run.spark, run.path_of("slots"), ["customer_id", "slot"])


def _build_burst_aggregates(
    start_time: str, end_time: str, count: Column | str, amount: str
) -> list[Column]:
    return [
        F.min(start_time).alias("first_placed_at"),
        F.max(end_time).alias("last_placed_at"),
        F.sum(count).alias("order_count"),
        total(amount).alias("total_amount"),
    ]
