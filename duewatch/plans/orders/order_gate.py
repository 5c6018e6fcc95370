"""Evaluate each order against the credit decision in effect when it was placed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.operators.feeds import deduplicate_by_key
from duewatch.operators.ordered import previous_non_null, scan_in_order
from duewatch.plans.inputs import Inputs
from duewatch.sources.report_tables import as_report

# Tie-break order for events with the same timestamp, so a new decision overrides a stored one.
_STORED_DECISION, _NEW_DECISION, _ORDER = range(3)


def order_gate(orders: DataFrame, history: DataFrame, report: DataFrame) -> DataFrame:
    """Label each deduplicated order 'held', 'passed' or 'no_decision' and add the decision time.

    Performs an as-of join by unioning orders and decisions into one timeline per customer and
    forward-filling the decisions. Each order matches at most one decision.
    """
    unique_orders = deduplicate_by_key(
        orders, "order_id", "customer_id", "amount", F.col("placed_at").alias("at")
    )
    stored_decisions = _to_decision_events(
        as_report(history), _STORED_DECISION
    ).distinct()
    timeline = stored_decisions.union(
        _to_decision_events(report, _NEW_DECISION)
    ).unionByName(
        unique_orders.withColumn("event", F.lit(_ORDER)), allowMissingColumns=True
    )
    decision = F.when(F.col("event") != _ORDER, F.struct("at", "blocked"))
    with_decision = scan_in_order(
        timeline,
        ["customer_id"],
        ["at", "event", "order_id"],
        decision=previous_non_null(decision),
    )
    outcome = (
        F.when(F.col("decision").isNull(), "no_decision")
        .when(F.col("decision.blocked") == 1, "held")
        .otherwise("passed")
    )
    return with_decision.filter(F.col("event") == _ORDER).select(
        "order_id",
        "customer_id",
        "amount",
        F.col("at").alias("placed_at"),
        F.col("decision.at").alias("decided_at"),
        outcome.alias("outcome"),
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Evaluate `order_requests` against `report_history` and today's report."""
    inputs = Inputs(spark, data_dir, settings)
    orders = inputs.table("order_requests")
    history = inputs.table("report_history")
    return order_gate(orders, history, inputs.report())


def _to_decision_events(report: DataFrame, event_type: int) -> DataFrame:
    decisions = report.select("KdNr", "Import_Date", "Blocked", F.lit(event_type))
    return decisions.toDF("customer_id", "at", "blocked", "event")
