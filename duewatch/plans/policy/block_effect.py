"""Compare later payments and orders of newly blocked customers with matched unblocked controls."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.money import total
from duewatch.operators.feeds import deduplicate_by_key
from duewatch.operators.joins import lookup_join
from duewatch.operators.ordered import next_non_null, previous_non_null, scan_in_order
from duewatch.plans.history.report_history_compaction import get_latest_daily_decisions
from duewatch.plans.inputs import Inputs
from duewatch.sources.workspace import materialize


def block_effect(
    history: DataFrame,
    settlements: DataFrame,
    orders: DataFrame,
    today: date,
    days: int = 28,
) -> DataFrame:
    """Return `paid` and `ordered` in the `days` after each new block, for customer and control.

    Both must have a positive due amount and have been unblocked previously. The control is the
    customer with the nearest due amount who stayed unblocked that day; ties go to the lower customer
    ID. Only blocks whose observation period has ended by `today` are included. The control columns
    are null if there is no match.
    """
    pairs = materialize(_match_nearest_controls(history, today - timedelta(days=days)))
    subjects = pairs.select(
        F.explode(F.array("kdnr", "control_kdnr")).alias("kdnr"), "block_date"
    )
    outcomes = materialize(
        _compute_outcomes(subjects.dropna().distinct(), settlements, orders, days)
    )
    control_outcomes = outcomes.toDF(
        "control_kdnr", "block_date", "control_paid", "control_ordered"
    )
    with_controls = lookup_join(pairs, control_outcomes, ["control_kdnr", "block_date"])
    metrics = ["total_due", "paid", "ordered"]
    return with_controls.join(outcomes, ["kdnr", "block_date"]).select(
        "kdnr",
        "block_date",
        *metrics,
        "control_kdnr",
        *(f"control_{name}" for name in metrics),
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Measure outcomes over the four weeks after each block in `report_history`."""
    tables = ("report_history", "settlements", "order_requests")
    return block_effect(
        *map(Inputs(spark, data_dir, settings).table, tables), settings.today
    )


def _match_nearest_controls(history: DataFrame, cutoff_date: date) -> DataFrame:
    """Match each new block to the nearer of the previous and next control in due amount order."""
    # Each customer has one row per day, so the number of days bounds the window partition size.
    was_blocked = F.lag("blocked").over(Window.partitionBy("kdnr").orderBy("run_date"))
    is_blocked = F.col("blocked") == 1
    candidates = (
        get_latest_daily_decisions(
            history.filter(F.col("import_date").cast("date") <= cutoff_date)
        )
        .withColumn("was_blocked", was_blocked)
        .filter((F.col("was_blocked") == 0) & (F.col("total_due") > 0))
        # Deduplicate controls with equal amounts: only the lowest customer ID can be matched.
        .groupBy(
            "run_date",
            "total_due",
            "blocked",
            F.when(is_blocked, F.col("kdnr")).alias("own"),
        )
        .agg(F.min("kdnr").alias("kdnr"))
    )
    control = F.when(F.col("blocked") == 0, F.struct("kdnr", "total_due"))
    neighbours = {"below": previous_non_null(control), "above": next_non_null(control)}
    with_neighbours = scan_in_order(
        candidates, ["run_date"], ["total_due", "kdnr"], **neighbours
    )
    nearest = F.least(*(_with_distance(F.col(side)) for side in neighbours))["control"]
    return with_neighbours.filter(is_blocked).select(
        "kdnr",
        F.col("run_date").alias("block_date"),
        "total_due",
        nearest["kdnr"].alias("control_kdnr"),
        nearest["total_due"].alias("control_total_due"),
    )


def _with_distance(control: Column) -> Column:
    customer_due, control_due = (
        due.cast("decimal(36,2)") for due in (F.col("total_due"), control["total_due"])
    )
    distance = F.abs(customer_due - control_due).alias("distance")
    return F.when(control.isNotNull(), F.struct(distance, control.alias("control")))


def _compute_outcomes(
    subjects: DataFrame, settlements: DataFrame, orders: DataFrame, days: int
) -> DataFrame:
    payments = settlements.filter(F.col("kind") == "payment").withColumn(
        "day", F.col("value_date")
    )
    orders = orders.filter(F.col("amount") > 0).withColumn(
        "day", F.col("placed_at").cast("date")
    )
    paid = deduplicate_by_key(
        payments, "settlement_id", "customer_id", "day", F.col("amount").alias("paid")
    )
    ordered = deduplicate_by_key(
        orders, "order_id", "customer_id", "day", F.col("amount").alias("ordered")
    )
    sum_exprs = [total(name).alias(name) for name in ("paid", "ordered")]
    # Both sides have one row per customer and day, so the number of days bounds the join fan-out.
    daily = paid.unionByName(ordered, allowMissingColumns=True).groupBy(
        "customer_id", "day"
    )
    in_period = F.datediff("day", "block_date").between(1, days)
    same_customer = F.col("kdnr") == F.col("customer_id")
    activity = subjects.join(daily.agg(*sum_exprs), same_customer & in_period, "left")
    return activity.groupBy("kdnr", "block_date").agg(*sum_exprs)
