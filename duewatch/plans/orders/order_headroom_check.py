"""Accept or reject new orders sequentially against each customer's remaining credit.

Rejected orders consume no credit, so each decision depends on all earlier ones and a running total
only works when all orders fit. Low-volume customers are handled by folding over an array of their
orders. High-volume customers are resolved iteratively with distributed scans.
"""

from functools import reduce
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.credit import max_allowed_balance
from duewatch.functions.dates import timestamp_ntz_literal
from duewatch.functions.money import TOTAL_TYPE, total
from duewatch.operators.feeds import deduplicate_by_key
from duewatch.operators.joins import lookup_join
from duewatch.operators.limits import current_limits
from duewatch.operators.ordered import running_total, scan_in_order
from duewatch.plans.inputs import Inputs
from duewatch.sources.workspace import materialize, materialize_with_metrics

_CUSTOMER_KEY = ["customer_id"]
_SORT_COLUMNS = ["placed_at", "order_id"]
_ORDER_COLUMNS = ["customer_id", *_SORT_COLUMNS, "amount"]


def order_headroom_check(
    orders: DataFrame,
    invoices: DataFrame,
    limits: DataFrame,
    settings: Settings,
    max_walk: int = 2000,
) -> DataFrame:
    """Return orders placed since the reporting time, with `accepted` and `exposure_after`.

    An order is accepted if the sum of the unpaid balance, previously accepted orders and its own
    amount is within the limit tolerance. `max_walk` caps the number of orders collected into one
    array; it selects the algorithm and does not affect the result.
    """
    is_new = (F.col("placed_at") >= timestamp_ntz_literal(settings.as_of)) & (
        F.col("amount") > 0
    )
    new_orders = orders.filter(is_new & F.col("customer_id").isNotNull())
    unique_orders = deduplicate_by_key(
        new_orders, "order_id", "customer_id", "placed_at", "amount"
    )
    order_totals = unique_orders.groupBy(_CUSTOMER_KEY).agg(
        F.count("*").alias("count"), total("amount").alias("sum")
    )
    is_high_volume = F.col("count") > max_walk
    all_fit = _fits_headroom(F.col("sum"))
    accounts, metrics = materialize_with_metrics(
        _with_exposure_and_headroom(order_totals, invoices, limits, settings),
        long=F.count_if(is_high_volume),
    )
    enriched = lookup_join(
        unique_orders, accounts, _CUSTOMER_KEY, "inner", keys_like=new_orders
    )
    low_volume = enriched.filter(~is_high_volume)
    used = F.sum("amount").over(
        Window.partitionBy(_CUSTOMER_KEY).orderBy(_SORT_COLUMNS)
    )
    decisions = _select_output_columns(
        low_volume.filter(all_fit), F.lit(True), used
    ).union(_fold_orders(low_volume.filter(~all_fit)))
    if metrics["long"]:
        decisions = decisions.unionByName(
            _decide_orders_iteratively(enriched.filter(is_high_volume))
        )
    return decisions


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Check `order_requests` since the reporting time against the invoice and limit exports."""
    inputs = Inputs(spark, data_dir, settings)
    orders = inputs.table("order_requests")
    return order_headroom_check(orders, inputs.invoices(), inputs.limits(), settings)


def _with_exposure_and_headroom(
    customers: DataFrame, invoices: DataFrame, limits: DataFrame, settings: Settings
) -> DataFrame:
    """Add the `opening` exposure and remaining `headroom`, which is null if there is no limit."""
    balances = invoices.groupBy("customer_id").agg(F.sum("amount").alias("balance"))
    # Amounts have four decimal places, so flooring to that scale loses no usable credit.
    max_balance = F.floor(
        max_allowed_balance(F.col("credit_limit"), settings.policy), F.lit(4)
    )
    opening = F.zeroifnull("balance").cast(TOTAL_TYPE)
    return (
        customers.join(balances, "customer_id", "left")
        .join(current_limits(limits), "customer_id", "left")
        .withColumns(
            {"opening": opening, "headroom": (max_balance - opening).cast(TOTAL_TYPE)}
        )
        .drop("balance", "credit_limit")
    )


def _fits_headroom(amount: Column) -> Column:
    return F.coalesce(amount <= F.col("headroom"), F.lit(True))


def _select_output_columns(
    orders: DataFrame, accepted: Column, used: Column
) -> DataFrame:
    exposure = (F.col("opening") + used).cast(TOTAL_TYPE).alias("exposure_after")
    return orders.select(
        "order_id", "customer_id", "amount", accepted.alias("accepted"), exposure
    )


def _fold_orders(orders: DataFrame) -> DataFrame:
    """Decide orders by folding over a small sorted array per customer, tracking the credit used."""

    def append_usage(acc: Column, order: Column) -> Column:
        before = F.element_at(acc, -1)
        after = (before + order["amount"]).cast(TOTAL_TYPE)
        return F.concat(
            acc, F.array(F.when(_fits_headroom(after), after).otherwise(before))
        )

    with_usage = (
        orders.groupBy("customer_id", "opening", "headroom")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_SORT_COLUMNS, "amount"))).alias(
                "order"
            )
        )
        .withColumn(
            "before",
            F.aggregate("order", F.array(F.lit(0).cast(TOTAL_TYPE)), append_usage),
        )
        .withColumn("after", F.slice("before", 2, F.size("order")))
        .select(
            "customer_id", "opening", F.inline(F.arrays_zip("order", "before", "after"))
        )
        .filter(F.col("order").isNotNull())
    )
    return _select_output_columns(
        with_usage.select("*", "order.*"),
        F.col("after") > F.col("before"),
        F.col("after"),
    )


def _decide_orders_iteratively(orders: DataFrame) -> DataFrame:
    """Speculatively accept orders within a threshold, keeping each pass up to its first mismatch.

    The threshold alternates between the full headroom, which usually resolves all orders at once,
    and half of it, which guarantees that the headroom halves and bounds passes at O(log headroom).
    """
    pending = materialize(orders.select(*_ORDER_COLUMNS, "opening", "headroom"))
    resolved_batches = []
    for headroom_divisor in cycle((1, 2)):
        pass_result, metrics = materialize_with_metrics(
            _resolve_pending_orders(pending, headroom_divisor),
            pending=F.count_if(F.col("accepted").isNull()),
        )
        resolved_batches.append(pass_result.filter(F.col("accepted").isNotNull()))
        if not metrics["pending"]:
            break
        pending = pass_result.filter(F.col("accepted").isNull()).drop("accepted")
    used = running_total(F.when(F.col("accepted"), F.col("amount")).otherwise(0))
    resolved = reduce(DataFrame.union, resolved_batches)
    with_usage = scan_in_order(
        resolved, _CUSTOMER_KEY, _SORT_COLUMNS, keys_like=resolved, used=used
    )
    return _select_output_columns(with_usage, F.col("accepted"), F.col("used"))


def _resolve_pending_orders(pending: DataFrame, headroom_divisor: int) -> DataFrame:
    """Set `accepted` for orders resolved in this pass and reduce the headroom for the rest."""
    amount = F.col("amount")
    sort_key = F.struct(*_SORT_COLUMNS)
    assumed_to_fit = _fits_headroom(amount * headroom_divisor)
    speculative_amount = F.when(assumed_to_fit, amount).otherwise(0)
    speculative_total = running_total(speculative_amount)
    scanned = scan_in_order(
        pending,
        _CUSTOMER_KEY,
        _SORT_COLUMNS,
        keys_like=pending,
        guessed=speculative_total,
    )
    scanned = materialize(
        scanned.withColumn("before", F.col("guessed") - speculative_amount)
    )
    fits = _fits_headroom(F.col("before") + amount)
    remaining_headroom = (
        F.col("headroom") - F.col("before") - F.when(fits, amount).otherwise(0)
    )
    first_mismatch = F.min(
        F.struct(
            sort_key.alias("turn"),
            remaining_headroom.cast(TOTAL_TYPE).alias("headroom"),
        )
    )
    mismatches = (
        scanned.filter(fits != assumed_to_fit)
        .groupBy("customer_id")
        .agg(first_mismatch.alias("mistake"))
    )
    is_verified = F.coalesce(sort_key <= F.col("mistake.turn"), F.lit(True))
    accepted = F.when(is_verified, fits).when(amount > F.col("mistake.headroom"), False)
    return lookup_join(scanned, mismatches, _CUSTOMER_KEY).select(
        *_ORDER_COLUMNS, "opening", "mistake.headroom", accepted.alias("accepted")
    )
