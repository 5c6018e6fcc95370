"""Match lump-sum payments with no invoice reference to open invoices and credit notes.

A proposal always sums to the exact payment amount, using items issued by its value date. With many
items, some subset matches almost any amount by chance, so only bundles that follow real payment
patterns are proposed. With open items sorted by invoice date or by due date, a bundle is

* one item, or a subset of a few consecutive items;
* all items up to a given position; or
* all items from one day or month, optionally excluding a disputed one.

Each item generates a fixed number of bundles, so every account is searched in the same way,
with a single join on customer and amount.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from duewatch.operators.books import open_items, unapplied_receipts
from duewatch.operators.joins import lookup_join
from duewatch.operators.ordered import (
    row_number,
    running_max,
    running_total,
    scan_in_order,
)
from duewatch.plans.cash.remittance_matching import match_remittances
from duewatch.plans.inputs import Inputs
from duewatch.sources.workspace import materialize

# Each account has two item lists: one sorted by invoice date, one by due date (`by_due_date`).
_ITEM_LIST_KEYS = ["customer_id", "by_due_date"]
_PROPOSAL_SCHEMA = (
    "struct<items: long, by_due_date: boolean, last: long, skipped: array<long>, method: string, "
    "first: long>"
)
_POSITIONS_PER_ROW = 10_000


def match_lump_payments(
    ledger: DataFrame, settlements: DataFrame, window_size: int = 5
) -> DataFrame:
    """Return one row per payment and proposed item, or one with a null `invoice_id` if unmatched.

    Payments and items of equal amount are paired by rank. Otherwise each `method` (bundle type)
    contributes its earliest fully issued match, and the one with the fewest `items` is selected.
    `window_size` is the number of consecutive items from which any subset may be chosen. An item is
    `contested` if it is proposed for multiple payments, for example when it was paid twice.
    """
    remittance_matches = match_remittances(ledger, settlements).filter(
        F.col("status") == "matched"
    )
    payments = materialize(
        unapplied_receipts(settlements).join(
            remittance_matches, "settlement_id", "anti"
        )
    )
    sort_date = F.when(F.col("by_due_date"), F.col("due_date")).otherwise(
        F.col("invoice_date")
    )
    item_lists = (
        open_items(ledger, settlements, payments)
        .withColumn("by_due_date", F.explode(F.lit([False, True])))
        .select(
            *_ITEM_LIST_KEYS,
            sort_date.alias("day"),
            "invoice_id",
            "invoice_date",
            "remainder",
        )
    )
    measures = {
        "place": row_number(),
        "reach": running_total("remainder"),
        "complete": running_max("invoice_date"),
    }
    items = materialize(
        scan_in_order(item_lists, _ITEM_LIST_KEYS, ["day", "invoice_id"], **measures)
    )
    positions = materialize(
        _explode_positions(_select_best_proposals(payments, items, window_size))
    )
    proposed_items = materialize(
        lookup_join(positions, items, [*_ITEM_LIST_KEYS, "place"])
    )
    contested_flags = proposed_items.groupBy("invoice_id").agg(
        (F.count("*") > 1).alias("contested")
    )
    return lookup_join(proposed_items, contested_flags, ["invoice_id"]).select(
        "settlement_id",
        "customer_id",
        F.col("amount").alias("payment_amount"),
        "method",
        "items",
        "invoice_id",
        F.col("remainder").alias("open_amount"),
        "contested",
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Propose open ledger items for the unmatched `settlements`."""
    return match_lump_payments(*Inputs(spark, data_dir, settings).books())


def _select_best_proposals(
    payments: DataFrame, items: DataFrame, window_size: int
) -> DataFrame:
    """Return each payment with the fields of its best proposal (see `_build_proposal`)."""
    join_keys = ["customer_id", "amount"]
    # Force a sort-merge join: Spark underestimates the bundles' size and could broadcast them.
    bundles = _build_bundles(items, window_size).hint("merge")
    candidates = materialize(
        bundles.join(payments.select(join_keys).distinct(), join_keys, "left_semi")
    )
    smallest_proposals = (
        lookup_join(payments, candidates, join_keys, "inner")
        .filter(F.col("issued") <= F.col("value_date"))
        .groupBy("settlement_id")
        .agg(F.min("proposal").alias("smallest"))
    )
    return (
        payments.join(
            _match_equal_amounts_by_rank(payments, items), "settlement_id", "left"
        )
        .join(smallest_proposals, "settlement_id", "left")
        .withColumn("proposal", F.coalesce("in_turn", "smallest"))
        .select(*payments.columns, "proposal.*")
    )


def _match_equal_amounts_by_rank(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Pair the n-th payment with the n-th item per customer and amount, as for standing orders."""

    def add_rank(df: DataFrame, *order_by: str) -> DataFrame:
        return scan_in_order(
            df, ["customer_id", "amount"], order_by, df, turn=row_number()
        )

    items_by_invoice_date = items.filter(~F.col("by_due_date"))
    ranked_items = add_rank(
        items_by_invoice_date.withColumnRenamed("remainder", "amount"), "place"
    )
    return (
        add_rank(payments, "value_date", "settlement_id")
        .join(ranked_items, ["customer_id", "amount", "turn"])
        .filter(F.col("invoice_date") <= F.col("value_date"))
        .select(
            "settlement_id", _build_proposal("item", "place", "place").alias("in_turn")
        )
    )


def _build_proposal(
    method: str, first_col: str, last_col: str, skipped: Column | None = None
) -> Column:
    """Build a proposal struct for positions `first_col` to `last_col`, excluding `skipped`."""
    skipped = F.array() if skipped is None else skipped
    item_count = F.col(last_col) - F.col(first_col) + 1 - F.size(skipped)
    return F.struct(
        item_count, "by_due_date", last_col, skipped, F.lit(method), first_col
    ).cast(_PROPOSAL_SCHEMA)


def _build_bundles(items: DataFrame, window_size: int) -> DataFrame:
    """Return the `proposal` with the earliest `issued` date per customer, amount and method."""
    single_item = _build_proposal("item", "place", "place")
    oldest_items = _build_proposal("oldest_items", "one", "place")
    bundle_dfs = [
        items.select("customer_id", "remainder", "invoice_date", single_item),
        items.withColumn("one", F.lit(1)).select(
            "customer_id", "reach", "complete", oldest_items
        ),
        _build_sliding_window_bundles(items, window_size),
        *_build_period_bundles(items, "same_day", F.col("day")),
        *_build_period_bundles(items, "same_month", F.last_day("day")),
    ]
    return (
        reduce(DataFrame.union, bundle_dfs)
        .toDF("customer_id", "amount", "issued", "proposal")
        .groupBy("customer_id", "amount", "proposal.method")
        .agg(F.min(F.struct("issued", "proposal")).alias("earliest"))
        .select("customer_id", F.col("amount").try_cast(AMOUNT_TYPE), "earliest.*")
    )


def _build_period_bundles(
    items: DataFrame, method: str, period: Column
) -> tuple[DataFrame, DataFrame]:
    """Build the bundles of all items in a period, and their leave-one-out variants."""
    items = items.withColumn("period", period)
    keys = [*_ITEM_LIST_KEYS, "period"]
    period_totals = items.groupBy(keys).agg(
        F.sum("remainder").cast(TOTAL_TYPE).alias("sum"),
        F.max("invoice_date").alias("issued"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
    )
    period_totals = period_totals.filter(F.col("last") > F.col("first"))
    leave_one_out = _build_proposal(
        f"{method}_less_one", "first", "last", F.array("place")
    )
    return (
        period_totals.select(
            "customer_id", "sum", "issued", _build_proposal(method, "first", "last")
        ),
        lookup_join(items, period_totals, keys, "inner").select(
            "customer_id", F.col("sum") - F.col("remainder"), "issued", leave_one_out
        ),
    )


def _build_sliding_window_bundles(items: DataFrame, window_size: int) -> DataFrame:
    """Bundle each item with every non-empty subset of the preceding `window_size - 1` items."""
    last_position = F.col("last")
    window_items = F.col("nearby")
    item = F.struct("place", "invoice_date", "remainder")
    subset = F.filter(
        window_items, lambda x: F.bit_get("mask", last_position - x["place"]) == 1
    )
    amounts = F.col("chosen.remainder")
    return (
        items.withColumn(
            "last", F.explode(F.sequence("place", F.col("place") + window_size - 1))
        )
        .groupBy(*_ITEM_LIST_KEYS, "last")
        .agg(F.collect_list(item).alias("nearby"))
        .filter(
            (F.array_max("nearby.place") == last_position) & (F.size(window_items) > 1)
        )
        .withColumn(
            "mask", F.explode(F.expr("sequence(3, shiftleft(1, size(nearby)), 2)"))
        )
        .withColumn("chosen", subset)
        .withColumn("first", F.array_min("chosen.place"))
        .withColumn(
            "skipped",
            F.array_except(F.sequence("first", last_position), "chosen.place"),
        )
        .select(
            "customer_id",
            F.aggregate(
                amounts,
                F.lit(0).cast(TOTAL_TYPE),
                lambda acc, x: (acc + x).cast(TOTAL_TYPE),
            ),
            F.array_max("chosen.invoice_date"),
            _build_proposal("neighbours", "first", "last", F.col("skipped")),
        )
    )


def _explode_positions(proposals: DataFrame) -> DataFrame:
    """Explode proposals to one row per position (`place`), in two steps to limit array size."""
    chunk_starts = F.sequence("first", "last", F.lit(_POSITIONS_PER_ROW))
    positions = F.sequence(
        "start", F.least(F.col("start") + _POSITIONS_PER_ROW - 1, "last")
    )
    return (
        proposals.withColumn("start", F.explode_outer(chunk_starts))
        .withColumn("place", F.explode_outer(positions))
        .filter(F.col("place").isNull() | ~F.array_contains("skipped", F.col("place")))
    )
