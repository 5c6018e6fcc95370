"""Invoices issued although the customer ended that day too far over the limit then in force."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, CreditPolicy, Settings
from duewatch.functions.credit import max_allowed_balance
from duewatch.functions.money import TOTAL_TYPE, ratio
from duewatch.operators.books import account_entries, ledger_invoices
from duewatch.operators.joins import lookup_join
from duewatch.operators.limits import daily_limits
from duewatch.operators.skew import find_hot_keys
from duewatch.plans.inputs import Inputs

_COLUMNS = [
    "invoice_id",
    "customer_id",
    "invoice_date",
    "amount",
    "balance",
    "credit_limit",
]


def invoices_over_limit(
    ledger: DataFrame,
    settlements: DataFrame,
    changes: DataFrame,
    policy: CreditPolicy = CreditPolicy(),
) -> DataFrame:
    """Return invoices breaching a positive limit, with that day's balance, limit and exhaustion."""
    customers = (
        ledger.select("customer_id").union(settlements.select("customer_id")).dropna()
    )
    is_hot = find_hot_keys(customers, ["customer_id"]).is_hot()
    is_regular = ~is_hot & F.col("customer_id").isNotNull()
    feeds = (ledger, settlements, changes)
    regular_breaches = _audit_by_entry(
        *(feed.filter(is_regular) for feed in feeds), policy
    )
    hot_breaches = _audit_by_day(*(feed.filter(is_hot) for feed in feeds), policy)
    return regular_breaches.unionByName(hot_breaches).withColumn(
        "exhaustion", ratio("balance", "credit_limit")
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Audit the ledger against the settlements and `limit_changes`."""
    inputs = Inputs(spark, data_dir, settings)
    return invoices_over_limit(
        *inputs.books(), inputs.table("limit_changes"), settings.policy
    )


def _audit_by_entry(
    ledger: DataFrame, settlements: DataFrame, changes: DataFrame, policy: CreditPolicy
) -> DataFrame:
    """Flag invoices in the running balance pass. Each customer's rows must fit in one task."""
    is_billed = (F.col("entry_type") == "invoice") & (F.col("amount") > 0)
    movements = account_entries(ledger, settlements).select(
        "customer_id",
        F.col("entry_date").alias("day"),
        "amount",
        is_billed.alias("is_billed"),
        F.when(is_billed, F.col("entry_id")).alias("invoice_id"),
    )
    return (
        _over_limit(movements, changes, policy)
        .filter(F.col("is_billed") & F.col("day").isNotNull())
        .withColumnRenamed("day", "invoice_date")
        .select(_COLUMNS)
    )


def _audit_by_day(
    ledger: DataFrame, settlements: DataFrame, changes: DataFrame, policy: CreditPolicy
) -> DataFrame:
    """Join invoices to over-limit days. Daily aggregation bounds the window partition size."""
    movements = (
        account_entries(ledger, settlements)
        .groupBy("customer_id", F.col("entry_date").alias("day"))
        .agg(F.sum("amount").alias("amount"))
    )
    breaches = _over_limit(movements, changes, policy).drop("amount")
    # Filter after deduplication so that Spark can reuse the shuffle from the account entries.
    positive_invoices = ledger_invoices(ledger).filter(F.col("amount") > 0)
    flagged = lookup_join(
        positive_invoices,
        breaches.withColumnRenamed("day", "invoice_date"),
        ["customer_id", "invoice_date"],
        "inner",
        keys_like=ledger,
    )
    return flagged.select(_COLUMNS)


def _over_limit(
    movements: DataFrame, changes: DataFrame, policy: CreditPolicy
) -> DataFrame:
    """Return movements whose end-of-day `balance` exceeds the tolerance on `credit_limit`."""
    # Encode "no limit" as 0 so that null can mean "unchanged" in the forward fill below.
    limit_updates = daily_limits(changes).fillna(0, subset=["credit_limit"])
    # The default range frame includes all same-day rows, so each row gets end-of-day values.
    running_window = Window.partitionBy("customer_id").orderBy("day")
    amount = F.col("amount")
    limit = F.col("credit_limit")
    end_of_day_columns = {
        "balance": F.sum(amount).over(running_window).cast(TOTAL_TYPE),
        "credit_limit": F.last(limit, ignorenulls=True).over(running_window),
    }
    is_over_limit = (limit > 0) & (
        F.col("balance") > max_allowed_balance(limit, policy)
    )
    timeline = movements.unionByName(limit_updates, allowMissingColumns=True)
    return timeline.withColumns(end_of_day_columns).filter(
        amount.isNotNull() & is_over_limit
    )
