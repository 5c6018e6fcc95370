"""Individual credit metrics computed from typed invoices.

`report.credit_report` computes the same metrics from the same expressions in one aggregation.
"""

from collections import Counter
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions import credit
from duewatch.functions.money import round2
from duewatch.operators.limits import current_limits


def with_due_amount(invoices: DataFrame, today: date) -> DataFrame:
    """Add `due_amount`: the amount if it is positive and due by `today`, else 0."""
    return invoices.withColumn("due_amount", credit.due_amount(F.lit(today)))


def ageable_invoices(invoices: DataFrame, due_by: date | None = None) -> DataFrame:
    """Return the invoices subject to aging: positive amounts, due by `due_by` if it is given."""
    positive = invoices.filter(F.col("amount") > 0)
    return positive.filter(F.col("due_date") <= due_by) if due_by else positive


def aggregate_by_customer(
    invoices: DataFrame, today: date, *extra_aggs: Column
) -> DataFrame:
    """Compute each customer's exact `open_sum`, `due_sum` and `first_due`, plus `extra_aggs`."""
    return invoices.groupBy("customer_id").agg(
        *credit.position_aggregates(F.lit(today)), *extra_aggs
    )


def total_open(invoices: DataFrame) -> DataFrame:
    """Compute `Total_Open`: each customer's balance, net of credit notes."""
    return invoices.groupBy("customer_id").agg(
        round2(F.sum("amount")).alias("Total_Open")
    )


def total_due(invoices: DataFrame, today: date) -> DataFrame:
    """Compute `Total_Due`: each customer's amount due by `today`, ignoring credit notes."""
    return _compute_customer_metric(invoices, today, "Total_Due")


def due_share(invoices: DataFrame, today: date) -> DataFrame:
    """Compute `Due_In_Percent_Of_Total`: the unclamped due-to-open ratio, null at zero balance."""
    return _compute_customer_metric(invoices, today, "Due_In_Percent_Of_Total")


def oldest_overdue_days(invoices: DataFrame, today: date) -> DataFrame:
    """Compute `Oldest_Invoice`: the maximum days overdue, or 0 if nothing is due.

    Only customers with a positive invoice are included.
    """
    return _compute_customer_metric(ageable_invoices(invoices), today, "Oldest_Invoice")


def credit_limit_exhaustion(invoices: DataFrame, limits: DataFrame) -> DataFrame:
    """Compute `Credit_Limit_Exhaustion` per customer: balance / limit, or -10 without a limit."""
    exhaustion = credit.exhaustion(F.col("Total_Open"), F.col("credit_limit"))
    balances = total_open(invoices).join(current_limits(limits), "customer_id", "left")
    return balances.select("customer_id", exhaustion.alias("Credit_Limit_Exhaustion"))


def merge_customer_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Merge metric tables into one wide row for every customer found in any of them.

    Each input must have one row per customer. A union followed by an aggregation takes one
    shuffle, whereas a chain of full outer joins would take one per table.
    """
    column_counts = Counter(
        name for df in metric_dfs for name in df.columns if name != "customer_id"
    )
    if duplicates := [name for name, count in column_counts.items() if count > 1]:
        raise ValueError(f"more than one table has the metrics {duplicates}")
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return unioned.groupBy("customer_id").agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in column_counts)
    )


def _compute_customer_metric(invoices: DataFrame, today: date, name: str) -> DataFrame:
    metric = credit.invoice_metrics(F.lit(today))[name]
    return aggregate_by_customer(invoices, today).select(
        "customer_id", metric.alias(name)
    )
