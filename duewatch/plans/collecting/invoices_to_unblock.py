"""Compute how many of their oldest invoices each blocked customer must pay to be unblocked."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, CreditPolicy, Settings
from duewatch.functions.credit import blocks
from duewatch.functions.money import TOTAL_TYPE
from duewatch.operators.exports import FILE_ORDER
from duewatch.operators.joins import lookup_join
from duewatch.operators.metrics import ageable_invoices
from duewatch.operators.ordered import (
    next_non_null,
    row_number,
    running_total,
    scan_in_order,
)
from duewatch.operators.report import customer_positions, with_report_metrics
from duewatch.plans.inputs import Inputs
from duewatch.sources.workspace import materialize


def invoices_to_unblock(
    invoices: DataFrame,
    limits: DataFrame,
    today: date,
    policy: CreditPolicy = CreditPolicy(),
) -> DataFrame:
    """Return the minimum number of invoices to pay, their total and their latest due date.

    The values are null if no payment unblocks the customer. With credit notes, paying one more
    invoice can block a customer again, so every invoice count is evaluated.
    """
    lines = materialize(
        invoices.select("customer_id", "due_date", *FILE_ORDER, "amount")
    )
    positions = customer_positions(lines, limits, today, F.count("*").alias("lines"))
    blocked = with_report_metrics(positions, F.lit(today)).filter(blocks(policy))
    blocked = materialize(blocked.select(positions.columns).drop("first_due"))
    cumulative_payments = scan_in_order(
        lookup_join(ageable_invoices(lines), blocked, ["customer_id"], "inner"),
        ["customer_id"],
        ["due_date", *FILE_ORDER],
        keys_like=lines,
        paid_lines=row_number(),
        paid=running_total("amount"),
        first_due=next_non_null("due_date"),
    )
    # Due invoices sort first, so payments reduce the due balance until it reaches zero.
    remaining_balances = cumulative_payments.withColumns(
        {
            "open_sum": F.col("open_sum") - F.col("paid"),
            "due_sum": F.greatest(F.col("due_sum") - F.col("paid"), F.lit(0)),
        }
    )
    required_payments = (
        with_report_metrics(remaining_balances, F.lit(today))
        .filter((F.col("paid_lines") == F.col("lines")) | ~blocks(policy))
        .groupBy("customer_id")
        .agg(
            F.min("paid_lines").alias("invoices_to_pay"),
            F.min("paid").cast(TOTAL_TYPE).alias("amount_to_pay"),
            F.min("due_date").alias("last_due_date"),
        )
    )
    return blocked.select("customer_id").join(required_payments, "customer_id", "left")


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the payments required to unblock customers from the invoice and limit exports."""
    inputs = Inputs(spark, data_dir, settings)
    return invoices_to_unblock(
        inputs.invoices(), inputs.limits(), settings.today, settings.policy
    )
