"""Customers who are blocked only because their payments have not been applied."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.credit import blocks, position_aggregates
from duewatch.functions.money import total
from duewatch.operators.books import filter_posted_as_of
from duewatch.operators.feeds import deduplicate_by_key
from duewatch.operators.limits import current_limits
from duewatch.operators.report import with_report_metrics
from duewatch.plans.inputs import Inputs


def blocks_lifted_by_unapplied_cash(
    invoices: DataFrame, limits: DataFrame, settlements: DataFrame, settings: Settings
) -> DataFrame:
    """Return customers who would be unblocked by applying `unapplied` cash to their oldest debts.

    The export omits payments with no invoice reference. They are included here, net of bounced
    payments, if posted by the reporting time. Output metrics reflect the applied cash.
    """
    today = F.lit(settings.today)
    unapplied = F.col("unapplied")
    is_unapplied = (F.col("kind") == "payment") & F.col("invoice_id").isNull()
    payments = filter_posted_as_of(settlements, settings.as_of).filter(is_unapplied)
    unapplied_cash = (
        deduplicate_by_key(payments, "settlement_id", "customer_id", "amount")
        .groupBy("customer_id")
        .agg(total("amount").alias("unapplied"))
        .filter(unapplied > 0)
    )
    # Aggregating to one row per customer and due date bounds this window by the date range.
    cumulative_debt = F.sum("debts").over(
        Window.partitionBy("customer_id").orderBy("due_date")
    )
    positions = (
        invoices.groupBy("customer_id", "due_date")
        .agg(
            *position_aggregates(today),
            total("amount", F.col("amount") > 0).alias("debts")
        )
        .join(unapplied_cash, "customer_id")
        .withColumn("stays_unpaid", cumulative_debt > unapplied)
        .groupBy("customer_id", unapplied)
        .agg(
            F.sum("open_sum").alias("open_sum"),
            F.sum("due_sum").alias("due_sum"),
            F.min("first_due").alias("first_due"),
            F.min(F.when(F.col("stays_unpaid"), F.col("due_date"))).alias(
                "first_unpaid"
            ),
        )
        .join(current_limits(limits), "customer_id", "left")
    )
    adjusted_cols = {
        "open_sum": F.col("open_sum") - unapplied,
        "due_sum": F.greatest(F.col("due_sum") - unapplied, F.lit(0)),
        "first_due": F.col("first_unpaid"),
    }
    blocked = with_report_metrics(positions, today).filter(blocks(settings.policy))
    unblocked = with_report_metrics(blocked.withColumns(adjusted_cols), today).filter(
        ~blocks(settings.policy)
    )
    return unblocked.select(
        "customer_id",
        unapplied,
        F.col("Total_Open").alias("total_open"),
        F.col("Total_Due").alias("total_due"),
        F.col("Oldest_Invoice").alias("oldest_invoice"),
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Re-evaluate blocks from the invoice and limit exports, net of unapplied `settlements`."""
    inputs = Inputs(spark, data_dir, settings)
    return blocks_lifted_by_unapplied_cash(
        inputs.invoices(), inputs.limits(), inputs.table("settlements"), settings
    )
