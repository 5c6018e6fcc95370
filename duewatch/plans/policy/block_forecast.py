"""Forecast the date each unblocked customer will be blocked, assuming no further payments."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, CreditPolicy, Settings
from duewatch.functions.credit import arrears_rule, limit_rule
from duewatch.functions.money import total
from duewatch.operators.limits import current_limits
from duewatch.operators.report import with_report_metrics
from duewatch.plans.inputs import Inputs


def forecast_blocks(
    invoices: DataFrame,
    limits: DataFrame,
    today: date,
    policy: CreditPolicy = CreditPolicy(),
    horizon_days: int = 90,
) -> DataFrame:
    """Return the first block date within the horizon and its metrics for each unblocked customer.

    The decision can change only when an invoice falls due or the oldest one exceeds the age limit,
    so only those dates are evaluated.
    """
    horizon = today + timedelta(days=horizon_days)
    is_positive = F.col("amount") > 0
    # Clamp due dates outside the horizon to bound the size of the window partitions below.
    period_start = F.least(
        F.greatest("due_date", F.lit(today)), F.lit(horizon + timedelta(days=1))
    )
    period_totals = invoices.groupBy("customer_id", period_start.alias("since")).agg(
        F.sum("amount").alias("open"),
        total("amount", is_positive).alias("falls_due"),
        F.min(F.when(is_positive, F.col("due_date"))).alias("earliest"),
    )
    customer_window = Window.partitionBy("customer_id")
    periods = period_totals.withColumns(
        {
            "open_sum": F.sum("open").over(customer_window),
            "first_due": F.min("earliest").over(customer_window),
            "due_sum": F.sum("falls_due").over(customer_window.orderBy("since")),
            "until": F.lead("since").over(customer_window.orderBy("since")),
        }
    )
    age_breach_date = F.date_add("first_due", policy.max_age_days + 1)
    period_end = F.least(F.date_sub("until", 1), F.lit(horizon))
    candidates = (
        periods.join(current_limits(limits), "customer_id", "left")
        .withColumn(
            "day", F.explode(F.array_distinct(F.array("since", age_breach_date)))
        )
        .filter(F.col("day").between(F.col("since"), period_end))
    )
    first_block = F.min(
        F.struct(
            F.col("day").alias("block_date"),
            F.col("Oldest_Invoice").alias("oldest_invoice"),
            F.col("Total_Due").alias("total_due"),
            F.col("Due_In_Percent_Of_Total").alias("due_share"),
        )
    )
    # Limit exhaustion is constant over time, so customers matching the limit rule are already blocked.
    return (
        with_report_metrics(candidates, F.col("day"))
        .filter(arrears_rule(policy) & ~limit_rule(policy))
        .groupBy("customer_id")
        .agg(first_block.alias("first"))
        .select("customer_id", "first.*")
        .filter(F.col("block_date") > today)
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Forecast blocks for the next 90 days from the invoice and limit exports."""
    inputs = Inputs(spark, data_dir, settings)
    return forecast_blocks(
        inputs.invoices(), inputs.limits(), settings.today, settings.policy
    )
