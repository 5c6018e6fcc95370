"""Join balance, days overdue, credit limit and new orders for every customer with any of them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.dates import timestamp_ntz_literal
from duewatch.operators.limits import current_limits
from duewatch.operators.metrics import aggregate_by_customer, merge_customer_metrics
from duewatch.plans.inputs import Inputs


def build_customer_overview(
    invoices: DataFrame, limits: DataFrame, orders: DataFrame, as_of: datetime
) -> DataFrame:
    """Combine the four metrics into one row per customer, with null for any missing metric."""
    days_overdue = F.datediff(F.lit(as_of.date()), "first_due")
    balances = aggregate_by_customer(invoices, as_of.date()).select(
        "customer_id",
        F.col("open_sum").alias("total_open"),
        F.when(days_overdue >= 0, days_overdue).alias("oldest_overdue_days"),
    )
    new_orders = (
        orders.filter(
            (F.col("placed_at") >= timestamp_ntz_literal(as_of))
            & F.col("customer_id").isNotNull()
        )
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("new_orders"))
    )
    return merge_customer_metrics(balances, current_limits(limits).dropna(), new_orders)


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Merge the metrics from both export tables and `order_requests`."""
    inputs = Inputs(spark, data_dir, settings)
    orders = inputs.table("order_requests")
    return build_customer_overview(
        inputs.invoices(), inputs.limits(), orders, settings.as_of
    )
