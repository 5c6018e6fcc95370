"""Enrich orders with the customer's current credit limit without dropping or duplicating rows."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULTS, Settings
from duewatch.operators.limits import attach_credit_limit
from duewatch.plans.inputs import Inputs


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Look up the limit in `limit_export` for every row of `order_requests`."""
    inputs = Inputs(spark, data_dir, settings)
    orders = inputs.table("order_requests").select("order_id", "customer_id", "amount")
    return attach_credit_limit(orders, inputs.limits())
