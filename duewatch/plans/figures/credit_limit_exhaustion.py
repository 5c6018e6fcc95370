"""Compute each customer's credit utilization as a fraction of their credit limit."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULTS, Settings
from duewatch.operators.metrics import credit_limit_exhaustion
from duewatch.plans.inputs import Inputs


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Divide the balances in `invoice_export` by the limits in `limit_export`."""
    inputs = Inputs(spark, data_dir, settings)
    return credit_limit_exhaustion(inputs.invoices(), inputs.limits())
