"""Compute the number of days each customer's oldest invoice is overdue."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULTS, Settings
from duewatch.operators.metrics import oldest_overdue_days
from duewatch.plans.inputs import Inputs


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute days overdue for customers with a positive invoice in `invoice_export`."""
    inputs = Inputs(spark, data_dir, settings)
    return oldest_overdue_days(inputs.invoices(), settings.today)
