"""Compute each customer's total amount due."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULTS, Settings
from duewatch.operators.metrics import total_due
from duewatch.plans.inputs import Inputs


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Sum the amounts in `invoice_export` that are due as of the reporting date."""
    inputs = Inputs(spark, data_dir, settings)
    return total_due(inputs.invoices(), settings.today)
