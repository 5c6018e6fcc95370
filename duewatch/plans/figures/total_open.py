"""Compute each customer's open balance, net of credit notes."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULTS, Settings
from duewatch.operators.metrics import total_open
from duewatch.plans.inputs import Inputs


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Sum all valid lines of `invoice_export` by customer."""
    inputs = Inputs(spark, data_dir, settings)
    return total_open(inputs.invoices())
