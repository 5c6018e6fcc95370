"""Compute the fraction of each customer's balance that is due."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULTS, Settings
from duewatch.operators.metrics import due_share
from duewatch.plans.inputs import Inputs


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Divide each customer's due amount in `invoice_export` by their balance."""
    inputs = Inputs(spark, data_dir, settings)
    return due_share(inputs.invoices(), settings.today)
