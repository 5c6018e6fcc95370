"""Add the due amount to each unpaid invoice."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULTS, Settings
from duewatch.operators.metrics import with_due_amount
from duewatch.plans.inputs import Inputs


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the valid lines of `invoice_export` with `due_amount` as of the reporting date."""
    inputs = Inputs(spark, data_dir, settings)
    return with_due_amount(inputs.invoices(), settings.today)
