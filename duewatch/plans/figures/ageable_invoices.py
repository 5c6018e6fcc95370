"""List the positive, due invoices used for the oldest-invoice metric, with their days overdue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.operators.exports import FILE_ORDER
from duewatch.operators.metrics import ageable_invoices
from duewatch.plans.inputs import Inputs


def age_invoices(invoices: DataFrame, today: date) -> DataFrame:
    """Return the positive invoices due by `today`, with `days_overdue` (0 on the due date)."""
    days_overdue = F.datediff(F.lit(today), "due_date").alias("days_overdue")
    due_invoices = ageable_invoices(invoices, due_by=today)
    return due_invoices.select(
        *FILE_ORDER, "customer_id", "due_date", "amount", days_overdue
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """List the invoices in `invoice_export` that are due as of the reporting date."""
    return age_invoices(Inputs(spark, data_dir, settings).invoices(), settings.today)
