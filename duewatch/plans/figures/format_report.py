"""Format all five metrics for the report table, without applying a credit policy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.dates import timestamp_ntz_literal
from duewatch.operators.report import (
    customer_positions,
    format_report,
    with_report_metrics,
)
from duewatch.plans.inputs import Inputs


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the metrics from both export tables and apply the report's column names."""
    inputs = Inputs(spark, data_dir, settings)
    positions = customer_positions(inputs.invoices(), inputs.limits(), settings.today)
    return format_report(
        with_report_metrics(positions, F.lit(settings.today)),
        timestamp_ntz_literal(settings.as_of),
    )
