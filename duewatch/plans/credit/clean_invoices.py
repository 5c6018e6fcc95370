"""Write the invoice export as a typed table so downstream jobs do not have to parse it again."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.operators.exports import INVOICE_COLUMNS, log_bad_lines, valid_lines
from duewatch.operators.metrics import with_due_amount
from duewatch.plans.inputs import Inputs
from duewatch.sources.stored import SnapshotTable
from duewatch.sources.workspace import make_temp_path


def write_valid_invoices(
    invoice_lines: DataFrame, target: SnapshotTable, today: date
) -> int:
    """Write the valid parsed lines with `due_amount` and return the number of invalid lines."""
    observation = Observation()
    observed_lines = invoice_lines.observe(observation, F.count("defect").alias("bad"))
    target.replace(
        with_due_amount(valid_lines(observed_lines).select(*INVOICE_COLUMNS), today)
    )
    return observation.get["bad"]


def run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Parse `invoice_export` into `output`, log the invalid line count and return the table."""
    target = SnapshotTable(spark, output or make_temp_path(spark, "invoices"))
    lines = Inputs(spark, data_dir, settings).invoice_lines()
    log_bad_lines("invoice", write_valid_invoices(lines, target, settings.today))
    return target.read()
