"""Run the credit report in strict mode: no decisions are written if any input line is invalid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.operators import exports
from duewatch.operators.report import credit_report
from duewatch.plans.inputs import Inputs
from duewatch.sources.stored import SnapshotTable
from duewatch.sources.workspace import (
    materialize,
    materialize_with_metrics,
    make_temp_path,
)


def run_strict_credit_report(
    invoice_export: DataFrame,
    limit_export: DataFrame,
    target: SnapshotTable,
    settings: Settings,
) -> DataFrame:
    """Publish the report only if both exports are valid, and return a per-file validation summary.

    The summary has the valid and invalid line counts, the first invalid line number and the
    target's row count after the run. Validation and the report use the same materialized lines.
    """
    invoices = _stage_parsed_lines(
        exports.parse_invoice_lines(invoice_export, settings.layout)
    )
    limits = _stage_parsed_lines(exports.parse_limit_lines(limit_export))
    summary, metrics = materialize_with_metrics(
        _summarize_validation(invoices, "invoices").union(
            _summarize_validation(limits, "limits")
        ),
        bad=F.sum("bad_lines"),
    )
    if not metrics["bad"]:
        valid_inputs = invoices.filter("is_content"), limits.filter("is_content")
        target.replace(credit_report(*valid_inputs, settings.as_of, settings.policy))
    rows_written = target.read().count() if target.exists() else 0
    return summary.withColumn("rows_written", F.lit(rows_written).cast("bigint"))


def run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Validate both export tables and publish the report to `output` only if they pass."""
    inputs = Inputs(spark, data_dir, settings)
    target = SnapshotTable(spark, output or make_temp_path(spark, "report"))
    return run_strict_credit_report(
        inputs.table("invoice_export"), inputs.table("limit_export"), target, settings
    )


def _stage_parsed_lines(parsed_lines: DataFrame) -> DataFrame:
    # Keep header rows so that header-only files still appear in the validation summary.
    flagged_lines = parsed_lines.withColumn("is_content", exports.is_content())
    return materialize(flagged_lines.drop("line", "customer_name", "invoice_date"))


def _summarize_validation(lines: DataFrame, source: str) -> DataFrame:
    is_invalid = F.col("is_content") & F.col("defect").isNotNull()
    return lines.groupBy(F.lit(source).alias("source"), "file_name").agg(
        F.count_if(F.col("is_content") & ~is_invalid).alias("valid_lines"),
        F.count_if(is_invalid).alias("bad_lines"),
        F.min(F.when(is_invalid, F.col("line_no"))).alias("first_bad_line"),
    )
