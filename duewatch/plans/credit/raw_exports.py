"""Read the raw fields of the invoice and limit export files without validation or casting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import ExportLayout
from duewatch.functions.fields import field_at
from duewatch.operators import exports
from duewatch.sources.text_files import read_lines, scan_lines, without_headers


def read_invoice_export(
    spark: SparkSession,
    path: str,
    layout: ExportLayout = ExportLayout(),
    encoding: str = "utf-8",
) -> DataFrame:
    """Read the file name and five layout fields of each content line, for any column count."""
    extracted = exports.extract_invoice_fields(
        scan_lines(spark, path, encoding), layout
    )
    lines = without_headers(
        extracted.withColumn("is_blank", exports.is_blank()).drop("line")
    )
    text_cols = [
        _empty_to_null(F.col(name)).alias(name)
        for name in exports.TEXT_COLUMNS.values()
    ]
    return lines.filter(~F.col("is_blank")).select("file_name", *text_cols)


def read_credit_limit_export(
    spark: SparkSession, path: str, encoding: str = "utf-8"
) -> DataFrame:
    """Read the first two fields of each content line, with its position for ordering duplicates."""
    return exports.filter_content_lines(read_lines(spark, path, encoding)).select(
        *exports.FILE_ORDER,
        _empty_to_null(field_at(F.col("line"), 0)).alias("customer_text"),
        _empty_to_null(field_at(F.col("line"), 1)).alias("limit_text"),
    )


def _empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))
