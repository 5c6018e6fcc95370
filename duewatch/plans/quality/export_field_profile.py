"""Profile the fields of each invoice file to identify field positions and detect schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.functions.fields import SEPARATOR, parse_amount, parse_date
from duewatch.operators.exports import filter_content_lines
from duewatch.plans.inputs import Inputs


def export_field_profile(invoice_export: DataFrame) -> DataFrame:
    """Return profiling statistics per file and field position.

    These are the line count, the maximum value length, and the counts of non-empty, distinct, date
    and amount values.
    """
    value = F.col("value")

    def count_lines(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    # Most fields are empty or constant, so group by value first to check each value only once.
    fields = F.posexplode(F.split("line", SEPARATOR)).alias("field_no", "value")
    return (
        filter_content_lines(invoice_export)
        .select("file_name", fields)
        .groupBy("file_name", "field_no", "value")
        .count()
        .groupBy("file_name", "field_no")
        .agg(
            F.sum("count").alias("line_count"),
            count_lines(value != "").alias("filled"),
            F.count_if(value != "").alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            count_lines(parse_date(value).isNotNull()).alias("date_values"),
            count_lines(parse_amount(value).isNotNull()).alias("amount_values"),
        )
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Profile all content lines of `invoice_export`, including invalid ones."""
    return export_field_profile(
        Inputs(spark, data_dir, settings).table("invoice_export")
    )
