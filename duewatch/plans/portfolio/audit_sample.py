"""Deterministic monetary-unit sampling of unpaid invoices for audit balance confirmations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, ExportLayout, Settings
from duewatch.functions.money import TOTAL_TYPE, integer_divide
from duewatch.operators import exports
from duewatch.operators.ordered import group_total, running_total, scan_in_order
from duewatch.plans.inputs import Inputs

_BLOCK_KEYS = ["file_name", "block"]


def audit_sample(
    invoice_export: DataFrame,
    layout: ExportLayout = ExportLayout(),
    num_points: int = 200,
    lines_per_block: int = 4096,
) -> DataFrame:
    """Sample lines at `num_points` evenly spaced points in the cumulative sum of positive amounts.

    To avoid a global sort of the lines, only per-block totals are sorted. The few blocks that
    contain a sampling point are then parsed again.
    """
    lines = exports.filter_content_lines(invoice_export)
    lines = lines.withColumn("block", integer_divide(F.col("line_no"), lines_per_block))

    def parse_positive_invoices(raw_lines: DataFrame) -> DataFrame:
        parsed = exports.parse_invoice_lines(raw_lines, layout)
        return exports.valid_lines(parsed).filter(F.col("amount") > 0)

    def count_hits(end: Column, length: Column) -> Column:
        return _count_sampling_points_up_to(
            end, num_points
        ) - _count_sampling_points_up_to(end - length, num_points)

    block_totals = (
        parse_positive_invoices(lines)
        .groupBy(*_BLOCK_KEYS)
        .agg(F.sum("amount").alias("sum"))
    )
    blocks = scan_in_order(
        block_totals,
        [],
        _BLOCK_KEYS,
        end=running_total("sum"),
        overall=group_total("sum"),
    )
    # Each sampled block contains a sampling point, so at most `num_points` rows are broadcast.
    sampled_blocks = blocks.filter(count_hits(F.col("end"), F.col("sum")) > 0)

    block_running_total = F.sum("amount").over(
        Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no")
    )
    cumulative_amount = (F.col("end") - F.col("sum") + block_running_total).cast(
        TOTAL_TYPE
    )
    return (
        parse_positive_invoices(lines.join(F.broadcast(sampled_blocks), _BLOCK_KEYS))
        .withColumn("cumulative_amount", cumulative_amount)
        .withColumn(
            "hits", count_hits(F.col("cumulative_amount"), F.col("amount")).cast("int")
        )
        .filter(F.col("hits") > 0)
        .select(
            *exports.FILE_ORDER, "customer_id", "amount", "cumulative_amount", "hits"
        )
    )


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Sample 200 monetary units from `invoice_export`."""
    return audit_sample(
        Inputs(spark, data_dir, settings).table("invoice_export"), settings.layout
    )


def _count_sampling_points_up_to(value: Column, num_points: int) -> Column:
    """Count the points (k - 1/2) * overall / num_points <= `value`, using exact arithmetic."""
    grand_total = F.col("overall").cast(TOTAL_TYPE)
    return integer_divide(
        value.cast(TOTAL_TYPE) * (2 * num_points) + grand_total, grand_total * 2
    )
