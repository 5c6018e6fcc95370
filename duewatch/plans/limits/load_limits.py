"""Load limit export files into a typed table and flag each customer's effective row."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.operators import exports
from duewatch.operators.ordered import group_size, row_number, scan_in_order


@dataclass(frozen=True)
class LoadedLimits:
    """The valid lines of a limit export and the count of invalid lines."""

    limits: DataFrame
    bad_lines: int


def load_limits(
    spark: SparkSession, path: str, encoding: str = "utf-8"
) -> LoadedLimits:
    """Read, validate and parse the limit files at `path`."""
    lines = exports.read_limit_lines(spark, path, encoding)
    bad_line_count = exports.bad_lines(lines, "limits").count()
    exports.log_bad_lines("limit", bad_line_count)
    return LoadedLimits(with_source_order(exports.valid_lines(lines)), bad_line_count)


def with_source_order(limits: DataFrame) -> DataFrame:
    """Number each customer's parsed rows in file order. `is_last` flags the effective row."""
    numbered = scan_in_order(
        limits.select(*exports.LIMIT_COLUMNS),
        ["customer_id"],
        exports.FILE_ORDER,
        source_order=row_number(),
        lines=group_size(),
    )
    is_last = (F.col("source_order") == F.col("lines")).alias("is_last")
    return numbered.select(
        "customer_id", "source_order", "credit_limit", is_last, "file_name"
    )
