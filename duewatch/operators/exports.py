"""Parsing of raw export lines into typed invoices and credit limits.

The `parse_*` functions preserve all input rows and columns. They add the typed fields and a
`defect` column with the first failed validation check, or null. Invalid lines have a null
`customer_id`, so they are never attributed to a customer.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import ExportLayout
from duewatch.functions import fields
from duewatch.sources.text_files import read_lines

log = logging.getLogger(__name__)

FILE_ORDER = ("file_name", "line_no")
INVOICE_COLUMNS = (
    *FILE_ORDER,
    "customer_id",
    "customer_name",
    "invoice_date",
    "due_date",
    "amount",
)
LIMIT_COLUMNS = (*FILE_ORDER, "customer_id", "credit_limit")

# Maps each invoice field in the layout to the column that holds its raw text.
TEXT_COLUMNS = {
    "amount": "amount_text",
    "due_date": "due_date_text",
    "invoice_date": "invoice_date_text",
    "customer_name": "customer_name",
    "customer_id": "customer_text",
}


def is_blank() -> Column:
    """Check whether a line is empty or only spaces. A line cleared to null is not blank."""
    return F.ltrim("line").eqNullSafe("")


def is_content() -> Column:
    """Check that a line is neither blank nor a header. A file's first line is always a header."""
    return (F.col("line_no") > 1) & ~is_blank()


def filter_content_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and blank lines."""
    return lines.filter(is_content())


def extract_invoice_fields(
    lines: DataFrame, layout: ExportLayout = ExportLayout()
) -> DataFrame:
    """Add the five layout fields as raw text, or null where the line is too short."""
    positions = asdict(layout)
    first = min(positions.values())
    last = max(positions.values())
    raw_fields = {
        TEXT_COLUMNS[name]: F.get("_span", position - first + 1)
        for name, position in positions.items()
    }
    spans = lines.withColumn("_span", fields.field_span(F.col("line"), first, last))
    return spans.withColumns(raw_fields).drop("_span")


def parse_invoice_lines(
    lines: DataFrame, layout: ExportLayout = ExportLayout()
) -> DataFrame:
    """Add `customer_name`, `invoice_date`, `due_date`, `amount`, `customer_id` and `defect`."""
    positions = asdict(layout)
    last_column = TEXT_COLUMNS[max(positions, key=positions.get)]
    parsed = _with_validated_fields(
        extract_invoice_fields(lines, layout),
        long_enough=F.col(last_column).isNotNull(),
        invoice_date=fields.parse_date(F.col("invoice_date_text")),
        due_date=fields.parse_date(F.col("due_date_text")),
        amount=fields.parse_amount(F.col("amount_text")),
        customer_id=fields.parse_invoice_customer(F.col("customer_text")),
    )
    return parsed.drop(
        "amount_text", "due_date_text", "invoice_date_text", "customer_text"
    )


def parse_limit_lines(lines: DataFrame) -> DataFrame:
    """Add `customer_id`, `credit_limit` and `defect`."""
    parts = F.split(F.expr("trim(TRAILING ' \t' FROM line)"), fields.SEPARATOR, 3)
    parsed = _with_validated_fields(
        lines.withColumn("_parts", parts),
        long_enough=F.size("_parts") >= 2,
        customer_id=fields.parse_limit_customer(F.get("_parts", 0)),
        credit_limit=fields.parse_limit(F.get("_parts", 1)),
    )
    return parsed.drop("_parts")


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed.filter(F.col("defect").isNull()).drop("defect")


def bad_lines(parsed: DataFrame, source: str) -> DataFrame:
    """Return the parsed lines that failed validation, in the quarantine schema."""
    return parsed.filter(F.col("defect").isNotNull()).select(
        F.lit(source).alias("source"),
        *FILE_ORDER,
        F.col("defect").alias("reason"),
        fields.field_count(F.col("line")).alias("field_count"),
        "line",
    )


def log_bad_lines(export_name: str, count: int) -> None:
    """Log the number of invalid lines in an export, as a warning if there are any."""
    log.log(
        logging.WARNING if count else logging.INFO,
        "%s export: %d bad lines",
        export_name,
        count,
    )


def clean_invoices(
    lines: DataFrame, layout: ExportLayout = ExportLayout()
) -> DataFrame:
    """Parse an invoice export and return its valid rows, preserving duplicates."""
    return valid_lines(parse_invoice_lines(filter_content_lines(lines), layout)).select(
        *INVOICE_COLUMNS
    )


def clean_credit_limits(lines: DataFrame) -> DataFrame:
    """Parse a limit export and return its valid rows, preserving zeros and duplicate customers."""
    return valid_lines(parse_limit_lines(filter_content_lines(lines))).select(
        *LIMIT_COLUMNS
    )


def clear_valid_raw_text(parsed: DataFrame) -> DataFrame:
    """Null out the raw text of valid lines, which accounts for nearly all of an export's size."""
    return parsed.withColumn("line", F.when(F.col("defect").isNotNull(), F.col("line")))


def read_invoice_lines(
    spark: SparkSession,
    path: str,
    layout: ExportLayout = ExportLayout(),
    encoding: str = "utf-8",
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Read and parse the invoice files at `path`, returning valid and invalid content lines.

    Lines are materialized to assign line numbers. `drop_columns` are validated, then dropped.
    """

    def parse(lines: DataFrame) -> DataFrame:
        return clear_valid_raw_text(parse_invoice_lines(lines, layout)).drop(
            *drop_columns
        )

    return filter_content_lines(read_lines(spark, path, encoding, parse))


def read_limit_lines(
    spark: SparkSession, path: str, encoding: str = "utf-8"
) -> DataFrame:
    """Read and parse the limit files at `path`, returning valid and invalid content lines."""
    return filter_content_lines(read_lines(spark, path, encoding, parse_limit_lines))


def _with_validated_fields(
    lines: DataFrame, long_enough: Column, **typed_fields: Column
) -> DataFrame:
    # Use a generator to block predicate pushdown. With a plain projection, a pushed-down filter
    # would split and parse the line again for each of its conditions.
    values = [
        long_enough.alias("_long_enough"),
        *(c.alias(name) for name, c in typed_fields.items()),
    ]
    parsed = lines.select("*", F.inline(F.array(F.struct(*values))))
    failures = [F.when(F.col(name).isNull(), name) for name in typed_fields]
    defect = F.coalesce(F.when(~F.col("_long_enough"), "too_few_fields"), *failures)
    return (
        parsed.withColumn("defect", defect)
        .withColumn(
            "customer_id", F.when(F.col("defect").isNull(), F.col("customer_id"))
        )
        .drop("_long_enough")
    )
