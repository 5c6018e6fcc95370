"""Test data builders. All companies, accounts and amounts are fictitious."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from duewatch.sources.warehouse import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "array<string>": pa.list_(pa.string()),
}
_TEXT_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(18,4)": Decimal,
}


def build_arrow_table(name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build the named input table in Arrow. Dates, timestamps and amounts may be strings."""
    columns = {}
    for index, column_ddl in enumerate(SCHEMAS[name].split(", ")):
        column_name, dtype = column_ddl.split()
        values = [row[index] for row in rows]
        if dtype in _TEXT_PARSERS:
            values = [
                None if v is None else _TEXT_PARSERS[dtype](str(v)) for v in values
            ]
        columns[column_name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def table(spark: SparkSession, name: str, rows: Sequence[Sequence]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(name, rows), SCHEMAS[name])


def write_warehouse(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        arrow_table = build_arrow_table(name, tables.get(name, []))
        pq.write_table(arrow_table, data_dir / f"{name}.parquet", row_group_size=200)
    return str(data_dir)


def invoice_line(
    customer, amount, due="30.06.2021", issued="01.01.2021", name="Muster AG", number=""
) -> str:
    """Build an invoice export line in the default layout."""
    fields = {0: number, 65: amount, 68: due, 69: issued, 75: name, 84: customer}
    return ";".join(str(fields.get(position, "")) for position in range(85))


def export(lines: Iterable[str], file_name="export.csv", header="Kopf") -> list[tuple]:
    """Build the export table rows for one file, including its header."""
    return [
        (file_name, line_no, line)
        for line_no, line in enumerate([header, *lines], start=1)
    ]


def write_export(
    export_dir: Path, lines: Iterable[str], file_name="export.csv", encoding="utf-8"
) -> str:
    """Write a text file with a header and the given lines, and return its directory."""
    export_dir.mkdir(parents=True, exist_ok=True)
    (export_dir / file_name).write_text(
        "\n".join(["Kopf", *lines]) + "\n", encoding=encoding
    )
    return str(export_dir)


def invoice(
    number, customer, amount, issued="2021-01-04", due="2021-02-03", posted=None
) -> tuple:
    """Build an `invoice_ledger` row."""
    return number, customer, issued, due, amount, None, None, posted or issued


def settlement(
    number, customer, invoice_id, amount, day="2021-03-01", kind="payment", text=None
):
    """Build a `settlements` row, posted on its value date."""
    return number, customer, invoice_id, kind, day, amount, None, text, day


def order(number, customer, amount, placed_at, received=None) -> tuple:
    """Build an `order_requests` row."""
    return number, customer, amount, placed_at, received or placed_at


def decision(
    customer, as_of, blocked=0, due=0.0, share=None, age=0, exhaustion=-10.0
) -> tuple:
    """Build a `report_history` row."""
    return customer, share, age, exhaustion, -10, due, due, as_of, blocked


def limit_change(number, customer, limit, effective_at) -> tuple:
    """Build a `limit_changes` row, received at its effective time."""
    return number, customer, limit, effective_at, effective_at


def debtor(
    customer, parent_id=None, country=None, segment=None, collector=None
) -> tuple:
    """Build a `debtors` (customer master) row."""
    return (
        customer,
        f"Firm {customer}",
        parent_id,
        country,
        segment,
        collector,
        None,
        None,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def list_manifest_files(output_dir: Path) -> list[str]:
    """List the files in the output manifest, as a consumer without this library would."""
    return [
        str(output_dir / name)
        for name in (output_dir / "_manifest").read_text().splitlines()
    ]
