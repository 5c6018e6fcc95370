"""Comparing a job's result with that of an SQL statement in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from duewatch.sources.warehouse import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with a view for every input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Equal names, types and rows in any order. Doubles may differ by rounding errors only."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert _columns(actual.schema) == _columns(expected.schema)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"


def _columns(fields) -> list:
    return [(field.name, _normalize_type(field.type)) for field in fields]


def _normalize_type(kind: pa.DataType):
    """A type without the nullability and element names, in which the two engines differ."""
    if pa.types.is_list(kind):
        return [_normalize_type(kind.value_type)]
    return _columns(kind) if pa.types.is_struct(kind) else str(kind)


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    inexact = [pa.types.is_floating(field.type) for field in table.schema]

    def exact_values_first(row: tuple) -> tuple:
        exact = [repr(value) for value, is_double in zip(row, inexact) if not is_double]
        doubles = [
            (v is None, v or 0.0) for v, is_double in zip(row, inexact) if is_double
        ]
        return exact, doubles

    # Both engines know dates before the year 1, which Python can only hold as text.
    columns = [
        c.cast("string") if pa.types.is_date(c.type) else c for c in table.columns
    ]
    return sorted(
        zip(*(column.to_pylist() for column in columns)), key=exact_values_first
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
