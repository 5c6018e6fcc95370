"""Tests for reading directories of text files as numbered lines."""

import pytest

from duewatch import ExportLayout
from duewatch.plans.credit.export_intake import ingest_exports
from duewatch.plans.credit.raw_exports import (
    read_credit_limit_export,
    read_invoice_export,
)
from duewatch.plans.limits.load_limits import load_limits
from duewatch.sources.stored import SnapshotTable
from tests.builders import collect_sorted_rows, write_export


def test_raw_invoice_fields_are_unchanged(spark, tmp_path):
    layout = ExportLayout(
        amount=1, due_date=2, invoice_date=3, customer_name=4, customer_id=5
    )
    export_dir = write_export(
        tmp_path, ['x; 1\'0 ;d;;"A;B";7;more', "  ", "short;1", "short;1"]
    )
    assert collect_sorted_rows(read_invoice_export(spark, export_dir, layout)) == [
        ("export.csv", " 1'0 ", "d", None, '"A', 'B"'),
        *[("export.csv", "1", None, None, None, None)] * 2,
    ]


def test_limits_preserve_file_and_line_order(spark, tmp_path):
    write_export(tmp_path, ["C1;300,00", "C2;zero"], "b.csv")
    export_dir = write_export(tmp_path, ["C1;100;CHF", "", "C2;0", "C1;-200"], "a.csv")
    assert collect_sorted_rows(read_credit_limit_export(spark, export_dir))[:2] == [
        ("a.csv", 2, "C1", "100"),
        ("a.csv", 4, "C2", "0"),
    ]
    load_result = load_limits(spark, export_dir)
    assert load_result.bad_lines == 1
    assert collect_sorted_rows(load_result.limits) == [
        (1, 1, 100, False, "a.csv"),
        (1, 2, -200, False, "a.csv"),
        (1, 3, 300, True, "b.csv"),
        (2, 1, 0, True, "a.csv"),
    ]


def test_same_named_files_load_separately_and_last_directory_takes_precedence(
    spark, tmp_path
):
    write_export(tmp_path / "a", ["C2;5", "C2;6", "C1;100"], "limits.csv")
    write_export(tmp_path / "b", ["C1;900"], "limits.csv")
    load_result = load_limits(spark, f"{tmp_path}/*")
    assert load_result.bad_lines == 0
    assert collect_sorted_rows(load_result.limits.filter("customer_id = 1")) == [
        (1, 1, 100, False, "a/limits.csv"),
        (1, 2, 900, True, "b/limits.csv"),
    ]


def test_ingest_detects_encoding_per_file_and_lists_empty_files(strained, tmp_path):
    lines_with_non_ascii_tail = ["plain"] * 5000 + ["Zürich – 5 €"]
    write_export(tmp_path / "in/_a/b", lines_with_non_ascii_tail, encoding="cp1252")
    write_export(tmp_path / "in/c", lines_with_non_ascii_tail, encoding="cp1252")
    write_export(tmp_path / "in", lines_with_non_ascii_tail, ".d", encoding="utf-8-sig")
    (tmp_path / "in/e").touch()
    lines_df = ingest_exports(strained, f"{tmp_path}/in", f"{tmp_path}/out")
    assert (
        collect_sorted_rows(lines_df.filter("line_no = 5002"), "line")
        == [(lines_with_non_ascii_tail[-1],)] * 3
    )
    assert collect_sorted_rows(
        SnapshotTable(strained, f"{tmp_path}/out/files").read()
    ) == [
        (".d", "utf-8", 5002),
        ("_a/b/export.csv", "windows-1252", 5002),
        ("c/export.csv", "windows-1252", 5002),
        ("e", "utf-8", 0),
    ]
