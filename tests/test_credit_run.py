"""Test the credit run end to end, from files to stored report. Invalid lines are synthetic."""

import json
import uuid
from datetime import date
from pathlib import Path

import pytest

from duewatch.catalog import batch_jobs, streaming_jobs
from duewatch.cli import main
from duewatch.config import DEFAULTS
from duewatch.plans.credit import clean_invoices, credit_run_strict
from duewatch.plans.inputs import Inputs
from duewatch.sources.stored import DatePartitionedTable, KeyedTable, SnapshotTable
from tests.builders import (
    export,
    invoice_line,
    collect_sorted_rows,
    table,
    write_export,
    write_warehouse,
)

INVOICES = [
    invoice_line(1, 130),
    "",
    invoice_line(2, 50),
    invoice_line(2, 70, issued="1.1.21"),
]
LIMITS = ["C1;100,00", "C9;3,000"]
EXPECTED_REPORT = [
    (1, 1.0, 0, 1.3, 100, 130.0, 130.0, DEFAULTS.as_of, 1),
    (2, 1.0, 0, -10.0, -10, 50.0, 50.0, DEFAULTS.as_of, 0),
]


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    return write_export(tmp_path / "invoices", INVOICES), write_export(
        tmp_path / "limits", LIMITS
    )


@pytest.fixture
def run_command(spark, folders, tmp_path) -> list[str]:
    path_args = [
        "--invoices",
        folders[0],
        "--limits",
        folders[1],
        "--quarantine",
        f"{tmp_path}/bad",
    ]
    return ["run", *path_args, "--as-of", "2021-06-30T12:00"]


def test_strict_run_fails_before_writing(run_command, tmp_path, capsys):
    assert main([*run_command, "--parquet", f"{tmp_path}/reports", "--strict"]) == 1
    assert "export.csv, line 5: invoice_date" in capsys.readouterr().err
    assert sorted(entry.name for entry in tmp_path.iterdir()) == ["invoices", "limits"]


def test_missing_export_error_includes_path(run_command, tmp_path, capsys):
    assert (
        main([*run_command, "--parquet", f"{tmp_path}/reports", "--limits", "/nowhere"])
        == 1
    )
    assert "/nowhere" in capsys.readouterr().err


def test_strict_job_publishes_only_if_all_lines_are_valid(spark, tmp_path):
    def run_strict_job(name: str, limits: list[str]) -> list[tuple]:
        invoices = export(INVOICES[:3]) + export([], "header.csv")
        data_dir = write_warehouse(
            tmp_path / name, invoice_export=invoices, limit_export=export(limits)
        )
        return collect_sorted_rows(
            credit_run_strict.run(spark, data_dir, output=f"{tmp_path}/report")
        )

    assert run_strict_job("dirty", LIMITS) == [
        ("invoices", "export.csv", 2, 0, None, 0),
        ("invoices", "header.csv", 0, 0, None, 0),
        ("limits", "export.csv", 1, 1, 3, 0),
    ]
    assert not (tmp_path / "report").exists()
    assert {row[-1] for row in run_strict_job("clean", LIMITS[:1])} == {2}
    assert (
        collect_sorted_rows(SnapshotTable(spark, f"{tmp_path}/report").read())
        == EXPECTED_REPORT
    )


@pytest.mark.parametrize(("lines", "stored"), [(INVOICES, 2), (INVOICES[3:], 0)])
def test_invoice_staging_counts_invalid_lines(spark, tmp_path, lines, stored):
    inputs = Inputs(spark, write_warehouse(tmp_path, invoice_export=export(lines)))
    target = SnapshotTable(spark, f"{tmp_path}/typed")
    assert (
        clean_invoices.write_valid_invoices(
            inputs.invoice_lines(), target, DEFAULTS.today
        )
        == 1
    )
    assert target.read().count() == stored


@pytest.mark.parametrize("job", ["aging_buckets"])
def test_job_command_writes_result(spark, awkward_dir, tmp_path, job):
    options = [
        "--data",
        awkward_dir,
        "--output",
        str(tmp_path),
        "--as-of",
        "2021-06-30T12:00",
    ]
    assert main(["job", job, *options]) == 0
    expected = batch_jobs()[job].run(spark, awkward_dir)
    assert collect_sorted_rows(
        SnapshotTable(spark, str(tmp_path)).read()
    ) == collect_sorted_rows(expected)


def test_backfill_command_accepts_any_date(spark, awkward_dir, tmp_path):
    assert (
        main(
            ["backfill", "2021-02-14", "--data", awkward_dir, "--output", str(tmp_path)]
        )
        == 0
    )
    assert DatePartitionedTable(spark, str(tmp_path), "report_date").dates() == {
        date(2021, 2, 14)
    }


def test_intake_and_archive_commands_write_tables(spark, folders, empty_dir, tmp_path):
    assert main(["intake", folders[1], "--output", f"{tmp_path}/out"]) == 0
    assert SnapshotTable(spark, f"{tmp_path}/out/lines").read().count() == 3
    assert (
        main(
            [
                "archive",
                "2020-12-31",
                "--data",
                empty_dir,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert SnapshotTable(spark, f"{tmp_path}/out/live/invoices").exists()


def test_stream_command_processes_backlog(spark, empty_dir, tmp_path):
    changes = table(spark, "limit_changes", [(1, 5, 900, "2021-01-01", "2021-01-01")])
    changes.write.parquet(f"{tmp_path}/landing/limit_changes")
    path_args = [
        "--data",
        empty_dir,
        "--landing",
        f"{tmp_path}/landing",
        "--output",
        str(tmp_path),
    ]
    assert (
        main(
            ["stream", "current_limits", *path_args, "--catch-up", "--as-of=2021-06-30"]
        )
        == 0
    )
    limits_table = KeyedTable(spark, f"{tmp_path}/limits", ["customer_id"])
    assert collect_sorted_rows(limits_table.read(), "customer_id", "credit_limit") == [
        (5, 900)
    ]


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(batch_jobs()) + len(
        streaming_jobs()
    )


def test_every_job_is_documented_in_readme():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [
        name for name in (*batch_jobs(), *streaming_jobs()) if f"`{name}`" not in readme
    ] == []
