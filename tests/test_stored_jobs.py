"""Tests for rerunning jobs that maintain a stored table."""

from datetime import date
from pathlib import Path

from duewatch.plans.history import block_transitions, credit_status_upsert
from duewatch.plans.history.report_backfill import DATE_COLUMN, backfill
from duewatch.plans.history.report_history_compaction import get_latest_daily_decisions
from duewatch.plans.inputs import Inputs
from duewatch.plans.limits import limit_changes_merge
from duewatch.sources.stored import DatePartitionedTable
from tests.builders import (
    invoice,
    list_manifest_files,
    collect_sorted_rows,
    settlement,
    write_warehouse,
)


def test_credit_status_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_df = credit_status_upsert.run(spark, awkward_dir, output=str(tmp_path))
    second_df = credit_status_upsert.run(spark, awkward_dir, output=str(tmp_path))
    assert collect_sorted_rows(first_df.drop("action")) == collect_sorted_rows(
        second_df.drop("action")
    )


def test_limit_changes_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_df = limit_changes_merge.run(spark, awkward_dir, output=str(tmp_path))
    second_df = limit_changes_merge.run(spark, awkward_dir, output=str(tmp_path))
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)


def test_rerun_overwrites_block_transitions_file(
    spark, sample_dir, awkward_dir, tmp_path
):
    block_transitions.run(spark, sample_dir, output=str(tmp_path))
    transitions_df = block_transitions.run(spark, awkward_dir, output=str(tmp_path))
    (current_file,) = list_manifest_files(tmp_path)
    header, *lines = Path(current_file).read_text().splitlines()
    assert header == "customer_id;limit_key;transition;previous_import_date;total_due"
    assert (
        len(lines)
        == transitions_df.count()
        == block_transitions.run(spark, awkward_dir).count()
    )


def test_report_history_compaction_is_idempotent(spark, awkward_dir):
    compacted_df = get_latest_daily_decisions(
        Inputs(spark, awkward_dir).table("report_history")
    )
    assert set(
        collect_sorted_rows(get_latest_daily_decisions(compacted_df), "rows_removed")
    ) == {(0,)}


def test_backfill_fills_missing_dates_and_recomputes_only_requested_dates(
    spark, tmp_path
):
    def create_inputs(amount: int) -> Inputs:
        ledger = [invoice(1, 5, amount)]
        payments = [settlement(1, 5, 1, 10, day="2021-03-01")]
        data_dir = write_warehouse(
            tmp_path / str(amount), invoice_ledger=ledger, settlements=payments
        )
        return Inputs(spark, data_dir)

    day_before_invoice, *days = (
        date(2021, 1, 3),
        date(2021, 1, 4),
        date(2021, 2, 28),
        date(2021, 3, 1),
    )
    target = DatePartitionedTable(spark, f"{tmp_path}/reports", DATE_COLUMN)
    backfill(
        create_inputs(100), target, [day_before_invoice, *days[:2]], days_per_step=2
    )
    assert backfill(create_inputs(200), target, [day_before_invoice, *days]) == days[2:]
    assert backfill(create_inputs(300), target, days[:1], recompute=True) == days[:1]
    assert collect_sorted_rows(target.read(), DATE_COLUMN, "Total_Open") == list(
        zip(days, (300, 100, 190))
    )
