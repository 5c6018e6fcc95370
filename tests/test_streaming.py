"""Tests for streaming jobs across restarts. Malformed lines are synthetic test data."""

import os
import uuid
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from duewatch import Settings
from duewatch.plans.inputs import Inputs
from duewatch.sources.folders import Folder
from duewatch.streaming import (
    cash_receipts,
    credit_report,
    current_limits,
    customer_balances,
    invoice_ingest,
    order_bursts,
    order_gate,
    overdue_alerts,
)
from duewatch.streaming.runner import StreamRun
from tests.builders import (
    build_arrow_table,
    export,
    invoice,
    invoice_line,
    order,
    collect_sorted_rows,
    settlement,
    write_export,
    write_warehouse,
)


@pytest.fixture
def run(spark, tmp_path) -> StreamRun:
    """Create a stream run where customer 1 exceeds a limit of 100 and customer 2 is in arrears."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.session.timeZone", "Europe/Zurich")
    invoices = export([invoice_line(1, 130), invoice_line(2, 50, due="1.1.2021")])
    static_data_dir = write_warehouse(
        tmp_path, invoice_export=invoices, limit_export=export(["C1;100"])
    )
    inputs = Inputs(session, static_data_dir)
    return StreamRun(inputs, f"{tmp_path}/landing", f"{tmp_path}/out", catch_up=True)


def write_landing_files(run: StreamRun, **feeds: list[tuple]) -> None:
    for name, rows in feeds.items():
        hidden_path = Path(run.landing, name, f".{uuid.uuid4().hex}.parquet")
        hidden_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(build_arrow_table(name, rows), hidden_path)
        hidden_path.rename(hidden_path.with_name(hidden_path.name[1:]))


def process_feeds(job, run: StreamRun, **feeds: list[tuple]) -> list[tuple]:
    """Write landing files, resume the job until it has caught up, and return its sorted output."""
    write_landing_files(run, **feeds)
    job.start(run)
    return collect_sorted_rows(job.result(run))


def crash_after_first_write(job, run: StreamRun, **feeds: list[tuple]) -> None:
    """Fail the job after it commits part of a batch but before it checkpoints its progress."""
    original_write_text = Folder.write_text

    def fail_after_commit(folder, name, text):
        original_write_text(folder, name, text)
        if name.endswith("_published"):
            raise OSError("made to fail")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "write_text", fail_after_commit)
        process_feeds(job, run, **feeds)


def test_ingests_each_line_exactly_once(run):
    landing_dir = Path(run.landing, "invoice_export")
    write_export(
        landing_dir, [invoice_line(1, 10), "", invoice_line(1, 10), "footer"], "b.csv"
    )
    crash_after_first_write(invoice_ingest, run)
    write_export(landing_dir, ["footer"], "a.csv")
    os.utime(landing_dir / "a.csv", (0, datetime(2001, 1, 1).timestamp()))
    write_export(landing_dir, [], "c.csv")
    assert process_feeds(invoice_ingest, run) == [
        ("a.csv", 0, 1, 0, 0, None),
        ("b.csv", 2, 1, 1, 20, date(2021, 6, 30)),
    ]
    quarantined_df = invoice_ingest.quarantine(run).read()
    assert collect_sorted_rows(quarantined_df, "file_name", "line_no") == [
        ("a.csv", 2),
        ("b.csv", 5),
    ]


def test_ingest_identifies_files_by_relative_path_and_logs_hidden_files(run, caplog):
    landing_dir = Path(run.landing, "invoice_export")
    write_export(landing_dir / "north", [invoice_line(1, 10, name="A\rB")])
    write_export(landing_dir / "south", [invoice_line(2, 20), invoice_line(3, 30)])
    write_export(landing_dir, [invoice_line(4, 40)], "_x.csv")
    file_stats = process_feeds(invoice_ingest, run)
    assert [row[:3] for row in file_stats] == [
        ("north/export.csv", 1, 0),
        ("south/export.csv", 2, 0),
    ]
    assert "_x.csv is not loaded" in caplog.text


def test_later_credit_note_unblocks_customer(run):
    lines = export(
        [invoice_line(1, 130), invoice_line(2, 5), "bad", invoice_line(1, -20), "bad"]
    )
    assert [
        row[-1] for row in process_feeds(credit_report, run, invoice_export=lines[:4])
    ] == [1, 0]
    crash_after_first_write(credit_report, run, invoice_export=lines[4:])
    assert [(row[5], row[-1]) for row in process_feeds(credit_report, run)] == [
        (110, 0),
        (5, 0),
    ]
    assert credit_report.count_bad_lines(run) == 2


def test_out_of_order_change_does_not_restore_deleted_limit(run):
    march = datetime(2021, 3, 1)
    june = datetime(2021, 6, 1)
    process_feeds(
        current_limits,
        run,
        limit_changes=[(5, 1, None, june, june), (6, 2, 70, june, june)],
    )
    late_changes = [
        (9, 1, 500, march, june),
        (7, 2, -10, june, june),
        (6, 2, 70, june, june),
    ]
    limits = process_feeds(current_limits, run, limit_changes=late_changes)
    assert limits == [(1, None, 5, june), (2, -10, 7, june)]


def test_resume_rejects_changed_settings(run):
    current_limits.start(run)
    next_day_inputs = replace(run.inputs, settings=Settings(datetime(2021, 7, 1)))
    with pytest.raises(ValueError, match="can only be resumed"):
        current_limits.start(replace(run, inputs=next_day_inputs))


def test_redelivered_records_do_not_change_balance(run):
    invoice_row = invoice(1, 1, 130)
    payments = [settlement(1, 1, None, 10), settlement(2, None, None, 99)]
    initial_balances = process_feeds(
        customer_balances, run, invoice_ledger=[invoice_row, invoice_row]
    )
    assert initial_balances == [(1, 1, 0, 130, datetime(2021, 1, 4), True)]
    updated_balances = process_feeds(
        customer_balances, run, invoice_ledger=[invoice_row], settlements=payments
    )
    assert updated_balances == [(1, 1, 1, 120, datetime(2021, 3, 1), False)]


def test_routes_each_order_exactly_once(run):
    orders = [
        order(n, customer_id, 5, "2021-06-30 12:00")
        for n, customer_id in enumerate([1, 2, 3, None])
    ]
    crash_after_first_write(order_gate, run, order_requests=orders[:2])
    routed_orders = process_feeds(
        order_gate, run, order_requests=[*orders, order(9, 1, 5, "2021-06-30 11:59")]
    )
    expected_outcomes = [
        ("held", "limit"),
        ("held", "arrears"),
        ("passed", None),
        ("review", None),
    ]
    assert [row[-2:] for row in routed_orders] == expected_outcomes
    assert len(list(Path(run.output).glob("orders/*/outcome=*"))) == 3


def test_late_settlements_update_retract_and_reissue_alerts(run):
    early_payment = settlement(1, 5, 1, 30)
    alert_date = date(2021, 3, 6)
    assert process_feeds(overdue_alerts, run, settlements=[early_payment]) == []
    alerts = process_feeds(
        overdue_alerts, run, invoice_ledger=[invoice(1, 5, 100), invoice(2, 5, 40)]
    )
    assert alerts == [(1, 5, alert_date, 70), (2, 5, alert_date, 40)]
    timely_payment = settlement(2, 5, 1, 70, "2021-03-05")
    late_payment = settlement(3, 5, 2, 40, "2021-03-06")
    assert (
        process_feeds(
            overdue_alerts,
            run,
            settlements=[early_payment, timely_payment, late_payment],
        )
        == alerts[1:]
    )
    assert (
        process_feeds(overdue_alerts, run, settlements=[settlement(4, 5, 1, -70)])
        == alerts
    )


@pytest.mark.parametrize("job", [customer_balances, overdue_alerts])
def test_job_resumes_when_only_one_feed_has_new_data(run, job):
    process_feeds(
        job,
        run,
        invoice_ledger=[invoice(1, 5, 100)],
        settlements=[settlement(1, 5, 1, 10)],
    )
    process_feeds(job, run, invoice_ledger=[invoice(2, 6, 40)])
    assert [
        row[3] for row in process_feeds(job, run, settlements=[settlement(2, 5, 1, 20)])
    ] == [70, 40]


def test_running_job_processes_new_files(run):
    queries = overdue_alerts.start(
        replace(run, catch_up=False, interval=timedelta(seconds=0.2))
    )
    try:
        write_landing_files(run, invoice_ledger=[invoice(1, 5, 100)])
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted_rows(overdue_alerts.result(run), "unpaid_amount") == [(100,)]


def test_hot_invoice_rows_are_deduplicated_and_aggregated_before_state_store(run):
    payments = [
        settlement(settlement_id, 5, 1, "0.01") for settlement_id in range(2000)
    ]
    write_landing_files(
        run, invoice_ledger=[invoice(1, 5, 100)] * 2000, settlements=payments
    )
    (query,) = overdue_alerts.start(run)
    invoice_state, dedup_state = query.lastProgress.stateOperators
    assert invoice_state.numRowsUpdated == 1
    assert invoice_state.customMetrics["rocksdbTotalBytesWritten"] < 1000
    assert dedup_state.customMetrics["numDroppedDuplicateRows"] == 0
    assert collect_sorted_rows(overdue_alerts.result(run), "unpaid_amount") == [(80,)]


def test_applies_settlement_exactly_once_after_crash(run):
    process_feeds(overdue_alerts, run, invoice_ledger=[invoice(1, 5, 100)])
    crash_after_first_write(overdue_alerts, run, settlements=[settlement(1, 5, 1, 30)])
    alerts = process_feeds(overdue_alerts, run, settlements=[settlement(2, 5, 1, 5)])
    assert alerts == [(1, 5, date(2021, 3, 6), 65)]


def test_late_arriving_payment_updates_past_windows(run):
    on_time_payment = settlement(1, 5, 1, 100, "2021-03-10")
    process_feeds(
        cash_receipts,
        run,
        settlements=[on_time_payment, settlement(2, 5, 1, 9, kind="cancel")],
    )
    late_payment = (*settlement(3, 5, None, -30, "2021-03-04")[:-1], "2021-07-01")
    windows = process_feeds(
        cash_receipts, run, settlements=[late_payment, on_time_payment]
    )
    assert len(windows) == 13
    assert windows[5:8] == [
        (date(2021, 3, 3), 1, -30, -30, 1),
        (date(2021, 3, 4), 2, 70, -30, 1),
        (date(2021, 3, 5), 1, 100, 0, 0),
    ]


def test_late_arriving_order_merges_two_bursts(run):
    # Daylight saving time starts this night in the session time zone and must not affect results.
    def make_timestamp(time_of_day: str, day: int = 28) -> datetime:
        return datetime.fromisoformat(f"2021-03-{day} {time_of_day}")

    order_times = ["01:00", "01:30", "02:30", "03:00", "03:00", "03:30:00.000001"]
    orders = [
        order(order_id, 5, 10, make_timestamp(time_of_day))
        for order_id, time_of_day in enumerate(order_times)
    ]
    initial_bursts = process_feeds(order_bursts, run, order_requests=orders)
    assert initial_bursts == [
        (5, make_timestamp("02:30"), make_timestamp("03:00"), 3, 30)
    ]

    gap_filling_order = order(
        10, 5, None, make_timestamp("02:00"), received=make_timestamp("02:00", 29)
    )
    too_late_order = order(
        11, 5, 10, make_timestamp("03:15"), received=make_timestamp("03:15:01", 29)
    )
    crash_after_first_write(
        order_bursts,
        run,
        order_requests=[orders[-1], gap_filling_order, too_late_order],
    )
    merged_bursts = [(5, make_timestamp("01:00"), make_timestamp("03:00"), 6, 50)]
    assert process_feeds(order_bursts, run) == merged_bursts
    assert (
        process_feeds(order_bursts, run, order_requests=[order(12, 5, 1, "2021-05-01")])
        == merged_bursts
    )
    assert (
        process_feeds(order_bursts, run, order_requests=[order(13, 5, 1, "2021-06-01")])
        == merged_bursts
    )


@pytest.mark.parametrize("files_per_batch", [1, 1000])
def test_bursts_are_independent_of_file_order_and_batch_size(run, files_per_batch):
    march = datetime(2021, 3, 1, 8)
    june = datetime(2021, 6, 1, 8)
    for minutes in (40, 0, 20):
        event_times = [start + timedelta(minutes=minutes) for start in (june, march)]
        orders = [
            order(minutes + index, 5, 10, event_time)
            for index, event_time in enumerate(event_times)
        ]
        write_landing_files(run, order_requests=[*orders, order(1, 5, 10, march)])
    bursts = process_feeds(order_bursts, replace(run, files_per_batch=files_per_batch))
    assert bursts == [
        (5, start, start + timedelta(minutes=40), 3, 30) for start in (march, june)
    ]
