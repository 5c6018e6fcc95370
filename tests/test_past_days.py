"""Tests for point-in-time invoice snapshots and the shuffles in their query plans."""

from datetime import date

import pytest

from duewatch.config import DEFAULTS
from duewatch.operators.past_days import build_invoice_snapshots
from duewatch.plans.history.report_backfill import past_reports
from duewatch.plans.inputs import Inputs
from tests.builders import invoice, collect_sorted_rows, settlement, write_warehouse

DAYS = JANUARY, FEBRUARY, MARCH = (
    date(2021, 1, 31),
    date(2021, 2, 28),
    date(2021, 3, 31),
)

# Synthetic test data: some rows have a null customer ID, invoice ID, date or amount.
LEDGER = [
    invoice(1, 5, 100),
    invoice(2, None, 50, "2021-02-10"),
    invoice(3, 5, None, "2021-03-01"),
    invoice(4, 5, 9, issued=None),
]
SETTLEMENTS = [
    settlement(1, 5, 1, 10, "2021-01-10"),
    settlement(2, None, 1, 20, "2021-01-31"),
    settlement(3, 5, 1, None, "2021-02-05"),
    settlement(4, 5, 1, 30, "2021-03-01", kind="write_off"),
    settlement(5, 5, 1, 40, "2021-03-02"),
    settlement(6, 5, 1, 7, None),
    settlement(7, 5, None, 8, "2021-01-10"),
    settlement(8, 5, 2, 15, "2021-01-05"),
]


@pytest.mark.parametrize("hot", [False, True])
def test_aggregates_settlements_before_join_only_with_hot_invoice_key(
    strained, tmp_path, capsys, hot
):
    offsetting_settlements = [
        settlement(n, 5, 1, (-1) ** n, "2021-03-09") for n in range(100, 200) if hot
    ]
    data_dir = write_warehouse(
        tmp_path,
        invoice_ledger=LEDGER * 2,
        settlements=SETTLEMENTS * 2 + offsetting_settlements,
    )
    snapshots_df = build_invoice_snapshots(*Inputs(strained, data_dir).books(), DAYS)
    amount_columns = "remainder", "next_remainder", "next_written_off"
    assert collect_sorted_rows(snapshots_df, "invoice_id", "day", *amount_columns) == [
        (1, JANUARY, 70, 70, 0),
        (1, FEBRUARY, 70, 0, 30),
        (1, MARCH, 0, 0, 30),
        (2, FEBRUARY, 35, 35, 0),
        (2, MARCH, 35, 35, 0),
        (3, MARCH, None, None, 0),
    ]
    snapshots_df.explain()
    assert capsys.readouterr().out.count("Exchange") == (5 if hot else 3)


@pytest.mark.parametrize("more", [0, 100])
def test_past_reports_repartition_by_customer_before_exploding_dates(
    strained, tmp_path, capsys, more
):
    extra_invoices = [
        invoice(100 + n, 5, 1, "2021-02-01", "2021-02-20") for n in range(more)
    ]
    data_dir = write_warehouse(
        tmp_path,
        invoice_ledger=LEDGER * 2 + extra_invoices,
        settlements=SETTLEMENTS * 2,
    )
    inputs = Inputs(strained, data_dir)
    reports_df = past_reports(
        *inputs.books(), inputs.table("limit_changes"), DAYS, DEFAULTS
    )
    assert collect_sorted_rows(
        reports_df, "KdNr", "Oldest_Invoice", "Total_Open", "Total_Due"
    ) == [
        (None, 25, 35, 35),
        (None, 56, 35, 35),
        (5, 0, 70, 0),
        (5, 25, 70 + more, 70 + more),
        *([(5, 39, more, more)] if more else []),
    ]
    reports_df.explain()
    downstream_plan, _, upstream_plan = capsys.readouterr().out.partition(
        "Generate explode(sequence"
    )
    assert "Exchange hashpartitioning(customer_id" in upstream_plan.splitlines()[1]
    assert downstream_plan.count("Exchange") == (1 if more else 0)
