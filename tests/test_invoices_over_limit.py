"""The audit of invoices over the limit, for usual accounts and for those too large for a task."""

from datetime import date
from unittest.mock import Mock

import pytest

from duewatch.plans.limits import invoices_over_limit
from tests.builders import (
    invoice,
    limit_change,
    collect_sorted_rows,
    settlement,
    write_warehouse,
)


def test_regular_accounts_are_shuffled_once_after_deduplication(
    strained, tmp_path, capsys
):
    data_dir = write_warehouse(tmp_path, invoice_ledger=[invoice(1, 5, 10)])
    invoices_over_limit.run(strained, data_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 4
    assert "Join" not in plan


@pytest.mark.parametrize("crowded", [None, "invoice_ledger", "settlements"])
def test_handles_nulls_and_duplicates_with_and_without_skew(
    strained, tmp_path, monkeypatch, crowded
):
    # Synthetic rows with a null customer, date, amount or ID.
    ledger = [invoice(1, 5, 130, issued=None), invoice(2, 5, 30), invoice(3, 5, 20)]
    ledger += [invoice(4, 5, -5), invoice(5, 5, None), invoice(6, None, 900)]
    ledger += [invoice(7, 5, 5, "2021-01-05"), invoice(None, 5, 5, "2021-01-06")]
    ledger += [invoice(8, 5, 900, "2021-01-07")]
    settlements = [
        settlement(1, 5, None, 25, None),
        settlement(2, 5, 2, 35, "2021-01-05"),
    ]
    settlements += [
        settlement(3, None, 3, 20, "2021-01-04"),
        settlement(4, 5, 2, -25, "2021-01-06"),
    ]
    changes = [limit_change(1, 5, 100, None), limit_change(2, 5, 50, "2021-01-06")]
    changes += [
        limit_change(3, 5, None, "2021-01-07"),
        limit_change(4, None, 1, "2021-01-01"),
    ]
    tables = {
        "invoice_ledger": ledger + ledger[1:3],
        "settlements": settlements + settlements[:2],
    }
    if crowded == "invoice_ledger":
        tables[crowded] += [invoice(invoice_id, 5, 0) for invoice_id in range(100, 200)]
    if crowded == "settlements":
        tables[crowded] += [
            settlement(settlement_id, 5, None, 0) for settlement_id in range(100, 200)
        ]
    data_dir = write_warehouse(tmp_path, limit_changes=changes * 2, **tables)
    over_limit_spy = Mock(wraps=invoices_over_limit._over_limit)
    monkeypatch.setattr(invoices_over_limit, "_over_limit", over_limit_spy)

    assert collect_sorted_rows(invoices_over_limit.run(strained, data_dir)) == [
        (None, 5, date(2021, 1, 6), 5, 150, 50, 3.0),
        (2, 5, date(2021, 1, 4), 30, 150, 100, 1.5),
        (3, 5, date(2021, 1, 4), 20, 150, 100, 1.5),
    ]
    entry_count, day_count = (
        call.args[0].count() for call in over_limit_spy.call_args_list
    )
    assert (entry_count if crowded else day_count) == 0
