"""Test the year-end close: archive eligibility and recovery from a failure at each write."""

from datetime import date
from itertools import count
from unittest.mock import Mock

import pytest

from duewatch.plans.books import ledger_archive
from duewatch.plans.books.ledger_archive import (
    BalanceChangedError,
    LedgerStore,
    find_archivable_invoices,
)
from duewatch.sources.folders import Folder
from tests.builders import invoice, collect_sorted_rows, settlement, table

CUTOFF = date(2020, 12, 31)


def old_invoice(invoice_id, amount, replaces=None, issued="2020-11-30"):
    row = invoice(invoice_id, 5, amount, issued)
    return *row[:5], replaces, *row[6:]


@pytest.fixture
def books(spark, tmp_path) -> LedgerStore:
    ledger = [old_invoice(1, 100), old_invoice(1, 100), old_invoice(2, 40)]
    settlements = [
        settlement(n, 5, n, amount, "2020-12-31") for n, amount in ((1, 100), (2, 15))
    ]
    settlements.append(settlement(3, None, None, 7))
    store = LedgerStore(spark, str(tmp_path))
    store.start_with(
        table(spark, "invoice_ledger", ledger), table(spark, "settlements", settlements)
    )
    return store


def test_only_closed_invoices_without_open_descendants_are_archivable(spark):
    ledger = [old_invoice(invoice_id, 10) for invoice_id in range(1, 6)]
    ledger += [
        old_invoice(6, 0, issued="2020-12-31"),
        old_invoice(7, 0, issued="2021-01-01"),
    ]
    ledger += [old_invoice(8, 0, replaces=9), old_invoice(9, 0, replaces=8)]
    ledger += [
        old_invoice(invoice_id, int(invoice_id == 30), invoice_id - 1)
        for invoice_id in range(21, 31)
    ]
    ledger += [old_invoice(20, 0, replaces=22), old_invoice(31, 0, replaces=30)]
    settlements = [
        settlement(1, 5, 1, 4, "2020-12-01"),
        settlement(2, 5, 1, 6, "2020-12-31", kind="write_off"),
        settlement(3, 5, 2, 10, "2021-01-01"),
        settlement(4, 6, 3, 10, "2020-12-01"),
        settlement(5, 5, 4, 10, "2020-12-01"),
        settlement(6, None, 4, 0, "2020-12-01"),
        settlement(7, 5, 5, "10.0001", "2020-12-01"),
    ]
    tables = table(spark, "invoice_ledger", ledger), table(
        spark, "settlements", settlements
    )
    assert collect_sorted_rows(find_archivable_invoices(*tables, CUTOFF)) == [
        (1,),
        (6,),
        (8,),
        (9,),
        (31,),
    ]


def test_close_recovers_from_failure_after_any_write(books, tmp_path):
    original_write_text = Folder.write_text
    for failure_index in range(3):
        write_counter = count()

        def write_then_fail(folder, name, text):
            original_write_text(folder, name, text)
            if next(write_counter) == failure_index:
                raise OSError("made to fail")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            OSError, match="made to fail"
        ):
            patch.setattr(Folder, "write_text", write_then_fail)
            books.close(CUTOFF)
    books.close(CUTOFF)
    assert collect_sorted_rows(books.control_totals()) == [
        (None, 0, 0, 1, 0, 0, -7),
        (5, 1, 1, 1, 1, 100, 25),
    ]
    partitions = {path.name for path in tmp_path.glob("archive/*/*/month=*")}
    assert partitions == {"month=2020-11-01", "month=2020-12-01"}


def test_close_preserves_live_tables_if_balance_would_change(books):
    books.invoices.add_to_archive(books.invoices.live.read().filter("invoice_id = 2"))
    with pytest.raises(BalanceChangedError, match="customer 5"):
        books.close(CUTOFF)
    assert books.invoices.live.read().count() == 2


def test_reissue_traversal_does_not_read_unrelated_invoices(spark, monkeypatch):
    monkeypatch.setattr(
        ledger_archive, "reachable", Mock(wraps=ledger_archive.reachable)
    )
    ledger = [old_invoice(invoice_id, invoice_id % 2) for invoice_id in range(10)] + [
        old_invoice(10, 1, 0)
    ]
    tables = table(spark, "invoice_ledger", ledger), table(spark, "settlements", [])
    assert collect_sorted_rows(find_archivable_invoices(*tables, CUTOFF)) == [
        (2,),
        (4,),
        (6,),
        (8,),
    ]
    for input_df in ledger_archive.reachable.call_args.args:
        assert spark.read.parquet(*input_df.inputFiles()).count() == 1


def close_books_with_failing_replace(books: LedgerStore, live_table) -> None:
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made to fail"
    ):
        patch.setattr(live_table, "replace", Mock(side_effect=OSError("made to fail")))
        books.close(CUTOFF)


def test_retry_does_not_copy_already_archived_rows(books):
    close_books_with_failing_replace(books, books.settlements.live)
    path_before_retry = books.invoices.live.current_path()
    books.settlements.add_to_archive = Mock(wraps=books.settlements.add_to_archive)
    books.close(CUTOFF)
    assert books.invoices.live.current_path() == path_before_retry
    assert books.settlements.add_to_archive.call_args.args[0].inputFiles() == []
    assert collect_sorted_rows(books.control_totals()) == [
        (None, 0, 0, 1, 0, 0, -7),
        (5, 1, 1, 1, 1, 100, 25),
    ]


def test_retry_with_earlier_cutoff_removes_archived_rows_from_live_tables(books):
    close_books_with_failing_replace(books, books.invoices.live)
    books.close(date(2019, 12, 31))
    assert collect_sorted_rows(books.control_totals()) == [
        (None, 0, 0, 1, 0, 0, -7),
        (5, 1, 1, 1, 1, 100, 25),
    ]


def test_close_handles_nulls_and_duplicates(strained, tmp_path):
    # Synthetic rows with a null date, amount or ID.
    ledger = [
        old_invoice(1, 10, issued=None),
        old_invoice(2, 20),
        old_invoice(3, 0, issued=None),
    ]
    ledger += [
        old_invoice(4, 0),
        old_invoice(5, None, 4),
        old_invoice(6, 7, 5, "2021-02-01"),
    ]
    ledger += [old_invoice(7, 0), old_invoice(8, None, 7), old_invoice(None, 0)]
    settlements = [settlement(1, 5, 1, 10, "2020-12-01"), settlement(2, 5, 2, 20, None)]
    books = LedgerStore(strained, str(tmp_path))
    books.start_with(
        table(strained, "invoice_ledger", ledger * 2),
        table(strained, "settlements", settlements * 2),
    )
    books.close(CUTOFF)
    assert collect_sorted_rows(books.invoices.archived(), "invoice_id") == [
        (1,),
        (2,),
        (7,),
    ]
    assert collect_sorted_rows(books.control_totals()) == [(5, 6, 3, 0, 2, 30, 7)]
