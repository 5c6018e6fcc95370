"""Test cases for collections: dunning, statements, late payment interest and cash application."""

from tests.builders import debtor, export, invoice, settlement
from tests.builders import invoice_line as line
from tests.by_hand import Case

CASES = {
    "collection_worklist": Case(
        invoice_export=export(
            [
                *(line(customer, 10, "1.5.2021") for customer in range(10, 35)),
                line(40, 10, "30.4.2021"),
                line(1, 5, "1.5.2021"),
                line(2, 500, "1.7.2021"),
            ]
        ),
        limit_export=export(["C2;100"]),
        debtors=[debtor(1, collector="north"), debtor(2, collector="north")],
        settlements=[
            settlement(1, 1, None, 3, "2021-06-29"),
            settlement(2, 1, None, -3, "2021-06-30"),
            settlement(3, 1, None, 3, "2021-07-01"),
        ],
        where="priority NOT BETWEEN 3 AND 24",
        expected=[
            ("north", 1, 1, "Firm 1", 5, 60, "2021-06-29"),
            ("unassigned", 1, 40, None, 10, 61, None),
            ("unassigned", 2, 10, None, 10, 60, None),
            ("unassigned", 25, 33, None, 10, 60, None),
        ],
    ),
    "customer_statements": Case(
        invoice_ledger=[
            invoice(9, 1, 50, "2021-03-01"),
            *[invoice(8, 1, -5, "2021-03-01")] * 2,
        ],
        settlements=[
            settlement(1, 1, 9, 20, "2021-03-01", kind="write_off"),
            settlement(2, 1, None, 7, "2021-02-28"),
            settlement(3, None, 9, 1),
        ],
        expected=[
            ("invoice", 8, 1, 2, "2021-03-01", -5, -12),
            ("invoice", 9, 1, 3, "2021-03-01", 50, 38),
            ("settlement", 1, 1, 4, "2021-03-01", -20, 18),
            ("settlement", 2, 1, 1, "2021-02-28", -7, -7),
        ],
    ),
    "dunning_notices": Case(
        invoice_export=export(
            [
                line(1, 7, "29.6.2021"),
                *[line(1, 2, "1.6.2021")] * 25,
                line(1, 9),
                line(2, -1),
            ]
        ),
        debtors=[debtor(1)],
        expected=[
            (1, 1, 2, "Firm 1", [("2021-01-01", "2021-06-01", 2)] * 25, 50, 57),
            (1, 2, 2, "Firm 1", [("2021-01-01", "2021-06-29", 7)], 7, 57),
        ],
    ),
    "invoices_to_unblock": Case(
        invoice_export=export(
            [
                line(1, 120),
                *[line(1, 10, "1.6.2021")] * 2,
                line(2, 5, "1.1.2021"),
                line(3, -50),
                line(3, 1),
            ]
        ),
        limit_export=export(["C1;100", "C3;-10"]),
        expected=[
            (1, 2, 20, "2021-06-01"),
            (2, 1, 5, "2021-01-01"),
            (3, None, None, None),
        ],
    ),
    "late_payment_interest": Case(
        invoice_ledger=[
            invoice(1, 5, 7300, due="2021-06-01"),
            invoice(2, 5, 7300, due="2021-06-01"),
            invoice(3, 5, 7300, due="2021-06-30"),
        ],
        settlements=[
            *[settlement(1, 5, 1, 3650, "2021-06-11")] * 2,
            settlement(2, 5, 1, 3650, "2021-06-15"),
            settlement(3, 5, 1, -3650, "2021-06-28"),
            settlement(4, 5, 2, 7300, "2021-06-01"),
        ],
        # Daily interest on 7,300 is 1: 10 days on the full amount, then 4 + 2 days on half of it.
        expected=[(1, 5, 16, 13)],
    ),
    "fifo_cash_application": Case(
        invoice_ledger=[
            invoice(1, 5, 30, due="2021-03-01"),
            invoice(2, 5, 50, due="2021-02-01"),
            invoice(3, 5, -20, due="2021-01-01"),
        ],
        settlements=[
            settlement(1, 5, 2, 10),
            *[settlement(9, 5, None, 40, "2021-01-01")] * 2,
            settlement(8, 5, None, 45, "2021-01-02"),
        ],
        expected=[(8, None, 5, 15), (8, 1, 5, 30), (9, 2, 5, 40)],
    ),
    "blocks_lifted_by_unapplied_cash": Case(
        invoice_export=export(
            line(customer, amount, due)
            for customer in (1, 2, 3)
            for amount, due in ((40, "1.5.2021"), (60, "20.6.2021"))
        ),
        settlements=[
            *[settlement(1, 1, None, 40)] * 2,
            settlement(2, 2, None, 40),
            settlement(3, 2, None, "-0.01"),
            settlement(4, 3, None, 40, "2021-07-01"),
        ],
        expected=[(1, 40, 60, 60, 10)],
    ),
}
