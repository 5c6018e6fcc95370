"""Test cases for reconciliations and data quality checks. The malformed lines are synthetic."""

from tests.builders import debtor, export, invoice, settlement
from tests.builders import invoice_line as line
from tests.by_hand import Case


def reissued_invoice(invoice_id: int, replaces: int, due: str = "2021-02-03") -> tuple:
    row = invoice(invoice_id, 5, 10, due=due)
    return *row[:5], replaces, *row[6:]


CASES = {
    "customer_key_reconciliation": Case(
        invoice_export=export(
            [line(1, 5), *(line(2, 1, name=n) for n in ("", "", "b", "B"))]
        ),
        limit_export=export(["C001;0", "C2;0", "C2;5", "C4;x"]),
        debtors=[debtor(1), debtor(3)],
        expected=[(2, 4, 2, False, 4, "B"), (3, 0, 0, True, 0, None)],
    ),
    "duplicate_invoices": Case(
        invoice_ledger=[
            *[invoice(3, 5, 10, "2021-01-01")] * 2,
            invoice(1, 5, 10, "2021-01-08"),
            invoice(2, 5, 10, "2021-01-08"),
            invoice(4, 5, 10, "2021-01-16"),
            invoice(5, 5, "10.0001", "2021-01-16"),
            invoice(6, 6, 10, "2021-01-16"),
            reissued_invoice(7, replaces=3),
        ],
        expected=[(1, 3, 5, 10, 7), (2, 1, 5, 10, 0)],
    ),
    "export_field_profile": Case(
        invoice_export=export(["1'5.5;29.2.2020;", "é;29.2.2021", "  ", "É", "É"]),
        expected=[
            ("export.csv", 0, 4, 4, 3, 5, 0, 1),
            ("export.csv", 1, 2, 2, 2, 9, 1, 0),
            ("export.csv", 2, 1, 0, 0, 0, 0, 0),
        ],
    ),
    "export_ledger_reconciliation": Case(
        invoice_export=export(
            line(customer, 10, number=invoice_id)
            for customer, invoice_id in zip(
                [5, 5, 5, 5, 6, 5, 5], ["01", 2, 3, 3, 4, 5, "6 "]
            )
        ),
        invoice_ledger=[
            *(invoice(invoice_id, 5, 10) for invoice_id in (1, 1, 3, 4, 5, 6, 7)),
            invoice(2, 5, 10, posted="2021-06-30 12:00:01"),
        ],
        settlements=[
            settlement(1, 5, 1, 10, "2021-07-01"),
            settlement(2, 5, 5, "0.0001"),
            settlement(3, 5, 7, 10),
        ],
        expected=[
            (2, "not_in_ledger", 1, 10, None),
            (3, "repeated", 2, 20, 10),
            (4, "customer_differs", 1, 10, 10),
            (5, "amount_differs", 1, 10, 9.9999),
            (6, "not_in_export", 0, None, 10),
        ],
    ),
    "invoice_amount_outliers": Case(
        invoice_ledger=[
            invoice(100 * customer + index, customer, amount)
            for customer, amounts in {
                1: [9, 9, 9, 9, 9, 11, 11, 11, 30, 31],
                2: [9, 9, 9, 9, 11, 11, 11, 11, 999, 0],
                3: [*[10] * 9, 999],
            }.items()
            for index, amount in enumerate(amounts)
        ],
        expected=[(109, 1, 31, 10, 1, 21)],
    ),
    "late_posting_restatement": Case(
        invoice_ledger=[
            invoice(1, 5, 100, "2021-01-04", posted="2021-01-31 23:59:59"),
            *[invoice(2, 5, 30, "2021-01-31", posted="2021-03-01")] * 2,
        ],
        settlements=[(*settlement(1, 5, 2, 30, "2021-02-28")[:-1], "2021-03-01")],
        expected=[(5, "2021-01-31", 1, 100, 130), (5, "2021-02-28", 2, 100, 100)],
    ),
    "reissue_chain_age": Case(
        invoice_ledger=[
            reissued_invoice(1, replaces=0),
            *[reissued_invoice(2, replaces=1)] * 2,
            reissued_invoice(3, replaces=2, due="2021-03-05"),
            reissued_invoice(4, replaces=1, due="2021-02-01"),
            reissued_invoice(5, replaces=6),
            reissued_invoice(6, replaces=6),
        ],
        expected=[
            (3, 5, 10, 1, 2, "2021-02-03", 30),
            (4, 5, 10, 1, 1, "2021-02-03", -2),
        ],
    ),
}
