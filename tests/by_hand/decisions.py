"""Test cases for credit decisions: metrics, limits, policies and orders."""

from math import log

from tests.builders import (
    debtor,
    decision,
    export,
    invoice,
    limit_change,
    order,
    settlement,
)
from tests.builders import invoice_line as line
from tests.by_hand import Case

NOON = "2021-06-30 12:00:00"
MAY = "2021-05-01 08:00:00"
# With a limit of 100, customer 1 exceeds the blocking threshold and 2 is exactly at it.
# Customer 3 is in arrears, and 4 has a zero balance.
FOUR_CUSTOMERS = {
    "invoice_export": export(
        [
            line(1, 121),
            line(2, 120),
            line(3, 50, "30.5.2021"),
            line(4, 9, "1.5.2021"),
            line(4, -9),
        ]
    ),
    "limit_export": export(["C1;100", "C2;100"]),
}

CASES = {
    "ageable_invoices": Case(
        invoice_export=export(
            [line(1, 5), line(1, 5, "1.7.2021"), line(1, 0), line(1, -5)]
            + [line(2, 7, "1.6.2021")] * 2
        ),
        expected=[
            ("export.csv", 2, 1, "2021-06-30", 5, 0),
            ("export.csv", 6, 2, "2021-06-01", 7, 29),
            ("export.csv", 7, 2, "2021-06-01", 7, 29),
        ],
    ),
    "flag_blocked": Case(
        report_history=[
            *[decision(1, MAY, blocked=1, exhaustion=1.2, age=31, share=0.3)] * 2,
            decision(2, MAY, exhaustion=1.21, age=30, share=0.31),
            decision(3, MAY, blocked=1, age=31, share=0.31),
            decision(4, MAY, blocked=1, exhaustion=1.21, age=31, share=0.31),
            decision(5, MAY, age=31),
        ],
        expected=[
            (1, MAY, "none", 0, 1, True),
            (2, MAY, "limit", 1, 0, True),
            (3, MAY, "arrears", 1, 1, False),
            (4, MAY, "both", 1, 1, False),
            (5, MAY, "none", 0, 0, False),
        ],
    ),
    "merge_customer_metrics": Case(
        invoice_export=export(
            [line(1, 5), line(1, -8, "1.1.2021"), line(2, 7, "1.7.2021")]
        ),
        limit_export=export(["C1;50", "C1;0", "C3;-10", "C5;0"]),
        order_requests=[
            *[order(1, 4, 1, NOON)] * 2,
            order(2, 6, 1, "2021-06-30 11:59:59"),
            order(3, None, 1, NOON),
        ],
        expected=[
            (1, -3, 0, None, None),
            (2, 7, None, None, None),
            (3, None, None, -10, None),
            (4, None, None, None, 1),
        ],
    ),
    "run_completeness": Case(
        report_history=[
            *(
                decision(customer, f"2021-05-0{day}")
                for day, num_customers in enumerate([70, 100, 50, 50, 100, 75], start=1)
                for customer in range(num_customers)
            ),
            decision(0, "2021-05-02"),
            decision(1, "2021-05-05 23:59"),
        ],
        expected=[
            ("2021-05-01", 70, 0, 0, 0.7, True),
            ("2021-05-02", 100, 1, 0, 1, False),
            ("2021-05-03", 50, 0, 0, 0.5, True),
            ("2021-05-04", 50, 0, 0, 0.5, True),
            ("2021-05-05", 100, 0, 1, 1, False),
            ("2021-05-06", 75, 0, 0, 0.75, False),
        ],
    ),
    "block_spells": Case(
        report_history=[
            decision(1, "2021-05-01 08:00", blocked=0, due=99.0),
            decision(1, "2021-05-01 09:00", blocked=1, due=5.0),
            *[decision(1, "2021-05-20", blocked=1, due=7.0)] * 2,
            decision(1, "2021-05-21"),
            decision(1, "2021-06-01", blocked=1, due=2.0),
        ],
        expected=[
            (1, "2021-05-01", "2021-05-20", 2, 7, "2021-05-21"),
            (1, "2021-06-01", "2021-06-01", 1, 2, None),
        ],
    ),
    "block_effect": Case(
        report_history=[
            *(decision(customer, "2021-04-01") for customer in range(1, 6)),
            decision(1, MAY, blocked=1, due=0.2),
            decision(2, MAY, due=0.1),
            decision(3, MAY, due=0.3),
            decision(6, MAY, due=0.2),
            decision(4, "2021-06-02 23:59", blocked=1, due=9.0),
            decision(5, "2021-06-03", blocked=1, due=9.0),
        ],
        settlements=[
            settlement(day, 1, None, day, f"2021-05-{day:02}")
            for day in (1, 2, 29, 29, 30)
        ],
        order_requests=[
            order(1, 2, 6, "2021-05-29 23:59"),
            order(2, 2, -1, "2021-05-03"),
        ],
        expected=[
            (1, "2021-05-01", 0.2, 31, 0, 2, 0.1, 0, 6),
            (4, "2021-06-02", 9, 0, 0, None, None, None, None),
        ],
    ),
    "report_drift_check": Case(
        invoice_export=export([line(1, 500)]),
        report_history=[
            *[decision(1, "2021-06-29 23:59", due=5.0, share=1.0)] * 2,
            decision(1, "2021-06-02", due=600.0),
            decision(2, "2021-06-01 23:59", due=700.0),
            decision(3, "2021-06-30", due=800.0),
        ],
        # With bin shares of 2/4, 1/4 and 1/4, one row changing bins gives a PSI of 2 * 1/4 * ln 2.
        expected=[
            ("credit_limit_exhaustion", 3, 0, 0),
            ("due_in_percent_of_total", 3, 0, 0),
            ("oldest_invoice", 3, 0, 0),
            ("total_due", 3, log(2) / 2, 0),
            ("total_open", 3, log(2) / 2, 0),
        ],
    ),
    "policy_sweep": Case(
        **FOUR_CUSTOMERS,
        credit_policies=[(1, 1.2, 0.3, 30), (2, 1.19, 1.0, 30), (3, 1.21, 0.3, 31)],
        expected=[
            (1, 2, 1, 1, 0, 0, 171),
            (2, 2, 2, 0, 1, 1, 241),
            (3, 0, 0, 0, 0, 2, 0),
        ],
    ),
    "threshold_backtest": Case(
        **FOUR_CUSTOMERS,
        default_labels=[(1, 1), (3, 0), (4, 1), (9, 1)],
        expected=[
            ("due_share", 1, 0, 0, None, 0),
            ("exhaustion", -10, 1, 1, 1, 0.5),
            ("exhaustion", 1.21, 0, 0, None, 0),
            ("oldest_invoice", 0, 2, 1, 0.5, 0.5),
            ("oldest_invoice", 31, 1, 1, 1, 0.5),
            ("oldest_invoice", 60, 0, 0, None, 0),
        ],
    ),
    "group_credit_report": Case(
        invoice_export=export(
            [line(1, 130), line(2, 50, "1.7.2021"), line(4, 70), line(9, 1)]
        ),
        limit_export=export(["C1;100", "C3;50", "C4;10", "C5;-10"]),
        debtors=[debtor(1, 3), debtor(2, 3), debtor(3, 2), debtor(4, 5), debtor(5, 99)],
        expected=[
            (2, 2, 1, 180, 130, 0.72, 0, 150, 1.2, 0),
            (5, 1, 1, 70, 70, 1, 0, -10, -10, 0),
            (9, 1, 0, 1, 1, 1, 0, -10, -10, 0),
        ],
    ),
    "limit_history": Case(
        limit_changes=[
            limit_change(1, 1, 70, "2021-01-01"),
            *[limit_change(2, 1, 0, "2021-01-01")] * 2,
            limit_change(3, 1, None, "2021-02-01"),
            limit_change(0, 1, -10, MAY),
            limit_change(5, 1, -10, NOON),
        ],
        expected=[(1, "2021-01-01 00:00:00", MAY, None, 2), (1, MAY, None, -10, 0)],
    ),
    "limit_export_reconciliation": Case(
        **FOUR_CUSTOMERS,
        limit_changes=[
            limit_change(1, 1, 0, NOON),
            limit_change(2, 2, 100, MAY),
            limit_change(3, 2, 5, "2021-06-30 12:00:01"),
            limit_change(4, 9, 5, MAY),
        ],
        expected=[(1, 100, None, 1, 0), (9, None, 5, 0, 0)],
    ),
    "invoices_over_limit": Case(
        invoice_ledger=[
            invoice(1, 1, 120, "2021-01-01"),
            *[invoice(2, 1, 15, "2021-01-02")] * 2,
            invoice(3, 1, -4, "2021-01-02"),
            invoice(4, 1, 50, "2021-01-03"),
        ],
        settlements=[settlement(1, 1, None, 10, "2021-01-02")],
        limit_changes=[
            limit_change(1, 1, 100, "2021-01-01"),
            limit_change(2, 1, -10, "2021-01-03 23:59"),
        ],
        expected=[(2, 1, "2021-01-02", 15, 121, 100, 1.21)],
    ),
    "order_gate": Case(
        **FOUR_CUSTOMERS,
        report_history=[decision(2, MAY, blocked=1), decision(2, NOON, blocked=1)],
        order_requests=[
            order(1, 2, 5, "2021-05-01 07:59:59"),
            *[order(2, 2, None, MAY)] * 2,
            order(3, 2, 5, NOON),
            order(4, None, 5, NOON),
        ],
        expected=[
            (1, 2, 5, "2021-05-01 07:59:59", None, "no_decision"),
            (2, 2, None, MAY, MAY, "held"),
            (3, 2, 5, NOON, NOON, "passed"),
            (4, None, 5, NOON, None, "no_decision"),
        ],
    ),
    "order_headroom_check": Case(
        invoice_export=export([line(1, 100)]),
        limit_export=export(["C1;100", "C2;0", "C3;-10", "C4;10"]),
        order_requests=[
            order(order_id, customer, amount, NOON)
            for order_id, (customer, amount) in enumerate(
                [
                    (1, 15),
                    (1, "5.0001"),
                    (1, 5),
                    (1, 0),
                    (2, 900),
                    (2, 99),
                    (3, 1),
                    (4, 12),
                ]
            )
        ],
        expected=[
            (0, 1, 15, True, 115),
            (1, 1, 5.0001, False, 115),
            (2, 1, 5, True, 120),
            (4, 2, 900, True, 900),
            (5, 2, 99, True, 999),
            (6, 3, 1, False, 0),
            (7, 4, 12, True, 12),
        ],
    ),
}
