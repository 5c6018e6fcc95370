"""Test cases for portfolio analytics and ledger trends."""

from tests.builders import debtor, export, invoice, settlement
from tests.builders import invoice_line as line
from tests.by_hand import Case

# Due tomorrow, due today, and 30, 31, 60, 61, 90 and 91 days past due.
BUCKET_EDGES = ["1.7.", "30.6.", "31.5.", "30.5.", "1.5.", "30.4.", "1.4.", "31.3."]

CASES = {
    "aging_buckets": Case(
        invoice_export=export(
            [
                *(
                    line(1, 2**index, f"{day}2021")
                    for index, day in enumerate(BUCKET_EDGES)
                ),
                line(1, -300, "1.1.2021"),
                line(2, 0),
            ]
        ),
        expected=[(1, 9, 1, 6, 24, 96, 128, -300, -45), (2, 1, 0, 0, 0, 0, 0, 0, 0)],
    ),
    "audit_sample": Case(
        # The total is 400, so the sampling points fall on the odd numbers.
        invoice_export=export(
            line(1, amount) for amount in (1, 1.9999, -5, 0.0001, 397)
        ),
        expected=[
            ("export.csv", 2, 1, 1, 1, 1),
            ("export.csv", 5, 1, 0.0001, 3, 1),
            ("export.csv", 6, 1, 397, 400, 198),
        ],
    ),
    "exposure_concentration": Case(
        invoice_export=export(
            map(line, [1, 1, 2, 4, 3, 5, 6], [90, -10, 15, 2.5, 2.5, 0, -1])
        ),
        expected=[
            (1, 80, 1, 0.8, "A"),
            (2, 15, 2, 0.95, "B"),
            (3, 2.5, 3, 0.975, "C"),
            (4, 2.5, 4, 1, "C"),
        ],
    ),
    "portfolio_rollup": Case(
        invoice_export=export(
            [line(1, 30, "1.1.2021"), line(2, 10, "1.7.2021"), line(3, 0)]
        ),
        debtors=[debtor(1, country=" ch ", segment="retail"), debtor(2, country="CH")],
        expected=[
            (None, None, 3, 1, 40, 30, 30, 0.75),
            (None, "retail", 1, 1, 30, 30, 30, 1),
            (None, "unknown", 2, 0, 10, 0, 0, 0),
            ("CH", None, 2, 1, 40, 30, 30, 0.75),
            ("CH", "retail", 1, 1, 30, 30, 30, 1),
            ("CH", "unknown", 1, 0, 10, 0, 0, 0),
            ("unknown", None, 1, 0, 0, 0, 0, None),
            ("unknown", "unknown", 1, 0, 0, 0, 0, None),
        ],
    ),
    "aging_roll_rates": Case(
        invoice_ledger=[
            *[invoice(1, 5, 40, "2021-04-30", "2021-04-30")] * 2,
            invoice(2, 5, 10, "2021-04-02", "2021-04-30"),
            invoice(3, 5, 8, "2021-05-01", "2021-06-01"),
        ],
        settlements=[
            settlement(1, 5, 1, 10, "2021-04-30"),
            settlement(2, 5, 2, 11, "2021-05-31"),
        ],
        expected=[
            ("2021-04-30", "0_30", "31_60", 1, 30, 0.75),
            ("2021-04-30", "0_30", "closed", 1, 10, 0.25),
            ("2021-05-31", "31_60", "61_90", 1, 30, 1),
            ("2021-05-31", "not_due", "0_30", 1, 8, 1),
        ],
    ),
    "approx_delay_percentiles": Case(
        invoice_ledger=[invoice(1, 5, 100, due="2021-03-03")],
        settlements=[
            *(
                settlement(settlement_id, 6, 1, 1, f"2021-03-{day:02}")
                for settlement_id, day in enumerate([1] * 60 + [13] * 35 + [31] * 5)
            ),
            settlement(100, 6, 1, -1),
            settlement(101, 6, 2, 1),
        ],
        debtors=[debtor(5, segment="retail"), debtor(6, segment="public")],
        expected=[("retail", "2021-03-01", 100, -2, 10, 28)],
    ),
    "monthly_peak_exposure": Case(
        invoice_ledger=[
            invoice(1, 5, 60, "2021-04-11"),
            invoice(2, 5, 500, "2021-04-21"),
        ],
        settlements=[
            settlement(1, 5, None, 590, "2021-04-21"),
            settlement(2, 6, None, 1),
        ],
        where="month_start BETWEEN '2021-03-01' AND '2021-05-01'",
        expected=[
            (5, "2021-03-01", 0, 0, "2021-03-01", 0),
            (5, "2021-04-01", 10, 60, "2021-04-11", -30),
            (5, "2021-05-01", -30, -30, "2021-05-01", -30),
        ],
    ),
    "payment_behavior": Case(
        invoice_ledger=[invoice(1, 5, 100, due="2021-03-03")],
        settlements=[
            *[settlement(1, 6, 1, 10, "2021-03-01")] * 2,
            settlement(2, 5, 1, 20, "2021-03-03"),
            settlement(3, 5, 1, 30, "2021-03-04"),
            settlement(4, None, 1, 40, "2021-03-13"),
            settlement(5, 5, 1, -40, "2021-03-20"),
            settlement(6, 5, 1, 40, "2021-03-30", kind="write_off"),
        ],
        expected=[(5, 4, 100, 4.1, 0.5, 10, 0.5)],
    ),
    "receivables_rollforward": Case(
        invoice_ledger=[
            invoice(1, 5, 100, "2020-06-30"),
            *[invoice(2, 5, 70, "2020-07-01")] * 2,
            invoice(3, 5, -8, "2020-07-31"),
        ],
        settlements=[
            settlement(1, 5, 1, 20, "2020-07-31"),
            settlement(2, 5, 1, 10, "2020-07-02", kind="write_off"),
            settlement(3, 5, 3, -8, "2020-07-31", kind="offset"),
            settlement(4, None, 1, 3, "2020-08-01"),
        ],
        debtors=[debtor(5, segment="retail")],
        where="month_start <= '2020-08-01'",
        expected=[
            ("retail", "2020-07-01", 100, 62, 20, 10, -8, 140, 70),
            ("retail", "2020-08-01", 140, 0, 0, 0, 0, 140, None),
            ("unknown", "2020-07-01", 0, 0, 0, 0, 0, 0, None),
            ("unknown", "2020-08-01", 0, 0, 3, 0, 0, -3, None),
        ],
    ),
    "time_to_pay_curve": Case(
        invoice_ledger=[
            invoice(invoice_id, 5, 10, "2021-06-10") for invoice_id in range(1, 6)
        ],
        settlements=[
            settlement(1, 5, 1, 10, "2021-06-01"),
            settlement(2, 5, 2, 10, "2021-06-12", kind="cancel"),
            settlement(3, 5, 3, 1, "2021-06-15"),
            settlement(4, 5, 3, 9, "2021-06-16"),
            settlement(5, 5, 4, 10, "2021-06-30"),
            settlement(6, 5, 5, 10, "2021-07-01"),
        ],
        expected=[
            ("unknown", 0, 5, 1, 4 / 5),
            ("unknown", 5, 3, 1, 8 / 15),
            ("unknown", 20, 2, 1, 4 / 15),
        ],
    ),
}
