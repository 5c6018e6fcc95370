"""Edge-case warehouse data with ties, nulls, duplicates, boundary values, cycles and hot keys.

All companies and bank accounts are fictitious, and the malformed export lines are intentional.
"""

from datetime import date, datetime, time, timedelta
from random import Random

from tests.builders import export, invoice_line

_AS_OF = datetime(2021, 6, 30, 12)
_HOT_CUSTOMER = 7
_CUSTOMERS = [*range(-2, 60), 2**63 - 1]
_INVOICES = [*range(4_000_000_000, 4_000_000_500), 12345]
_AMOUNTS = (
    "0 0.0001 0.005 100 100 100 100.0001 250.5 305 695 1205 -100 -305 -0.004".split()
)
_DAYS_AGO = [
    -121,
    -91,
    -90,
    -60,
    -59,
    -1,
    0,
    0,
    1,
    29,
    30,
    31,
    60,
    61,
    90,
    91,
    334,
    364,
    365,
]
_EXTREME_DATES = [
    date(1, 1, 1),
    date(1582, 10, 10),
    date(2011, 12, 30),
    date(2099, 12, 31),
]
_POLICIES = [
    (1, 1.2, 0.3, 30),
    (2, -11.0, 9.0, 0),
    (3, 1e9, 0.0, -1),
    (4, 1e30, 0.3, 10**7),
]
_NAMES = [
    *(
        "Muster AG",
        "muster  ag",
        "Mustre AG",
        "Muster SA",
        "Muster Bau AG",
        "Muster Bau GmbH",
    ),
    *("Café Nord", "Cafe\N{COMBINING ACUTE ACCENT} Nord", "CAFÉ NORD"),
    *("Straße & Co.", 'Haus "Post"'),
    *(
        "\U0001f3ed Werk Eins",
        "\U0001f3e0 Werk Eins",
        "Ａ Werk",
        "A",
        "ab",
        "abc",
        "aaaa",
    ),
    *("", "  ", "Lange Firma " * 20, "Lange Firma " * 20 + "X"),
]
_MALFORMED_INVOICE_LINES = [
    *("", "   ", "\t", "Total;;;1000", ";" * 83, ";" * 84),
    *(
        invoice_line(1, amount)
        for amount in ("nan", "12,50", "1e14", "", "1_000", "5-")
    ),
    *(
        invoice_line(1, 5, due=day)
        for day in ("31.02.2021", "1.2.21", "1.1.0000", " 1.1.2021")
    ),
    invoice_line(1, 5, issued="2021-01-01"),
    invoice_line("C1", 5),
    invoice_line(2**63, 5),
    invoice_line(1, 5, name="Meier; Söhne"),
]
_MALFORMED_LIMIT_LINES = [
    "",
    " ",
    "\t",
    "C3",
    "C3;",
    "c3;500",
    "C3;3,000",
    "C3;2 500,50",
    "C3;1\xa0000",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RowGenerator(seed)
    decision_keys = {(rng.customer(), rng.moment()) for _ in range(400)}
    return {
        "invoice_export": rng.files(rng.invoice_line, 500, _MALFORMED_INVOICE_LINES),
        "limit_export": rng.files(rng.limit_line, 150, _MALFORMED_LIMIT_LINES),
        "report_history": rng.feed(rng.decision, sorted(decision_keys)),
        "invoice_ledger": rng.feed(rng.invoice, _INVOICES),
        "settlements": rng.feed(rng.settlement, range(4_000_000_300, 4_000_001_000)),
        "order_requests": rng.feed(rng.order, range(500)),
        "limit_changes": rng.feed(rng.limit_change, range(300)),
        "debtors": [
            rng.debtor(customer_id) for customer_id in [*_CUSTOMERS[5:], 70, 71]
        ],
        "default_labels": [
            (customer_id, rng.randrange(2)) for customer_id in _CUSTOMERS[2:50]
        ],
        "credit_policies": _POLICIES,
    }


class _RowGenerator(Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def maybe(self, value):
        return None if self.chance(0.15) else value

    def customer(self) -> int:
        return _HOT_CUSTOMER if self.chance(1 / 3) else self.choice(_CUSTOMERS)

    def amount(self) -> str:
        return self.choice(
            ["98765.4321", "9999999999.9999"] if self.chance(0.02) else _AMOUNTS
        )

    def limit(self) -> int:
        return self.choice([0, -10, -100, 250, 1000, 1000, 5000, 10**15])

    def day(self) -> date:
        if self.chance(0.01):
            return self.choice(_EXTREME_DATES)
        days_ago = (
            self.choice(_DAYS_AGO) if self.chance(0.6) else self.randrange(-20, 400)
        )
        return _AS_OF.date() - timedelta(days=days_ago)

    def moment(self) -> datetime:
        days = self.choice([-9, -2, -1, 0, 0, 0, 3])
        half_hours = self.randrange(-6, 25)
        return _AS_OF + timedelta(
            days, minutes=30 * half_hours, microseconds=self.chance(0.2)
        )

    def soon_after(self, base_date: date) -> datetime:
        shifted_date = base_date + timedelta(days=self.choice([0, 0, 0, 1, 45]))
        return datetime.combine(
            shifted_date, self.choice([time.min, time(12), time.max])
        )

    def invoice_number(self) -> int:
        return (
            _INVOICES[3]
            if self.chance(0.3)
            else self.choice([*_INVOICES, 4_999_999_999])
        )

    def feed(self, make_row, keys) -> list[tuple]:
        """Generate shuffled rows with duplicates, skewed so one row is about a third of them."""
        rows = [make_row(key) for key in keys]
        rows += self.sample(rows, len(rows) // 10) + [self.choice(rows)] * (
            len(rows) // 2
        )
        return self.sample(rows, len(rows))

    def files(
        self, make_line, num_lines: int, malformed_lines: list[str]
    ) -> list[tuple]:
        lines = [make_line() for _ in range(num_lines)]
        lines += self.sample(lines, 20) + malformed_lines
        self.shuffle(lines)
        headers = {
            "b 1+2%.csv": "\N{BYTE ORDER MARK}Kopf",
            "B.csv": "",
            "a.csv": make_line(),
        }
        rows = export([], "only header.csv")
        for index, (file_name, header) in enumerate(headers.items()):
            rows += export(lines[index :: len(headers)], file_name, header)
        return self.sample(rows, len(rows))

    def invoice_line(self) -> str:
        customer_id = self.customer()
        # Every third customer is at most 30 days past due, so that not all customers are blocked.
        near_due = _AS_OF.date() + timedelta(
            days=self.choice([-30, -5, 0, 1, 40, 59, 60, 90, 91])
        )
        dates = (near_due if customer_id % 3 == 0 else self.day(), self.day())
        due, issued = (f"{day.day}.{day.month:02}.{day.year:04}" for day in dates)
        amount_variants = [" 1'205.00 ", "3.05E+2", ".00005"]
        amount = self.choice(amount_variants) if self.chance(0.1) else self.amount()
        invoice_id = self.choice(
            ["", "x1", "9" * 19, "007"] if self.chance(0.1) else _INVOICES
        )
        customer_str = f"{customer_id:,}".replace(",", "'")
        line = invoice_line(
            customer_str, amount, due, issued, self.choice(_NAMES), invoice_id
        )
        return line + ";x" * self.randrange(3)

    def limit_line(self) -> str:
        limit = f"{self.limit():,}".replace(",", " ")
        limit += self.choice(["", ",00", ",00 \t", ",00 ;CHF"])
        return f"{self.choice(['C', 'CC ', ''])}{self.customer()};{limit}"

    def decision(self, key: tuple[int, datetime]) -> tuple:
        share = self.choice([None, 0.3, 0.31])
        age = self.choice([0, 30, 31])
        exhaustion = self.choice([-10.0, 1.2, 1.21])
        due = self.randrange(10**6) / 100
        return (
            key[0],
            share,
            age,
            exhaustion,
            1000,
            due - 50,
            due,
            key[1],
            self.randrange(2),
        )

    def invoice(self, key: int) -> tuple:
        issued = self.day()
        replaced_id = self.choice(
            [key - 1, key, self.invoice_number(), None, None, None, None]
        )
        if key in _INVOICES[100:140]:
            replaced_id = key - 1
        posted_at = self.soon_after(issued) if self.chance(0.9) else self.moment()
        return (
            key,
            self.customer(),
            issued,
            self.day(),
            self.amount(),
            replaced_id,
            None,
            posted_at,
        )

    def settlement(self, key: int) -> tuple:
        day = self.day()
        kind = self.choice(
            ["write_off", "cancel", "offset", "Payment", *["payment"] * 6]
        )
        memo_template = self.choice(
            ["RE{0:010}x", "{0} {0}, {1}", "1{0}", "Zahlung", ""]
        )
        memo = self.maybe(
            memo_template.format(self.invoice_number(), self.invoice_number())
        )
        payer_id = self.maybe(self.customer())
        invoice_id = self.maybe(self.maybe(self.invoice_number()))
        name = self.maybe(self.choice(_NAMES))
        return (
            key,
            payer_id,
            invoice_id,
            kind,
            day,
            self.amount(),
            name,
            memo,
            self.soon_after(day),
        )

    def order(self, key: int) -> tuple:
        placed = self.moment()
        lag = timedelta(
            hours=self.choice([0, 0, 5, 24, -72]), microseconds=self.chance(0.2)
        )
        return (
            key,
            self.maybe(self.customer()),
            self.maybe(self.amount()),
            placed,
            placed + lag,
        )

    def limit_change(self, key: int) -> tuple:
        effective_at = (
            self.moment() if self.chance(0.3) else self.soon_after(self.day())
        )
        return (
            key,
            self.customer(),
            self.maybe(self.limit()),
            effective_at,
            self.moment(),
        )

    def debtor(self, key: int) -> tuple:
        parent_cycle = {20: 21, 21: 22, 22: 20, 4: 22}
        parent_id = parent_cycle.get(
            key, self.choice([None, key, key - 1, 999, self.customer()])
        )
        accounts = [None, "", "ZZ-0", *(f"ZZ-{self.randrange(40)}" for _ in range(4))]
        return (
            key,
            self.maybe(self.choice(_NAMES)),
            parent_id,
            self.maybe(self.choice(["CH", "ch", " CH ", "", "unknown"])),
            self.maybe(self.choice(["retail", "Retail", "unknown", ""])),
            self.maybe(self.choice(["desk-01"] * 8 + ["unassigned"])),
            self.maybe(self.day()),
            self.maybe(self.choices(accounts, k=self.randrange(4))),
        )
