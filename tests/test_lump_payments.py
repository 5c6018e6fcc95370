"""Test lump payment matching against hand-built cases, brute force and held-out remittance text."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, groupby
from random import Random

from pyspark.sql import functions as F

from duewatch.plans.cash.lump_payment_matching import match_lump_payments
from duewatch.plans.cash.remittance_matching import match_remittances
from duewatch.plans.inputs import Inputs
from tests.builders import invoice, collect_sorted_rows, settlement, table


def group_by_key(pairs) -> dict[int, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def collect_proposals(spark, ledger, settlements):
    tables = table(spark, "invoice_ledger", ledger), table(
        spark, "settlements", settlements
    )
    return match_lump_payments(*tables).collect()


def enumerate_bundles(items: list[tuple]):
    """Yield every candidate set of invoice IDs for the given ledger rows."""
    for date_index in (2, 3):
        sorted_items = sorted(items, key=lambda item: (item[date_index], item[0]))
        invoice_ids = [item[0] for item in sorted_items]
        for end in range(1, len(invoice_ids) + 1):
            yield set(invoice_ids[:end])
            window = invoice_ids[max(end - 5, 0) : end]
            yield from (
                set(subset)
                for size in range(1, 6)
                for subset in combinations(window, size)
            )
        for prefix_length in (len("2021-01"), len("2021-01-01")):
            for _, period_items in groupby(
                sorted_items, lambda item: item[date_index][:prefix_length]
            ):
                period_invoice_ids = {item[0] for item in period_items}
                yield from (
                    period_invoice_ids - {excluded_id}
                    for excluded_id in [None, *period_invoice_ids]
                )


def test_matches_each_bundle_type(strained):
    days = sorted(
        [f"2021-{month:02}-{day:02}" for month in (1, 2, 3) for day in (5, 20)] * 7
    )
    due_dates = dict.fromkeys([3, 17, 33], "2021-06-15")
    ledger = [
        invoice(4_000_000_000 + n, 5, 2**n, issued=day, due=due_dates.get(n, day))
        for n, day in enumerate(days)
    ]
    bundles_by_method = {
        "item": {30},
        "neighbours": {12, 14, 16},
        "oldest_items": set(range(19)),
        "same_month": set(range(14, 28)),
        "same_month_less_one": set(range(14, 28)) - {20},
        "same_day": set(range(28, 35)),
        "same_day_less_one": set(range(28, 35)) - {31},
    }
    target_bundles = [*bundles_by_method.values(), set(due_dates), {1, 40}]
    totals = [sum(2**n for n in bundle) for bundle in target_bundles]
    settlements = [
        settlement(i, 5, None, total, "2021-04-01") for i, total in enumerate(totals)
    ]
    settlements += [
        settlements[0],
        settlement(10, 5, None, 2**30, day="2021-03-04"),
        settlement(11, 5, None, 1, text="RE 4000000000"),
        settlement(12, None, None, 1),
        settlement(13, 6, None, 1, text="RE 4000000000"),
    ]
    rows = collect_proposals(strained, ledger + ledger[:3], settlements)
    expected_methods = dict(enumerate([*bundles_by_method, "neighbours", None])) | {
        10: None,
        13: None,
    }
    assert {row.settlement_id: row.method for row in rows} == expected_methods
    actual = group_by_key(
        (row.settlement_id, row.invoice_id % 100) for row in rows if row.invoice_id
    )
    assert actual == dict(enumerate(target_bundles[:-1]))


def test_proposal_is_independent_of_account_size(strained):
    sizes = (16, 17, 5000)
    amounts = {9: "10.01", 11: "20.02"}
    ledger = [
        invoice(
            size * 10_000 + n,
            size,
            amounts.get(n, 100),
            date(2021, 1, 1) + timedelta(n // 99),
        )
        for size in sizes
        for n in range(size)
    ]
    rows = collect_proposals(
        strained, ledger, [settlement(size, size, None, "30.03") for size in sizes]
    )
    actual = group_by_key(
        (row.customer_id, (row.method, row.invoice_id % 10_000)) for row in rows
    )
    assert actual == dict.fromkeys(sizes, {("neighbours", 9), ("neighbours", 11)})


def test_equal_payments_match_equal_invoices_in_order(spark):
    ledger = [invoice(month, 5, 900, issued=f"2021-0{month}-01") for month in (1, 2, 3)]
    settlements = [
        settlement(month, 5, None, 900, day=f"2021-0{month}-25")
        for month in (1, 2, 3, 4)
    ]
    rows = collect_proposals(spark, ledger, settlements)
    assert sorted(
        (row.settlement_id, row.invoice_id, row.contested) for row in rows
    ) == [
        (1, 1, True),
        (2, 2, False),
        (3, 3, False),
        (4, 1, True),
    ]


def test_proposes_match_iff_bundle_total_equals_payment(spark):
    rng = Random(5)
    ledger, settlements, open_amounts = [], [], {}
    for record_id in range(300):
        customer, amount = rng.randrange(20), rng.choice([-70, 0, *range(1, 900)])
        settled_amount = rng.choice([0, 0, 0, 3, amount])
        issued, due = (
            f"2021-0{rng.randint(1, 2)}-1{rng.randint(0, 2)}" for _ in range(2)
        )
        ledger.append(invoice(record_id, customer, amount, issued, due))
        settlements.append(
            settlement(1000 + record_id, customer, record_id, settled_amount)
        )
        open_amounts[record_id] = amount - settled_amount
    lump_payments = {
        record_id: (record_id % 21, rng.randrange(1, 3000)) for record_id in range(900)
    }
    settlements += [
        settlement(record_id, payer, None, amount)
        for record_id, (payer, amount) in lump_payments.items()
    ]

    actual = group_by_key(
        (row.settlement_id, row.invoice_id)
        for row in collect_proposals(spark, ledger, settlements)
    )
    assert actual.keys() == lump_payments.keys()
    open_items_by_customer = group_by_key(
        (item[1], item) for item in ledger if open_amounts[item[0]]
    )
    bundles = {
        payer: list(enumerate_bundles(open_items_by_customer[payer]))
        for payer in range(21)
    }
    for record_id, (payer, amount) in lump_payments.items():
        matching_bundles = [
            bundle
            for bundle in bundles[payer]
            if sum(map(open_amounts.get, bundle)) == amount
        ]
        assert actual[record_id] in (matching_bundles or [{None}])


def test_recovers_invoice_matches_without_remittance_text(spark, large_sample_dir):
    ledger, settlements = Inputs(spark, large_sample_dir).books()
    remittance_matches = match_remittances(ledger, settlements).filter(
        "amount_agrees AND status = 'matched'"
    )
    expected = group_by_key(
        collect_sorted_rows(remittance_matches, "settlement_id", "quoted_id")
    )
    masked_settlements = settlements.withColumn("remittance", F.lit(""))
    actual = group_by_key(
        collect_sorted_rows(
            match_lump_payments(ledger, masked_settlements),
            "settlement_id",
            "invoice_id",
        )
    )
    evaluated_ids = expected.keys() & actual.keys()
    correct_count = sum(
        actual[payment_id] == expected[payment_id] for payment_id in evaluated_ids
    )
    proposed_count = sum(actual[payment_id] != {None} for payment_id in evaluated_ids)
    assert len(evaluated_ids) > 300
    assert correct_count / len(evaluated_ids) > 0.9
    assert correct_count / proposed_count > 0.95
