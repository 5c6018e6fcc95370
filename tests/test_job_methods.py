"""Test each code path of jobs that switch execution strategy or take parameters."""

from datetime import date, datetime, timedelta

import pytest

from duewatch import CreditPolicy
from duewatch.config import DEFAULTS
from duewatch.operators.report import credit_report
from duewatch.plans.books.approx_billed_customers import estimate_billed_customers
from duewatch.plans.inputs import Inputs
from duewatch.plans.orders import order_headroom_check
from duewatch.plans.policy import policy_sweep
from duewatch.plans.policy.block_forecast import forecast_blocks
from duewatch.plans.portfolio import audit_sample, expected_credit_loss
from duewatch.plans.sql import get_job_sql
from tests.builders import (
    export,
    invoice,
    order,
    collect_sorted_rows,
    settlement,
    write_warehouse,
)
from tests.comparison import assert_matches_sql, connect_duckdb


def assert_headroom_matches_sql(spark, data_dir: str, max_walk: int) -> None:
    inputs = Inputs(spark, data_dir)
    decisions = order_headroom_check.order_headroom_check(
        inputs.table("order_requests"),
        inputs.invoices(),
        inputs.limits(),
        DEFAULTS,
        max_walk,
    )
    assert_matches_sql(decisions, get_job_sql(order_headroom_check), data_dir)


def test_headroom_matches_sql_for_long_order_queues(strained, awkward_dir):
    assert_headroom_matches_sql(strained, awkward_dir, max_walk=2)


def test_headroom_matches_sql_when_alternate_orders_just_exceed_it(spark, tmp_path):
    amounts = [
        amount for used_credit in range(1, 61) for amount in (1, 61 - used_credit)
    ]
    orders = [
        order(order_id, 5, amount, "2021-07-01")
        for order_id, amount in enumerate(amounts)
    ]
    data_dir = write_warehouse(
        tmp_path, order_requests=orders, limit_export=export(["C5;50"])
    )
    assert_headroom_matches_sql(spark, data_dir, max_walk=10)


def test_multi_pass_policy_sweep_matches_sql(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    result = policy_sweep.policy_sweep(
        inputs.report(), inputs.table("credit_policies"), 3
    )
    assert_matches_sql(result, get_job_sql(policy_sweep), awkward_dir)


def test_audit_sample_is_independent_of_block_size(strained, sample_dir):
    lines = Inputs(strained, sample_dir).table("invoice_export")
    sample = audit_sample.audit_sample(lines, lines_per_block=3)
    assert_matches_sql(sample, get_job_sql(audit_sample), sample_dir)


def test_block_forecast_matches_future_daily_reports(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    policy = CreditPolicy(0.9, 0.5, 10)
    start = date(2021, 7, 5)
    invoices = inputs.invoices()
    limits = inputs.limits()
    first_block_dates = {}
    for day_offset in range(5):
        as_of = datetime(2021, 7, 5) + timedelta(day_offset)
        for row in (
            credit_report(invoices, limits, as_of, policy)
            .filter("Blocked = 1")
            .collect()
        ):
            first_block_dates.setdefault(row.KdNr, as_of.date())
    forecast = forecast_blocks(invoices, limits, start, policy, horizon_days=4)
    expected = sorted(entry for entry in first_block_dates.items() if entry[1] > start)
    assert (
        expected
        and collect_sorted_rows(forecast, "customer_id", "block_date") == expected
    )


def test_bucket_without_outgoing_transitions_has_zero_loss_probability(spark, tmp_path):
    ledger = [
        invoice(invoice_id, 5, 100, issued="2020-08-01", due="2020-09-15")
        for invoice_id in (1, 2)
    ]
    write_offs = [settlement(1, 5, 1, 100, day="2020-10-20", kind="write_off")]
    data_dir = write_warehouse(tmp_path, invoice_ledger=ledger, settlements=write_offs)
    probabilities = dict(
        collect_sorted_rows(
            expected_credit_loss.run(spark, data_dir), "bucket", "loss_probability"
        )
    )
    assert probabilities == {
        "not_due": 0.5,
        "0_30": 0.5,
        "31_60": 0,
        "61_90": 0,
        "over_90": 0,
    }


@pytest.mark.parametrize("warehouse", ["large_sample_dir", "awkward_dir", "empty_dir"])
def test_billed_customers_are_estimated_within_five_percent(spark, request, warehouse):
    data_dir = request.getfixturevalue(warehouse)
    billed_customers = connect_duckdb(data_dir).sql(
        "SELECT invoice_date, list(customer_id) FROM invoice_ledger WHERE amount > 0 GROUP BY 1"
    )
    customers_by_day = dict(billed_customers.fetchall())
    estimates = collect_sorted_rows(
        estimate_billed_customers(Inputs(spark, data_dir).table("invoice_ledger"))
    )
    assert [row[0] for row in estimates] == sorted(customers_by_day)
    for day, *window_estimates in estimates:
        for window_days, estimate in zip((30, 90), window_estimates, strict=True):
            window = (
                customers_by_day[d]
                for d in customers_by_day
                if 0 <= (day - d).days < window_days
            )
            assert estimate == pytest.approx(len(set().union(*window)), rel=0.05)
