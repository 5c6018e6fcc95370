"""Test the credit report with hand-calculated cases and general invariants."""

import pytest
from duewatch.config import DEFAULTS
from duewatch.functions.dates import timestamp_ntz_literal
from duewatch.operators import metrics
from duewatch.operators.limits import attach_credit_limit
from duewatch.operators.report import credit_report, flag_blocked, format_report
from duewatch.plans.inputs import Inputs
from tests.builders import invoice_line, collect_sorted_rows

# Each case lists invoices as amount@due date, limits in file order, and the expected due share,
# oldest overdue days, limit utilization, limit, total open, total due and blocked flag.
CASES = {
    "ordinary": (
        "1'000@20.06. 3'000@15.07.",
        ["10 000,00"],
        (0.25, 10, 0.4, 10000, 4000, 1000, 0),
    ),
    "over the limit": (
        "12'100@30.07.",
        ["10 000,00"],
        (0, 0, 1.21, 10000, 12100, 0, 1),
    ),
    "1.204 is rounded first": (
        "12'040@30.07.",
        ["10000"],
        (0, 0, 1.2, 10000, 12040, 0, 0),
    ),
    "1.205 goes up": ("12'050@30.07.", ["10000"], (0, 0, 1.21, 10000, 12050, 0, 1)),
    "in arrears": (
        "310@30.05. 690@30.07.",
        ["5000"],
        (0.31, 31, 0.2, 5000, 1000, 310, 1),
    ),
    "0.305 goes down": (
        "305@30.05. 695@30.07.",
        ["5000"],
        (0.3, 31, 0.2, 5000, 1000, 305, 0),
    ),
    "30 days are tolerated": ("500@31.05.", ["5000"], (1, 30, 0.1, 5000, 500, 500, 0)),
    "due today, no limit": ("200@30.06.", [], (1, 0, -10, -10, 200, 200, 0)),
    "credit notes don't age": (
        "1000@1.5. -600@31.1.",
        ["0,00"],
        (2.5, 60, -10, -10, 400, 1000, 1),
    ),
    "negative balance": (
        "100@1.5. -300@1.5.",
        ["1000"],
        (-0.5, 60, -0.2, 1000, -200, 100, 0),
    ),
    "the last limit wins": (
        "1500@30.07.",
        ["9000", "1000"],
        (0, 0, 1.5, 1000, 1500, 0, 1),
    ),
    "a later 0 clears the limit": (
        "700@30.07.",
        ["500", "0"],
        (0, 0, -10, -10, 700, 0, 0),
    ),
    "a bad limit hides nothing": (
        "700@30.07.",
        ["500", "9,50"],
        (0, 0, 1.4, 500, 700, 0, 1),
    ),
    "zero balance": ("250@1.5. -250@1.5.", ["1000"], (None, 60, 0, 1000, 0, 250, 0)),
    "only a credit note": ("-80@1.5.", ["1000"], (0, 0, -0.08, 1000, -80, 0, 0)),
    "summed, then rounded": (
        "10.004@30.7. 10.004@30.7.",
        ["100"],
        (0, 0, 0.2, 100, 20.01, 0, 0),
    ),
    "due tomorrow, negative limit": (
        "300@01.07.",
        ["-100"],
        (0, 0, -3, -100, 300, 0, 0),
    ),
    "a bad line doesn't count": (
        "50@1.6. nan@1.1. 9@31.2.",
        [],
        (1, 29, -10, -10, 50, 50, 0),
    ),
}


def test_merged_individual_metrics_match_report(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    invoices = inputs.invoices()
    limits = inputs.limits()
    today = DEFAULTS.today
    merged = metrics.merge_customer_metrics(
        metrics.oldest_overdue_days(invoices, today),
        metrics.total_open(invoices),
        metrics.total_due(invoices, today),
        metrics.due_share(invoices, today),
        metrics.credit_limit_exhaustion(invoices, limits),
    )
    formatted = format_report(
        attach_credit_limit(merged, limits), timestamp_ntz_literal(DEFAULTS.as_of)
    )
    assert collect_sorted_rows(flag_blocked(formatted)) == collect_sorted_rows(
        inputs.report()
    )


def test_merge_rejects_duplicate_metric_columns(spark, empty_dir):
    balances = metrics.total_open(Inputs(spark, empty_dir).invoices())
    with pytest.raises(ValueError, match="Total_Open"):
        metrics.merge_customer_metrics(balances, balances)


def test_report_is_independent_of_row_order(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    shuffled = inputs.invoices().repartition(7), inputs.limits().repartition(3)
    assert collect_sorted_rows(
        credit_report(*shuffled, DEFAULTS.as_of)
    ) == collect_sorted_rows(inputs.report())


def test_each_export_is_scanned_parsed_and_shuffled_once(strained, sample_dir, capsys):
    Inputs(strained, sample_dir).report().explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == plan.count("Exchange") == 2
    assert plan.count("substring_index(") == 1
    assert "partial_sum" in plan
