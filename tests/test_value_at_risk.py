"""Test simulated credit losses against their exact distribution."""

from statistics import NormalDist

import numpy as np
import pytest

from duewatch.plans.portfolio import credit_value_at_risk
from tests.builders import (
    debtor,
    export,
    invoice_line,
    collect_sorted_rows,
    write_warehouse,
)


def compute_exact_quantiles(balances, default_probabilities, quantile_levels):
    """Compute quantiles by convolving customer losses, which are independent given the systematic factor."""
    normal = NormalDist()
    factor_values = [normal.inv_cdf((index + 0.5) / 2000) for index in range(2000)]
    loss_pmf = np.zeros((len(factor_values), sum(balances) + 1))
    loss_pmf[:, 0] = 1
    for balance, default_probability in zip(balances, default_probabilities):
        thresholds = (
            normal.inv_cdf(default_probability) - 0.12**0.5 * np.array(factor_values)
        ) / 0.88**0.5
        conditional_pd = np.array([[normal.cdf(threshold)] for threshold in thresholds])
        loss_pmf = (1 - conditional_pd) * loss_pmf + conditional_pd * np.roll(
            loss_pmf, balance, axis=1
        )
    return np.searchsorted(loss_pmf.mean(axis=0).cumsum(), quantile_levels)


def test_loss_quantiles_are_accurate_and_reproducible_across_sessions(
    spark, strained, tmp_path
):
    balances = {
        customer_id: 200 if customer_id == 7 else 1 + customer_id % 23
        for customer_id in range(60)
    }
    overdue_dates = dict.fromkeys(range(0, 60, 3), "1.1.2021")
    lines = [
        invoice_line(customer_id, balance, overdue_dates.get(customer_id, "1.7.2021"))
        for customer_id, balance in balances.items()
    ]
    data_dir = write_warehouse(
        tmp_path,
        invoice_export=export([*lines, invoice_line(60, -5), invoice_line(61, 0)]),
        default_labels=[
            (customer_id, int(customer_id in (0, 3, 60)))
            for customer_id in [*range(12), 60]
        ],
        debtors=[debtor(customer_id, segment="retail") for customer_id in range(20)],
    )
    rows = collect_sorted_rows(credit_value_at_risk.run(spark, data_dir))
    assert rows == collect_sorted_rows(credit_value_at_risk.run(strained, data_dir))

    customers_by_segment = {
        None: range(60),
        "retail": range(20),
        "unknown": range(20, 60),
    }
    assert [row[0] for row in rows] == list(customers_by_segment)
    for segment, customer_count, exposure, expected_loss, loss_95, loss_99 in rows:
        segment_balances = [
            balances[customer_id] for customer_id in customers_by_segment[segment]
        ]
        default_probabilities = [
            3 / 6 if customer_id in overdue_dates else 1 / 10
            for customer_id in customers_by_segment[segment]
        ]
        assert (customer_count, exposure) == (
            len(segment_balances),
            sum(segment_balances),
        )
        assert expected_loss == pytest.approx(
            np.dot(segment_balances, default_probabilities)
        )
        bounds = compute_exact_quantiles(
            segment_balances, default_probabilities, [0.94, 0.96, 0.985, 0.995]
        )
        assert bounds[0] <= loss_95 <= bounds[1] and bounds[2] <= loss_99 <= bounds[3]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert credit_value_at_risk.run(spark, empty_dir).collect() == []
