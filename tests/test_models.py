"""Tests for model accuracy on held-out data and for the absence of data leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS
from duewatch.operators.books import filter_effective_as_of
from duewatch.plans.inputs import Inputs
from duewatch.plans.models import (
    cash_receipts_forecast,
    credit_limit_recommendation,
    debtor_behavior_clusters,
    default_risk_model,
    payment_delay_model,
)
from duewatch.plans.models.risk import with_default_probability
from tests.builders import (
    export,
    invoice,
    collect_sorted_rows,
    settlement,
    table,
    write_warehouse,
)
from tests.comparison import connect_duckdb

# Maps each model to its prediction column.
PREDICTION_COLUMNS = {
    cash_receipts_forecast: "forecast_amount",
    credit_limit_recommendation: "recommended_limit",
    debtor_behavior_clusters: "cluster_id",
    default_risk_model: "default_probability",
    payment_delay_model: "predicted_delay",
}


@pytest.mark.parametrize("model", PREDICTION_COLUMNS, ids=PREDICTION_COLUMNS.get)
def test_models_handle_edge_case_and_empty_inputs(
    strained, awkward_dir, empty_dir, model
):
    predictions = model.run(strained, awkward_dir).toPandas()[PREDICTION_COLUMNS[model]]
    assert len(predictions) and np.isfinite(predictions).all()
    assert model.run(strained, empty_dir).collect() == []


def test_default_risk_separates_held_out_defaulters(spark, large_sample_dir):
    inputs = Inputs(spark, large_sample_dir)
    scored_df = default_risk_model.run(spark, large_sample_dir)
    pdf = scored_df.join(
        inputs.table("default_labels"), "customer_id", "left"
    ).toPandas()
    assert len(pdf) == inputs.table("debtors").count()
    assert ((pdf.split == "unlabelled") == pdf.defaulted.isna()).all()
    test = pdf[pdf.split == "test"]
    train = pdf[pdf.split == "train"]
    assert (test.customer_id % 5 == 0).all() and (train.customer_id % 5 != 0).all()

    negative_scores, positive_scores = (
        test.default_probability[test.defaulted == label].to_numpy() for label in (0, 1)
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.8
    brier_score = ((test.default_probability - test.defaulted) ** 2).mean()
    assert brier_score < 0.85 * ((train.defaulted.mean() - test.defaulted) ** 2).mean()


def test_default_risk_ignores_held_out_labels_and_future_postings(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    flipped_label = F.expr("if(customer_id % 5 = 0, 1 - defaulted, defaulted)")
    labels_df = inputs.table("default_labels").withColumn("defaulted", flipped_label)
    as_of_dfs = [
        df.where("posted_at <= '2021-06-30 12:00:00'").distinct()
        for df in inputs.books()
    ]
    rescored_df = default_risk_model.predict_default_risk(
        inputs.table("debtors"), labels_df, inputs.report(), *as_of_dfs, DEFAULTS.as_of
    )
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(
        default_risk_model.run(spark, sample_dir)
    )


def test_delay_model_beats_constant_baseline_without_leakage(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    cutoff = date(2021, 3, 31)
    predictions_df = payment_delay_model.run(spark, sample_dir)
    as_of_dfs = filter_effective_as_of(*inputs.books(), cutoff)
    as_of_predictions_df = payment_delay_model.predict_payment_delays(
        *as_of_dfs, inputs.table("debtors"), cutoff
    )
    assert collect_sorted_rows(as_of_predictions_df) == collect_sorted_rows(
        predictions_df
    )

    actual_delays = connect_duckdb(sample_dir).sql(
        """SELECT invoice_id,
                  min(value_date - due_date) FILTER (kind = 'payment' AND s.amount > 0) AS delay
           FROM invoice_ledger l LEFT JOIN settlements s USING (invoice_id)
           WHERE l.amount > 0 AND invoice_date <= $cutoff
           GROUP BY invoice_id HAVING coalesce(min(value_date) > $cutoff, true)""",
        params={"cutoff": cutoff},
    )
    pdf = predictions_df.toPandas().merge(
        actual_delays.df(), how="outer", validate="1:1", indicator=True
    )
    assert (pdf["_merge"] == "both").all()
    mae = (pdf.predicted_delay - pdf.delay).abs().mean()
    assert mae < 0.6 * (pdf.delay.median() - pdf.delay).abs().mean()


def test_delay_model_uses_long_tail_delays_for_old_invoices(spark):
    due_date = date(2018, 1, 1)
    cutoff = date(2021, 3, 31)
    ledger = [invoice(invoice_id, 5, 10, due_date, due_date) for invoice_id in range(3)]
    ledger += [
        invoice(days, 5, 10, due_date, cutoff - timedelta(days)) for days in (800, 950)
    ]
    payments = [
        settlement(n, 5, n, 10, due_date + timedelta(days))
        for n, days in enumerate([0, 0, 900])
    ]
    input_dfs = table(spark, "invoice_ledger", ledger), table(
        spark, "settlements", payments
    )
    predictions_df = payment_delay_model.predict_payment_delays(
        *input_dfs, table(spark, "debtors", []), cutoff
    )
    assert collect_sorted_rows(predictions_df, "invoice_id", "predicted_delay") == [
        (800, 900),
        (950, 951),
    ]


def test_cash_forecast_uses_long_tail_payment_lags(spark):
    cutoff = date(2021, 5, 2)
    ledger = [invoice(age, 5, 700, cutoff - timedelta(weeks=age)) for age in (80, 57)]
    payments = [settlement(1, 5, 80, 350, cutoff - timedelta(weeks=20))]
    input_dfs = table(spark, "invoice_ledger", ledger), table(
        spark, "settlements", payments
    )
    debtors_df = table(spark, "debtors", [])
    forecast_df = cash_receipts_forecast.forecast_cash_receipts(
        *input_dfs, debtors_df, cutoff, weeks=4
    )
    assert [row[2] for row in collect_sorted_rows(forecast_df)] == [0, 0, 350, 0]


def test_default_probability_increases_with_segment_default_rate(spark):
    segments = ["public", "health", *(f"trade {number}" for number in range(38))]
    rows = [
        (40 * k + n, segment, int(n <= k))
        for k, segment in enumerate(segments)
        for n in range(40)
    ]
    labelled_df = spark.createDataFrame(
        rows, "customer_id long, segment string, defaulted int"
    )
    scored_df = with_default_probability(
        labelled_df.drop("defaulted"), {}, labelled_df.drop("segment")
    )
    probability_by_segment = dict(
        collect_sorted_rows(scored_df, "segment", "default_probability")
    )
    assert (
        np.diff([probability_by_segment[segment] for segment in segments]) > 0
    ).all()


def test_cash_forecast_is_close_to_actual_receipts(spark, large_sample_dir):
    pdf = cash_receipts_forecast.run(spark, large_sample_dir).toPandas()
    actual = pdf.actual_amount.astype(float)
    error = pdf.forecast_amount - actual
    assert error.abs().sum() < 0.25 * actual.sum()
    assert error.groupby(pdf.week_start).sum().abs().sum() < 0.12 * actual.sum()


@pytest.mark.parametrize("warehouse", ["sample_dir", "awkward_dir"])
def test_cash_forecast_reports_actuals_without_leakage(spark, request, warehouse):
    inputs = Inputs(spark, request.getfixturevalue(warehouse))
    cutoff = date(2021, 5, 2)
    forecast_df = cash_receipts_forecast.run(spark, inputs.data_dir)
    as_of_dfs = filter_effective_as_of(*inputs.books(), cutoff)
    as_of_forecast_df = cash_receipts_forecast.forecast_cash_receipts(
        *as_of_dfs, inputs.table("debtors"), cutoff
    )
    assert collect_sorted_rows(
        as_of_forecast_df.drop("actual_amount")
    ) == collect_sorted_rows(forecast_df.drop("actual_amount"))

    actual_receipts = connect_duckdb(inputs.data_dir).sql(
        """SELECT coalesce(segment, 'unknown'), DATE '2021-05-03' + days::INT,
                  sum(if(value_date - DATE '2021-05-03' - days BETWEEN 0 AND 6, amount, 0))
           FROM (SELECT DISTINCT *, unnest(range(0, 56, 7)) AS days FROM settlements)
           LEFT JOIN debtors USING (customer_id)
           WHERE kind = 'payment'
           GROUP BY 1, 2 HAVING min(value_date) <= DATE '2021-05-02'"""
    )
    assert collect_sorted_rows(forecast_df.drop("forecast_amount")) == sorted(
        actual_receipts.fetchall()
    )


def test_cluster_features_match_reference_and_clusters_are_compact(spark, sample_dir):
    pdf = (
        debtor_behavior_clusters.run(spark, sample_dir)
        .orderBy("customer_id")
        .toPandas()
    )
    expected_features = connect_duckdb(sample_dir).sql(
        """SELECT customer_id, avg(delay), stddev_pop(delay), avg((delay > 0)::INT), ln(sum(amount))
           FROM (SELECT DISTINCT settlement_id, l.customer_id, s.amount,
                        value_date - due_date AS delay
                 FROM settlements s JOIN invoice_ledger l USING (invoice_id)
                 WHERE kind = 'payment' AND s.amount > 0)
           GROUP BY customer_id HAVING count(*) >= 3 ORDER BY customer_id"""
    )
    np.testing.assert_allclose(
        pdf.drop(columns="cluster_id"), expected_features.df(), atol=1e-9
    )

    features = pdf.drop(columns=["customer_id", "cluster_id"])
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(pdf.cluster_id).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.mean_delay.is_monotonic_increasing
    )
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.cluster_id).mean() > 0.98
    assert (
        squared_distances[pdf.index, pdf.cluster_id].sum()
        < 0.45 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_recommends_limits_only_when_missing_or_insufficient(spark, tmp_path):
    limits = {1: 0, 2: 1000, 3: 900_000, 4: -10}
    customer_months = [
        (customer_id, month) for customer_id in limits for month in (4, 5, 6)
    ]
    ledger = [
        invoice(
            invoice_id,
            customer_id,
            4000,
            issued=f"2021-0{month}-01",
            due=f"2021-0{month}-21",
        )
        for invoice_id, (customer_id, month) in enumerate(customer_months)
    ]
    data_dir = write_warehouse(
        tmp_path,
        invoice_ledger=ledger,
        settlements=[
            settlement(row[0], row[1], row[0], 4000, day=row[3]) for row in ledger
        ],
        limit_export=export(
            f"C{customer_id};{limit}" for customer_id, limit in limits.items()
        ),
        debtors=[(customer_id, *[None] * 7) for customer_id in range(1, 19)],
        default_labels=[(customer_id, 0) for customer_id in range(1, 19)],
    )
    recommendations_df = credit_limit_recommendation.run(spark, data_dir).where(
        "customer_id <= 5"
    )
    # 12,000 invoiced over 120 days, open for 20 days: mean balance 2,000, standard deviation 2,828.
    # At a default probability of 5%, the recommendation is 90% of the needed limit.
    columns = "customer_id", "reason", "needed_limit", "recommended_limit", "action"
    assert collect_sorted_rows(recommendations_df, *columns) == [
        (1, "no_limit", 7656.85, 7000, "set"),
        (2, "outgrown", 7656.85, 7000, "raise"),
        (5, "no_limit", 0, 500, "set"),
    ]


def test_held_out_defaulters_get_smaller_share_of_needed_limit(spark, large_sample_dir):
    inputs = Inputs(spark, large_sample_dir)
    train_labels_df, test_labels_df = inputs.table("default_labels").randomSplit(
        [0.5, 0.5], seed=1
    )
    recommendations_df = credit_limit_recommendation.recommend_credit_limits(
        inputs.table("debtors"),
        inputs.limits(),
        train_labels_df,
        *inputs.books(),
        DEFAULTS,
    )
    pdf = (
        recommendations_df.join(test_labels_df, "customer_id")
        .where("needed_limit > 5000")
        .toPandas()
    )
    assert (pdf.recommended_limit >= pdf.current_limit.fillna(500)).all()
    median_ratio_by_label = (
        (pdf.recommended_limit / pdf.needed_limit).groupby(pdf.defaulted).median()
    )
    assert median_ratio_by_label[1] < 0.85 * median_ratio_by_label[0]
