"""Tests for model accuracy on holdout data and for label leakage."""

import statistics
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.models import (
    anomalies,
    loan_default,
    segments,
    transaction_type,
    volume_forecast,
)
from tallyhouse.models.features import default_holdout
from tallyhouse.plans import models
from tallyhouse.plans.inputs import FIRST_DAY, Inputs
from tallyhouse.plans.sql import expand_subqueries
from tests.support import to_multiset, column, create_df, run_sql, to_tuples


def test_default_probabilities_meet_auc_and_calibration_thresholds(spark, large_dir):
    _, defaulted, scores = map(
        np.array,
        zip(*to_tuples(models.loan_default_model(spark, large_dir)), strict=True),
    )
    auc = (scores[defaulted, None] > scores[None, ~defaulted]).mean()
    assert auc >= 0.68
    assert scores.mean() == pytest.approx(defaulted.mean(), abs=0.03)
    assert scores.min() >= 0 and scores.max() <= 1


def test_holdout_labels_and_outstanding_amounts_do_not_leak_into_probabilities(
    spark, small_dir
):
    data = Inputs(spark, small_dir)
    status = col("status")
    flipped_status = when(
        default_holdout() & (status == "active"), "defaulted"
    ).otherwise(status)

    def predict_probabilities(loans_df):
        scored_df = loan_default.score_defaults(
            data.customers, data.accounts, loans_df, default_holdout()
        )
        return column(scored_df, "default_probability", order="loan_id")

    modified_df = data.loans.withColumns(
        {"status": flipped_status, "outstanding_amount": lit(0)}
    )
    assert predict_probabilities(modified_df) == pytest.approx(
        predict_probabilities(data.loans), abs=1e-9
    )


def test_type_model_meets_holdout_accuracy_and_imputes_all_invalid_types(
    spark, medium_dir
):
    predictions = to_tuples(models.transaction_type_model(spark, medium_dir))
    expected_sql = """
        SELECT id, if(transaction_type IN ('credit', 'debit', 'transfer'), 'test', 'repair') AS use,
            transaction_type
        FROM $clean_transactions WHERE use = 'repair' OR id % 5 = 0"""
    assert sorted(row[:3] for row in predictions) == sorted(
        to_tuples(run_sql(medium_dir, expand_subqueries(expected_sql)))
    )
    assert {row[3] for row in predictions} == {"credit", "debit", "transfer"}
    correct = [
        label == predicted
        for _, split, label, predicted in predictions
        if split == "test"
    ]
    assert statistics.mean(correct) >= 0.78


def test_type_model_uses_only_training_labels_and_is_case_insensitive(spark):
    examples = {1: ("transfer", "wire"), 2: ("debit", "straße"), 3: (None, "Wire")}
    examples |= {
        5: ("credit", "WIRE"),
        10: ("credit", "wire"),
        15: ("credit", "STRASSE"),
    }
    rows = [
        {"id": n, "amount": 5, "transaction_type": label, "description": description}
        for n, (label, description) in examples.items()
    ]
    predictions_df = transaction_type.predict_types(
        create_df(spark, "transactions", rows), default_holdout()
    )
    assert column(predictions_df, "predicted_type") == [
        "transfer",
        "transfer",
        "transfer",
        "debit",
    ]


@pytest.mark.parametrize(
    ("data", "tolerated"), [("medium_dir", 0.18), ("large_dir", 0.12)]
)
def test_volume_forecast_error_is_within_tolerance(request, spark, data, tolerated):
    rows = to_tuples(models.daily_volume_forecast(spark, request.getfixturevalue(data)))
    assert (len(rows), min(rows)[0], max(rows)[0]) == (
        28,
        date(2026, 4, 14),
        date(2026, 5, 11),
    )
    total_abs_error = sum(abs(actual - forecast) for _, actual, forecast in rows)
    assert total_abs_error <= tolerated * sum(actual for _, actual, _ in rows)


def test_forecast_ignores_future_data_and_is_robust_to_single_day_spike(
    spark, medium_dir
):
    train_end_date = date(2026, 4, 13)
    timestamps_df = (
        Inputs(spark, medium_dir).raw("transactions").select("transaction_date")
    )

    def forecast(df):
        forecast_df = volume_forecast.forecast_daily_volume(
            df, FIRST_DAY, train_end_date
        )
        return column(forecast_df, "forecast_count", order="forecast_day")

    baseline = forecast(timestamps_df)
    assert forecast(
        timestamps_df.where("transaction_date < '2026-04-14'")
    ) == pytest.approx(baseline)
    spike_df = spark.range(25_000).select(lit("2026-04-02").cast("timestamp_ntz"))
    assert forecast(timestamps_df.union(spike_df)) == pytest.approx(baseline, rel=0.05)


def test_segments_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, medium_dir
):
    segments_df = models.customer_segments(spark, medium_dir)
    features_sql = """
        SELECT c.id, total_balance, count(t.id), coalesce(sum(amount), 0) FROM $customer_summary c
        LEFT JOIN $transactions_with_account t ON t.customer_id = c.id
        GROUP BY c.id, total_balance"""
    assert to_multiset(segments_df.drop("segment")) == to_multiset(
        run_sql(medium_dir, expand_subqueries(features_sql))
    )

    matrix = np.array(to_tuples(segments_df), dtype=float)
    log_features = np.sign(matrix[:, 1:4]) * np.log1p(abs(matrix[:, 1:4]))
    labels = matrix[:, 4].astype(int) - 1
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(5)])
    distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * (points**2).sum()


@pytest.mark.parametrize("balances", [[7], [0, 1000, 1000.01, 1000.02, 9e12]])
def test_segment_count_matches_distinct_point_count(spark, balances):
    customer_ids = range(60)
    customers_df = create_df(spark, "customers", [{"id": n} for n in customer_ids])
    account_rows = [
        {"id": n, "customer_id": n, "balance": balances[min(n, len(balances) - 1)]}
        for n in customer_ids
    ]
    segments_df = segments.customer_segments(
        customers_df,
        create_df(spark, "accounts", account_rows),
        create_df(spark, "transactions", []),
    )
    assignments = set(to_tuples(segments_df.select("total_balance", "segment")))
    assert sorted(segment for _, segment in assignments) == list(
        range(1, len(balances) + 1)
    )


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    def make_normal_transaction(transaction_id):
        """Build a small noon USD transaction (account 0) or a large 02:00 EUR one (account 1)."""
        account_id = transaction_id % 2
        return {
            "id": transaction_id,
            "account_id": account_id,
            "amount": (20 + transaction_id % 5) * (500 if account_id else 1),
            "currency": "EUR" if account_id else "USD",
            "transaction_date": datetime(2026, 1, 1, 2 if account_id else 12),
        }

    rows = [make_normal_transaction(n) for n in range(400)] + [
        {"id": 400, "amount": 400}
    ]
    for index, field in [(0, "amount"), (2, "transaction_date"), (4, "currency")]:
        rows[index][field] = rows[1][field]
    accounts_df = create_df(
        spark, "accounts", [{"id": 0, "currency": "USD"}, {"id": 1, "currency": "EUR"}]
    )
    scored_rows = anomalies.anomaly_scores(
        accounts_df, create_df(spark, "transactions", rows)
    ).collect()

    assert sorted(row.id for row in scored_rows) == list(range(401))
    assert all(row.anomaly_score >= 0 for row in scored_rows)
    top_rows = sorted(scored_rows, key=lambda row: -row.anomaly_score)[:3]
    assert {row.id: row.main_reason for row in top_rows} == {
        0: "amount",
        2: "time",
        4: "currency",
    }
    assert {row.id for row in scored_rows if row.main_reason} == {0, 2, 4}
