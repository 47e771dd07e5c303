"""Queries that train models on the cleaned tables and score rows not used in training."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    anomalies,
    loan_default,
    segments,
    transaction_type,
    volume_forecast,
)
from tallyhouse.models.features import default_holdout
from tallyhouse.plans.inputs import EXTRACT_DAY, FIRST_DAY, Inputs


def loan_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability of default and the actual outcome for held-out loans."""
    data = Inputs(spark, data_dir)
    return loan_default.score_defaults(
        data.customers, data.accounts, data.loans, default_holdout()
    )


def transaction_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict types for held-out transactions and for those without a valid type."""
    return transaction_type.predict_types(
        Inputs(spark, data_dir).transactions, default_holdout()
    )


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DAY, horizon: int = 28
) -> DataFrame:
    """Backtest the daily volume forecast on the last ``horizon`` days, training on earlier days."""
    transactions = Inputs(spark, data_dir).transactions
    train_end = today - timedelta(horizon)
    return volume_forecast.forecast_daily_volume(
        transactions, FIRST_DAY, train_end, horizon
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments based on balance and activity."""
    data = Inputs(spark, data_dir)
    return segments.customer_segments(data.customers, data.accounts, data.transactions)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction's amount, time and currency are for its account."""
    data = Inputs(spark, data_dir)
    return anomalies.anomaly_scores(data.accounts, data.transactions)
