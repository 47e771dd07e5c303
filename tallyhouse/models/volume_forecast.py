"""Forecast daily transaction counts with a linear trend and multiplicative seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    dayofmonth,
    dayofweek,
    greatest,
    least,
    lit,
    median,
    try_divide,
    when,
)

from tallyhouse.operators.filters import filter_days

# Refit with Huber weights so that outliers, such as a backlog posted on one day, do not bias the
# model. A day is downweighted when its error exceeds this multiple of the median absolute error.
_HUBER_THRESHOLD = 3.0
_REFITS = 3

# Wages and standing orders make the first days of a month busier.
_BUSY_DAYS_OF_MONTH = 2


def _daily_counts(
    transactions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    counts = (
        filter_days(transactions, "transaction_date", first_day, last_day)
        .groupBy(col("transaction_date").cast("date").alias("day"))
        .count()
    )
    days = transactions.sparkSession.range(
        (last_day - first_day).days + 1, numPartitions=1
    )
    calendar = days.select(
        col("id").alias("age"),
        date_add(lit(first_day), col("id").cast("int")).alias("day"),
    )
    return calendar.join(counts, "day", "left").fillna({"count": 0})


def _weighted_mean(value: Column, *partition_by: Column) -> Column:
    window = Window.partitionBy(*partition_by)
    weight = col("weight")
    return try_divide(F.sum(weight * value).over(window), F.sum(weight).over(window))


def _fit_expected_counts(days: DataFrame) -> DataFrame:
    """Set ``expected`` to a weighted least squares trend scaled by seasonal factors."""
    count = col("count")
    expected = col("expected")
    day_index = col("age")
    days = days.withColumn("age", day_index - _weighted_mean(day_index))
    slope = try_divide(
        _weighted_mean(day_index * count), _weighted_mean(day_index * day_index)
    )
    trend = _weighted_mean(count) + coalesce(slope, lit(0.0)) * day_index
    days = days.withColumn("expected", greatest(trend, lit(0.0)))
    for season in (dayofweek("day"), dayofmonth("day") <= _BUSY_DAYS_OF_MONTH):
        factor = try_divide(
            _weighted_mean(count, season), _weighted_mean(expected, season)
        )
        days = days.withColumn("expected", expected * coalesce(factor, lit(1.0)))
    return days


def forecast_daily_volume(
    transactions: DataFrame, first_day: date, last_day: date, horizon: int = 28
) -> DataFrame:
    """Fit on the given date range and forecast the next ``horizon`` days.

    The ``actual_count`` of forecast days is included for comparison and never used for fitting.
    All window functions run over just one row per calendar day.
    """
    days = _daily_counts(transactions, first_day, last_day + timedelta(days=horizon))
    is_training = col("day") <= last_day
    error = F.abs(col("count") - col("expected"))
    threshold = _HUBER_THRESHOLD * median(when(is_training, error)).over(
        Window.partitionBy()
    )
    huber_weight = least(try_divide(greatest(threshold, lit(1.0)), error), lit(1.0))
    for weight in (lit(1.0), *[huber_weight] * _REFITS):
        days = _fit_expected_counts(
            days.withColumn("weight", when(is_training, weight))
        )
    forecast = days.where(~is_training).select("day", "count", "expected")
    return forecast.toDF("forecast_day", "actual_count", "forecast_count")
