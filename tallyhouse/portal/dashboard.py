"""Metrics for the portal's dashboard."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit, row_number

from tallyhouse.operators.filters import (
    TRAILING_DAYS,
    filter_equals,
    filter_on_day,
    filter_trailing_days,
)
from tallyhouse.operators.reshape import union_all
from tallyhouse.schema import Bank


def get_summary_counts(bank: Bank, today: date) -> DataFrame:
    """Count customers, active accounts, today's transactions and active loans in a single row."""
    metrics = {
        "total_customers": bank.customers,
        "active_accounts": filter_equals(bank.accounts, status="active"),
        "transactions_today": filter_on_day(
            bank.transactions, "transaction_date", today
        ),
        "active_loans": filter_equals(bank.loans, status="active"),
    }
    indicators = union_all(
        df.select(lit(True).alias(name)) for name, df in metrics.items()
    )
    return indicators.agg(*(count(name).alias(name) for name in metrics))


def transactions_by_day(
    transactions: DataFrame, today: date, days: int = TRAILING_DAYS
) -> DataFrame:
    """Count transactions per day since ``days`` days ago, oldest first, omitting empty days."""
    return (
        filter_trailing_days(transactions, "transaction_date", today, days)
        .groupBy(col("transaction_date").cast("date").alias("transaction_day"))
        .agg(count("*").alias("transaction_count"))
        .orderBy("transaction_day")
    )


def loan_status_distribution(loans: DataFrame) -> DataFrame:
    """Count loans by status, ranked largest first, with each share as an integer percentage."""
    # Both windows are unpartitioned, but run over the aggregate, which has one row per status.
    rank_window = Window.orderBy(desc("loan_count"), asc_nulls_last("status"))
    total_loans = F.sum("loan_count").over(Window.partitionBy())
    share = col("loan_count").cast("decimal(19,0)") * 100 / total_loans
    counts = loans.groupBy("status").agg(count("*").alias("loan_count"))
    return counts.withColumns(
        {
            "share_percent": F.round(share).cast("int"),
            "list_position": row_number().over(rank_window),
        }
    )
