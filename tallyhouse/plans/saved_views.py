"""Frequently requested portal views with predefined filters."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import portal

_SEARCH_TERM = "aR%o_"
_COMPLETED_DEBIT_FILTERS = {"transaction_type": "debit", "status": "completed"}
_REVIEW_PERIOD = {"from_date": "2025-06-01", "to_date": "2026-03-31"}
_MID_SIZED_AMOUNT_RANGE = {"min_amount": 50, "max_amount": 5000}


def active_customer_search_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page 2 of the active customers that match the saved search term."""
    return portal.list_customers(
        spark, data_dir, status="active", search=_SEARCH_TERM, page=2
    )


def active_savings_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page 2 of the active savings accounts."""
    return portal.list_accounts(
        spark, data_dir, status="active", account_type="savings", page=2
    )


def reviewed_debits_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page 3 of the review period's completed mid-sized debits, at 50 rows per page."""
    filters = _COMPLETED_DEBIT_FILTERS | _REVIEW_PERIOD | _MID_SIZED_AMOUNT_RANGE
    return portal.list_transactions(spark, data_dir, page=3, limit=50, **filters)


def active_home_loans_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of active home loans."""
    return portal.list_loans(spark, data_dir, status="active", loan_type="home")


def older_transactions_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page 40 of all transactions, at 100 rows per page."""
    return portal.paginate(spark, data_dir, page=40, limit=100)


def settled_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all completed debits."""
    return portal.filter_equals(spark, data_dir, **_COMPLETED_DEBIT_FILTERS)


def searched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers that match the saved search term."""
    return portal.search_text(spark, data_dir, _SEARCH_TERM)


def review_period_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions in the review period."""
    return portal.filter_time_range(spark, data_dir, **_REVIEW_PERIOD)


def mid_sized_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions with an amount between 50 and 5000."""
    return portal.filter_amount_range(spark, data_dir, **_MID_SIZED_AMOUNT_RANGE)
