"""Query plans for summaries, ledgers, timelines, loan analyses and estimates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.inputs import EXTRACT_DAY, FIRST_DAY, Inputs
from tallyhouse.reports import (
    activity,
    estimates,
    ledger,
    loan_book,
    repayment,
    timelines,
    views,
)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a temp view of each customer's accounts, loans and total balance."""
    inputs = Inputs(spark, data_dir)
    summary = views.customer_summary(inputs.customers, inputs.accounts, inputs.loans)
    return views.register_temp_view("customer_summary", summary)


def account_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a temp view of each account's credits, debits and last activity."""
    inputs = Inputs(spark, data_dir)
    summary = views.account_transaction_summary(inputs.accounts, inputs.transactions)
    return views.register_temp_view("account_transaction_summary", summary)


def account_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with signed amounts and a running total per account and currency."""
    return ledger.account_ledger(Inputs(spark, data_dir).transactions)


def monthly_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflows, outflows and the running total per account, currency and month."""
    inputs = Inputs(spark, data_dir)
    return ledger.monthly_statements(inputs.accounts, inputs.transactions)


def daily_cash_flow(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    today: date = EXTRACT_DAY,
) -> DataFrame:
    """Compute bank-wide inflows and outflows per day and currency, with a trailing 30-day net."""
    return ledger.daily_cash_flow(
        Inputs(spark, data_dir).transactions, first_day, today
    )


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that duplicate another within two minutes under a different reference."""
    return ledger.double_postings(Inputs(spark, data_dir).transactions)


def idle_accounts(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DAY
) -> DataFrame:
    """Active accounts that have not been used for 90 days."""
    inputs = Inputs(spark, data_dir)
    return activity.find_idle_accounts(inputs.accounts, inputs.transactions, today)


def top_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total transaction amount per month and currency."""
    inputs = Inputs(spark, data_dir)
    return activity.top_customers_by_month(
        inputs.customers, inputs.accounts, inputs.transactions
    )


def account_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's status intervals from the extract and the change log."""
    inputs = Inputs(spark, data_dir)
    return timelines.account_status_history(
        inputs.accounts, inputs.landed("account_changes")
    )


def account_status_at_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the account status as of each feed message's arrival time."""
    inputs = Inputs(spark, data_dir)
    changes = inputs.landed("account_changes")
    feed = inputs.landed("transaction_feed")
    return timelines.account_status_at_posting(inputs.accounts, changes, feed)


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed messages that lag previously received postings by more than an hour."""
    return timelines.late_messages(Inputs(spark, data_dir).landed("transaction_feed"))


def loan_portfolio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the loan portfolio by type and start year, with subtotals."""
    return loan_book.portfolio_report(Inputs(spark, data_dir).loans)


def instalment_burden(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DAY
) -> DataFrame:
    """Compare each borrower's instalments and debt with their balances and income."""
    return loan_book.instalment_burden(Inputs(spark, data_dir).bank, today)


def loan_amortisation_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full amortisation schedule for each active loan."""
    return repayment.amortisation_schedule(Inputs(spark, data_dir).loans)


def loan_payoff_projection(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DAY
) -> DataFrame:
    """Project the payoff date and remaining interest for each active loan."""
    return repayment.payoff_projection(Inputs(spark, data_dir).loans, today)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts with transactions, by month and overall."""
    return estimates.estimate_active_accounts(
        Inputs(spark, data_dir).raw("transactions")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction amount quantiles by type and currency."""
    return estimates.estimate_amount_quantiles(
        Inputs(spark, data_dir).raw("transactions")
    )


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with at least 1/500 of all transactions."""
    return estimates.find_busiest_accounts(Inputs(spark, data_dir).raw("transactions"))
