"""Query plans for the portal's detail pages, list endpoints, dashboard and request log.

Filters and pagination are optional keyword arguments. By default, a list returns its first page.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions import loans, money
from tallyhouse.loading import ownership
from tallyhouse.operators import filters, paging
from tallyhouse.plans.inputs import (
    EXTRACT_DAY,
    Inputs,
    resolve_output_folder,
    create_output_store,
)
from tallyhouse.portal import (
    account_pages,
    customer_pages,
    dashboard,
    details,
    holding_pages,
    lists,
    profiles,
    requests,
    stored,
)
from tallyhouse.portal.lists import PageParameter


def list_customers(spark: SparkSession, data_dir: str, **view: object) -> DataFrame:
    """Return a page of customers filtered by status and search term, with totals."""
    return lists.list_customers(
        Inputs(spark, data_dir).customers, **view
    ).rows_with_totals()


def list_accounts(spark: SparkSession, data_dir: str, **view: object) -> DataFrame:
    """Return a page of accounts filtered by status and type, with owners and totals."""
    inputs = Inputs(spark, data_dir)
    return lists.list_accounts(
        inputs.accounts, inputs.customers, **view
    ).rows_with_totals()


def list_transactions(
    spark: SparkSession,
    data_dir: str,
    page: PageParameter = None,
    limit: PageParameter = None,
    **view: object,
) -> DataFrame:
    """Return a page of transactions filtered by type, status, date and amount, with totals."""
    inputs = Inputs(spark, data_dir)
    matches = inputs.transactions_where(lists.filter_transactions, **view)
    result_page = lists.list_transactions(
        matches, inputs.accounts, page=page, limit=limit
    )
    return result_page.rows_with_totals()


def list_loans(spark: SparkSession, data_dir: str, **view: object) -> DataFrame:
    """Return a page of loans filtered by status and type, with borrowers and totals."""
    inputs = Inputs(spark, data_dir)
    return lists.list_loans(inputs.loans, inputs.customers, **view).rows_with_totals()


def filter_equals(spark: SparkSession, data_dir: str, **wanted: object) -> DataFrame:
    """Return all transactions that match the given column values."""
    return Inputs(spark, data_dir).transactions_where(filters.filter_equals, **wanted)


def search_text(
    spark: SparkSession, data_dir: str, term: str | None = None
) -> DataFrame:
    """Return all customers whose name or email contains the search term."""
    return filters.search_text(Inputs(spark, data_dir).customers, term, "name", "email")


def filter_time_range(
    spark: SparkSession,
    data_dir: str,
    from_date: filters.TimeBound = None,
    to_date: filters.TimeBound = None,
) -> DataFrame:
    """Return all transactions within a time range."""
    inputs = Inputs(spark, data_dir)
    return inputs.transactions_where(
        filters.filter_time_range, "transaction_date", from_date, to_date
    )


def filter_amount_range(
    spark: SparkSession,
    data_dir: str,
    min_amount: filters.AmountBound = None,
    max_amount: filters.AmountBound = None,
) -> DataFrame:
    """Return all transactions within an amount range."""
    inputs = Inputs(spark, data_dir)
    return inputs.transactions_where(
        filters.filter_amount_range, "amount", min_amount, max_amount
    )


def filter_on_day(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DAY
) -> DataFrame:
    """Return the transactions dated ``today``."""
    inputs = Inputs(spark, data_dir)
    return inputs.transactions_where(filters.filter_on_day, "transaction_date", today)


def filter_trailing_days(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DAY
) -> DataFrame:
    """Return the transactions in the dashboard chart's trailing 30-day window."""
    inputs = Inputs(spark, data_dir)
    return inputs.transactions_where(
        filters.filter_trailing_days, "transaction_date", today
    )


def paginate(
    spark: SparkSession,
    data_dir: str,
    page: PageParameter = None,
    limit: PageParameter = None,
) -> DataFrame:
    """Return a page of all transactions, latest first. Supports deep pagination."""
    transactions = Inputs(spark, data_dir).transactions
    order = paging.latest_first_order("transaction_date")
    return paging.paginate(transactions, order, paging.Paging.parse(page, limit))


def page_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and pages of the four lists for each combination of status and type."""
    return lists.filter_choice_totals(Inputs(spark, data_dir).bank)


def export_transaction_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the full transaction list in pages of 100 and return the page index."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, target)
    transactions = inputs.cleaned("transactions", in_place=True)
    return lists.export_transaction_pages(
        transactions, inputs.accounts, f"{folder}/pages"
    )


def account_detail(
    spark: SparkSession, data_dir: str, ids: details.Ids = None
) -> DataFrame:
    """Return accounts with their owners' names and emails."""
    inputs = Inputs(spark, data_dir)
    return details.account_detail(inputs.accounts, inputs.customers, ids)


def transaction_detail(
    spark: SparkSession, data_dir: str, ids: details.Ids = None
) -> DataFrame:
    """Return transactions with their account numbers and customers."""
    inputs = Inputs(spark, data_dir)
    return details.transaction_detail(
        inputs.transactions, inputs.accounts, inputs.customers, ids
    )


def loan_detail(
    spark: SparkSession, data_dir: str, ids: details.Ids = None
) -> DataFrame:
    """Return loans with their borrowers and repayment percentages."""
    inputs = Inputs(spark, data_dir)
    return details.loan_detail(inputs.loans, inputs.customers, ids)


def transactions_with_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with their account numbers, even if the account has no owner."""
    inputs = Inputs(spark, data_dir)
    return details.with_account(inputs.transactions, inputs.accounts)


def customer_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's accounts and loans, including customers with neither."""
    inputs = Inputs(spark, data_dir)
    return details.customer_holdings(inputs.customers, inputs.accounts, inputs.loans)


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's transactions, including accounts with none."""
    inputs = Inputs(spark, data_dir)
    return details.account_activity(inputs.accounts, inputs.transactions)


def repayment_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's repayment percentage, even if the loan has no borrower."""
    amounts = col("principal_amount"), col("outstanding_amount")
    repaid_pct = loans.repayment_percentage(*amounts).alias("repayment_percentage")
    return Inputs(spark, data_dir).loans.select("id", *amounts, repaid_pct)


def signed_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's signed amount as displayed in the portal."""
    input_cols = col("transaction_type"), col("amount")
    signed_col = money.signed_amount(*input_cols).alias("signed_amount")
    return Inputs(spark, data_dir).transactions.select("id", *input_cols, signed_col)


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display labels for all accounts and loans."""
    inputs = Inputs(spark, data_dir)
    return details.report_labels(inputs.customers, inputs.accounts, inputs.loans)


def customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's accounts by opening date, latest first."""
    inputs = Inputs(spark, data_dir)
    return profiles.customer_accounts(inputs.customers, inputs.accounts)


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest transactions for each customer."""
    inputs = Inputs(spark, data_dir)
    return profiles.recent_transactions(
        inputs.customers, inputs.accounts, inputs.transactions
    )


def customer_profile(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each customer's profile as a JSON document and return the document index."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, target)
    transactions = inputs.cleaned("transactions", in_place=True)
    documents = profiles.customer_profiles(
        inputs.customers, inputs.accounts, transactions
    )
    return profiles.export_profiles(documents, f"{folder}/profiles")


def dashboard_summary(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DAY
) -> DataFrame:
    """Return the dashboard's four summary counts."""
    return dashboard.get_summary_counts(Inputs(spark, data_dir).bank, today)


def transactions_by_day(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DAY
) -> DataFrame:
    """Return the dashboard's daily transaction counts for the last 30 days."""
    return dashboard.transactions_by_day(Inputs(spark, data_dir).transactions, today)


def loan_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's loan counts and shares by status."""
    return dashboard.loan_status_distribution(Inputs(spark, data_dir).loans)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pagination parameters or validation error for each logged list request."""
    return requests.validate_requests(Inputs(spark, data_dir).landed("portal_requests"))


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each logged lookup of a customer, account, transaction or loan."""
    inputs = Inputs(spark, data_dir)
    return requests.lookup_by_id(inputs.landed("portal_requests"), inputs.bank)


def customer_search_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers that match each logged search."""
    inputs = Inputs(spark, data_dir)
    return requests.customer_search_totals(
        inputs.landed("portal_requests"), inputs.customers
    )


def answer_account_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each logged request for a page of one account's transactions."""
    inputs = Inputs(spark, data_dir)
    log_df = inputs.landed("portal_requests")
    return account_pages.answer_account_requests(
        log_df, inputs.accounts, inputs.transactions
    )


def answer_holding_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each logged request for a page of accounts or loans."""
    inputs = Inputs(spark, data_dir)
    log_df = inputs.landed("portal_requests")
    return holding_pages.answer_holding_requests(
        log_df, inputs.customers, inputs.accounts, inputs.loans
    )


def answer_bank_wide_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each logged transaction search that has no account filter."""
    inputs = Inputs(spark, data_dir)
    log_df = inputs.landed("portal_requests")
    transactions = inputs.cleaned("transactions", in_place=True)
    return account_pages.answer_bank_wide_requests(
        log_df, inputs.accounts, transactions
    )


def answer_customer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each logged request for a page of customers."""
    inputs = Inputs(spark, data_dir)
    return customer_pages.answer_customer_requests(
        inputs.landed("portal_requests"), inputs.customers
    )


def query_stored_bank(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    today: date = EXTRACT_DAY,
) -> DataFrame:
    """Store the tables after customer erasure, then run the portal endpoints on that store only."""
    inputs = Inputs(spark, data_dir)
    store = create_output_store(spark, target, by_month=True)
    ownership.erase_customers(inputs.bank, inputs.landed("customer_deletions"), store)
    return stored.exercise_endpoints(
        stored.Portal(store, today),
        list_customers={"status": "blocked"},
        list_transactions={"from_date": "2026-03-15", "to_date": "2026-04-15"},
    )
