"""Customer and account summary views. Both aggregate before joining to avoid skew from hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse.functions.basics import coalesce_zero
from tallyhouse.functions.money import money_sum, coalesce_money
from tallyhouse.schema import Bank


def balances_by_customer(accounts: DataFrame) -> DataFrame:
    """Compute ``total_accounts`` and ``total_balance`` (mixed currencies) per ``customer_id``."""
    return accounts.groupBy("customer_id").agg(
        count("*").alias("total_accounts"),
        money_sum(col("balance")).alias("total_balance"),
    )


def customer_summary(
    customers: DataFrame, accounts: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return each customer's account count, loan count and total balance.

    ``total_balance_fanout`` counts each balance once per loan. It reproduces the join fan-out of a
    SQL view that joins both tables before aggregating, for reconciliation with such reports.
    """
    loan_counts = loans.groupBy("customer_id").agg(count("*").alias("total_loans"))
    balance = coalesce_money(col("total_balance"))
    fanout_balance = balance * coalesce("total_loans", lit(1))
    return (
        customers.withColumn("customer_id", col("id"))
        .join(balances_by_customer(accounts), "customer_id", "left")
        .join(loan_counts, "customer_id", "left")
        .select(
            "id",
            "name",
            "email",
            "status",
            coalesce_zero("total_accounts").alias("total_accounts"),
            coalesce_zero("total_loans").alias("total_loans"),
            balance.alias("total_balance"),
            fanout_balance.cast("decimal(35,2)").alias("total_balance_fanout"),
        )
    )


def activity_by_account(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction count, credits, debits and last transaction date by ``account_id``.

    Includes all statuses and sums across currencies without conversion. Transfers are included in
    the count but excluded from both totals.
    """

    def sum_by_type(transaction_type: str) -> Column:
        return money_sum(
            col("amount"), where=col("transaction_type") == transaction_type
        )

    return transactions.groupBy("account_id").agg(
        count("*").alias("transaction_count"),
        sum_by_type("credit").alias("total_credits"),
        sum_by_type("debit").alias("total_debits"),
        F.max("transaction_date").alias("last_transaction_date"),
    )


def accounts_with_activity(
    accounts: DataFrame, activity: DataFrame, how: str
) -> DataFrame:
    """Join accounts to the ``activity_by_account`` output; a left join zero-fills unused ones."""
    return (
        accounts.select(col("id").alias("account_id"), "account_number", "customer_id")
        .join(activity, "account_id", how)
        .fillna({"transaction_count": 0, "total_credits": 0, "total_debits": 0})
    )


def account_transaction_summary(
    accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each account's transaction count, credits, debits and last transaction date."""
    return accounts_with_activity(accounts, activity_by_account(transactions), "left")


def register_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as a session-scoped temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


def register_views(bank: Bank) -> None:
    """Register the four tables and both summaries as temporary views for ``spark.sql``."""
    for table, df in bank.items():
        register_temp_view(table, df)
    register_temp_view(
        "customer_summary", customer_summary(bank.customers, bank.accounts, bank.loans)
    )
    register_temp_view(
        "account_transaction_summary",
        account_transaction_summary(bank.accounts, bank.transactions),
    )
