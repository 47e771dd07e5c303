"""Reports on customer turnover and idle accounts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, lit

from tallyhouse.functions.money import money_sum
from tallyhouse.functions.times import month_start
from tallyhouse.operators.dedupe import top_n_per_key
from tallyhouse.operators.filters import filter_days, filter_equals
from tallyhouse.operators.joins import with_parent
from tallyhouse.reports.ledger import filter_settled


def turnover_by_customer(
    accounts: DataFrame, transactions: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate ``turnover`` and ``transaction_count`` by ``customer_id`` and ``group_cols``.

    Transactions are pre-aggregated by account to avoid skew in the join to accounts.
    """
    account_totals = transactions.groupBy("account_id", *group_cols).agg(
        F.sum("amount").alias("amount"), count("*").alias("count")
    )
    return (
        with_parent(account_totals, "account_id", accounts, customer_id="customer_id")
        .groupBy("customer_id", *group_cols)
        .agg(
            money_sum(col("amount")).alias("turnover"),
            F.sum("count").alias("transaction_count"),
        )
    )


def top_customers_by_month(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` customers by completed turnover for each month and currency."""
    group_cols = ["month_start", "currency"]
    settled = filter_settled(transactions).withColumn(
        "month_start", month_start(col("transaction_date"))
    )
    turnover = turnover_by_customer(accounts, settled, *group_cols)
    enriched = with_parent(turnover, "customer_id", customers, customer_name="name")
    return top_n_per_key(
        enriched, group_cols, [desc("turnover"), "customer_id"], top_n
    ).select(
        *group_cols,
        "list_position",
        "customer_id",
        "customer_name",
        "turnover",
        "transaction_count"
    )


def find_idle_accounts(
    accounts: DataFrame,
    transactions: DataFrame,
    as_of_date: date,
    max_idle_days: int = 90,
) -> DataFrame:
    """Find active accounts that were never used or have been idle for over ``max_idle_days``.

    Transactions dated after ``as_of_date`` are ignored.
    """
    last_activity = (
        filter_days(transactions, "transaction_date", None, as_of_date)
        .groupBy(col("account_id").alias("id"))
        .agg(F.max("transaction_date").alias("last_transaction_date"))
    )
    idle_days = datediff(lit(as_of_date), col("last_transaction_date").cast("date"))
    return (
        filter_equals(accounts, status="active")
        .select("id", "customer_id", "account_number", "balance")
        .join(last_activity, "id", "left")
        .withColumn("idle_days", idle_days)
        .where(col("idle_days").isNull() | (col("idle_days") > max_idle_days))
    )
