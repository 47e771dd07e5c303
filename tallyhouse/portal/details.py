"""Detail views that join rows to their parent customers and accounts.

The ``*_detail`` functions take a single id, a DataFrame of ids, or ``None`` for all rows. Orphan
rows are excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from tallyhouse.functions import labels
from tallyhouse.functions.loans import repayment_percentage
from tallyhouse.operators.joins import filter_by_ids, with_children, with_parent
from tallyhouse.operators.reshape import union_with_label

Ids = int | DataFrame | None


def with_customer(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_name`` and ``customer_email`` to accounts or loans."""
    return with_parent(
        df, "customer_id", customers, customer_name="name", customer_email="email"
    )


def with_account(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account's ``account_number`` and ``customer_id`` to each transaction."""
    parent_columns = {name: name for name in ("account_number", "customer_id")}
    return with_parent(transactions, "account_id", accounts, **parent_columns)


def account_detail(
    accounts: DataFrame, customers: DataFrame, ids: Ids = None
) -> DataFrame:
    """Return accounts joined to their owners."""
    return with_customer(filter_by_ids(accounts, ids), customers)


def transaction_detail(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame, ids: Ids = None
) -> DataFrame:
    """Return transactions with their account details and the account owner's name."""
    # Join customers to accounts first, so that the largest table is shuffled only once.
    columns = {
        name: name for name in ("account_number", "customer_id", "customer_name")
    }
    enriched_accounts = with_customer(accounts, customers)
    return with_parent(
        filter_by_ids(transactions, ids), "account_id", enriched_accounts, **columns
    )


def loan_detail(loans: DataFrame, customers: DataFrame, ids: Ids = None) -> DataFrame:
    """Return loans joined to their borrowers, with ``repayment_percentage``."""
    repaid_pct = repayment_percentage(
        col("principal_amount"), col("outstanding_amount")
    )
    return with_customer(filter_by_ids(loans, ids), customers).withColumn(
        "repayment_percentage", repaid_pct
    )


def customer_holdings(
    customers: DataFrame, accounts: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return one row per account or loan, or one null-padded row for a customer with neither.

    Accounts and loans are unioned, because joining both would give a cross product per customer.
    """

    def select_holdings(
        df: DataFrame, type_column: str, amount_column: str
    ) -> DataFrame:
        return df.select(
            "customer_id", "id", type_column, "status", amount_column
        ).toDF("customer_id", "product_id", "product_type", "status", "amount")

    products = {
        "account": select_holdings(accounts, "account_type", "balance"),
        "loan": select_holdings(loans, "loan_type", "outstanding_amount"),
    }
    customer_names = customers.select("id", "name").toDF("customer_id", "customer_name")
    return with_children(
        customer_names, union_with_label(products, "product"), "customer_id"
    )


def account_activity(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return one row per transaction, or one null-padded row for an account with none."""
    return with_children(
        accounts.select(col("id").alias("account_id"), "account_number", "customer_id"),
        transactions.select(
            "account_id",
            col("id").alias("transaction_id"),
            "transaction_type",
            "amount",
            "transaction_date",
        ),
        "account_id",
    )


def report_labels(
    customers: DataFrame, accounts: DataFrame, loans: DataFrame
) -> DataFrame:
    """Build the display labels for every customer's accounts and loans."""
    currency_prefix = concat("currency", lit(" "))
    products = {
        "account": accounts.select(
            "id",
            "customer_id",
            labels.account_type_label(col("account_type")).alias("type_label"),
            labels.amount_label(currency_prefix, col("balance")).alias("amount_label"),
        ),
        "loan": loans.select(
            "id",
            "customer_id",
            labels.capitalise_words(col("loan_type")).alias("type_label"),
            labels.amount_label(lit("$"), col("principal_amount")).alias(
                "amount_label"
            ),
            labels.rate_label(col("interest_rate")).alias("rate_label"),
        ),
    }
    holdings = union_with_label(products, "product")
    joined = with_parent(holdings, "customer_id", customers, kyc="kyc_verified")
    return joined.withColumn("kyc_label", labels.kyc_label(col("kyc"))).select(
        "product",
        "id",
        "customer_id",
        "kyc_label",
        "type_label",
        "amount_label",
        "rate_label",
    )
