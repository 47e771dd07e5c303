"""Customer profile pages, built in batch for all customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    format_string,
    octet_length,
    raise_error,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.basics import make_struct
from tallyhouse.functions.text import join_with_commas
from tallyhouse.operators import running
from tallyhouse.operators.dedupe import top_n_per_key
from tallyhouse.operators.joins import filter_by_parent, filter_by_ids
from tallyhouse.operators.paging import latest_first_order, get_page_count
from tallyhouse.portal.details import Ids, with_account

RECENT_COUNT = 50

# Long account lists are sorted in chunks of this size to spread the work across tasks.
ACCOUNTS_PER_STRETCH = 10_000

# A Spark row cannot exceed 2 GiB. The per-account size below excludes string contents.
MAX_DOCUMENT_BYTES = 2_000_000_000
_BYTES_PER_ACCOUNT = 112

_RECENT_FIELDS = [
    "id",
    "account_id",
    "account_number",
    "transaction_type",
    "amount",
    "currency",
    "transaction_date",
    "status",
    "description",
]


def customer_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each customer's accounts with their ``list_position``, most recently opened first."""
    matched_accounts = filter_by_parent(accounts, "customer_id", customers)
    by_customer = running.Sequences.of(
        matched_accounts, ["customer_id"], latest_first_order("opened_date")
    )
    return by_customer.measure(list_position=running.count()).rows()


def recent_transactions(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    count: int = RECENT_COUNT,
) -> DataFrame:
    """Return each customer's latest ``count`` transactions across all their accounts."""
    order = latest_first_order("transaction_date")
    # Take the top N per account first to reduce the join input; it includes each customer's top N.
    candidates = top_n_per_key(transactions, ["account_id"], order, count).drop(
        "list_position"
    )
    latest = top_n_per_key(
        with_account(candidates, accounts), ["customer_id"], order, count
    )
    return filter_by_parent(latest, "customer_id", customers).select(
        "customer_id", "list_position", *_RECENT_FIELDS
    )


def _collect_in_list_order(fields: list[str]) -> Column:
    entries = collect_list(
        make_struct(place=col("list_position"), entry=struct(*fields))
    )
    return sort_array(entries)["entry"]


def _collect_account_lists(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Collect each customer's ``accounts``. Only concatenating sorted chunks runs in one task."""
    string_columns = (name for name, dtype in accounts.dtypes if dtype == "string")
    row_bytes = octet_length(concat_ws("", *string_columns)) + _BYTES_PER_ACCOUNT
    matched_accounts = filter_by_parent(accounts, "customer_id", customers)
    by_customer = running.Sequences.of(
        matched_accounts, ["customer_id"], latest_first_order("opened_date")
    )
    numbered = by_customer.measure(
        list_position=running.count(), bytes=running.total(row_bytes)
    ).rows()
    error_message = format_string(
        "the accounts of customer %d do not fit one document", "customer_id"
    )
    chunk_id = when(
        col("bytes") > MAX_DOCUMENT_BYTES, raise_error(error_message)
    ).otherwise(get_page_count(col("list_position"), ACCOUNTS_PER_STRETCH))
    sorted_chunks = sort_array(collect_list(struct("stretch", "accounts")))["accounts"]
    return (
        numbered.groupBy("customer_id", chunk_id.alias("stretch"))
        .agg(_collect_in_list_order(accounts.columns).alias("accounts"))
        .groupBy("customer_id")
        .agg(flatten(sorted_chunks).alias("accounts"))
    )


def customer_profiles(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, ids: Ids = None
) -> DataFrame:
    """Build one document per customer: ``customer``, ``accounts`` and ``recent_transactions``.

    Arrays are never truncated to fit. If a document would exceed the row size limit, the job fails
    with an error identifying the customer; ``customer_accounts`` has no such limit.

    Args:
        ids: a single customer id or a DataFrame of ids. Defaults to all customers.
    """
    if ids is not None:
        customers = filter_by_ids(customers, ids)
        accounts = filter_by_parent(accounts, "customer_id", customers)
        transactions = filter_by_parent(transactions, "account_id", accounts)
    recent_by_customer = (
        recent_transactions(customers, accounts, transactions)
        .groupBy("customer_id")
        .agg(_collect_in_list_order(_RECENT_FIELDS).alias("recent"))
    )
    return (
        customers.select(col("id").alias("customer_id"), struct("*").alias("customer"))
        .join(recent_by_customer, "customer_id", "left")
        .join(_collect_account_lists(customers, accounts), "customer_id", "left")
        .select(
            "customer",
            coalesce("accounts", array()).alias("accounts"),
            coalesce("recent", array()).alias("recent_transactions"),
        )
    )


def export_profiles(profiles: DataFrame, target: str) -> DataFrame:
    """Write ``customer_profiles`` to a new directory as JSON Lines and read back an index."""
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    profiles.write.options(**json_options).json(target, ignoreNullFields=False)
    index_schema = (
        "customer struct<id: bigint, name: string, email: string, status: string>, "
        "accounts array<struct<id: bigint>>, recent_transactions array<struct<id: bigint>>"
    )
    return profiles.sparkSession.read.json(target, index_schema).select(
        "customer.*",
        size("accounts").alias("account_count"),
        size("recent_transactions").alias("recent_count"),
        join_with_commas(col("accounts.id")).alias("account_ids"),
        join_with_commas(col("recent_transactions.id")).alias("recent_transaction_ids"),
    )
