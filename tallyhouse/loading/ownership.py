"""Find, erase or sample customers together with all their dependent rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.draws import RandomGenerator
from tallyhouse.operators.joins import filter_by_parent, with_parent
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.schema import FOREIGN_KEYS, TABLES, Bank, ForeignKey
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import ParquetStore, Store


def find_customer_rows(bank: Bank, customers: DataFrame) -> DataFrame:
    """Return ``table_name``, ``id`` and ``customer_id`` for the customers and dependent rows."""
    accounts = filter_by_parent(bank.accounts, "customer_id", customers)
    rows_by_table = {
        "customers": customers.withColumn("customer_id", col("id")),
        "accounts": accounts,
        "transactions": with_parent(
            bank.transactions, "account_id", accounts, customer_id="customer_id"
        ),
        "loans": filter_by_parent(bank.loans, "customer_id", customers),
    }
    return union_with_label(
        {
            table: rows.select("id", "customer_id")
            for table, rows in rows_by_table.items()
        }
    )


def erase_customers(bank: Bank, requests: DataFrame, store: ParquetStore) -> DataFrame:
    """Store ``bank`` without the requested customers, their accounts, loans and transactions.

    ``bank`` may be read from ``store`` itself; the four tables are replaced together. A request
    for an unknown ``customer_id`` erases nothing, not even orphan rows that reference it.

    Returns:
        The erased rows, in the format of ``find_customer_rows``.
    """
    requested_ids = requests.select(col("customer_id").alias("id")).distinct()
    ids_to_erase = materialize(
        filter_by_parent(bank.customers.select("id"), "id", requested_ids), "leaving"
    )
    erased = materialize(find_customer_rows(bank, ids_to_erase), "erased")

    def get_remaining_rows(table: str) -> DataFrame:
        # Delete child rows by foreign key, since there are far fewer erased parents than children.
        column, parent = FOREIGN_KEYS.get(table, ForeignKey("id", table))
        erased_parents = erased.where(col("table_name") == parent)
        return with_parent(bank[table], column, erased_parents, "left_anti")

    store.overwrite({table: get_remaining_rows(table) for table in TABLES})
    return erased


def sample_bank(
    bank: Bank, store: Store, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Store a random sample of customers and dependent rows, preserving referential integrity.

    Sampling is deterministic: it depends only on the seed and the customer id.

    Returns:
        The sampled rows, in the format of ``find_customer_rows``.
    """
    is_sampled = RandomGenerator(seed, "customers").fraction("sample") < fraction
    store.overwrite({"customers": bank.customers.where(is_sampled)})
    for table, (column, parent) in FOREIGN_KEYS.items():
        store.overwrite(
            {table: filter_by_parent(bank[table], column, store.read(parent))}
        )
    sample = Bank.of(store.read)
    return find_customer_rows(sample, sample.customers)
