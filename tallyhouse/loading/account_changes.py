"""Apply the account change log and diff account snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct, when

from tallyhouse.functions.text import matching_condition_names
from tallyhouse.loading.cleaning import standardise
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.joins import with_parent
from tallyhouse.schema import ACCOUNT_VALUES
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import ParquetStore


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each account's latest change, whose full row image supersedes earlier changes."""
    latest = first_per_key(
        changes, ["account_id"], [desc("changed_at"), desc("change_id")]
    )
    return standardise("accounts", latest).select(
        col("account_id").alias("id"), *ACCOUNT_VALUES, "is_deleted"
    )


def _merge_changes(accounts: DataFrame, latest_changes: DataFrame) -> DataFrame:
    upserts = latest_changes.where(~col("is_deleted")).select(*accounts.columns)
    return accounts.join(latest_changes, "id", "left_anti").unionByName(upserts)


def apply_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change log's inserts, updates and deletes to ``accounts``."""
    return _merge_changes(accounts, _get_latest_changes(changes))


def merge_account_changes(store: ParquetStore, changes: DataFrame) -> DataFrame:
    """Overwrite the stored accounts with the result of ``apply_changes``. This is idempotent.

    Returns:
        The stored accounts with their ``origin``: ``kept``, ``updated`` or ``inserted``.
    """
    store.recover()
    existing = store.read("accounts")
    origin = when(col("stored_id").isNull(), "inserted").otherwise("updated")
    joined = with_parent(
        _get_latest_changes(changes), "id", existing, "left", stored_id="id"
    )
    latest_changes = materialize(joined.withColumn("origin", origin), "account-changes")
    store.overwrite({"accounts": _merge_changes(existing, latest_changes)})
    merged = with_parent(
        store.read("accounts"), "id", latest_changes, "left", origin="origin"
    )
    return merged.fillna({"origin": "kept"})


def snapshot_diff(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the accounts ``added``, ``removed`` or ``changed`` between two full snapshots."""

    def nest_values(accounts: DataFrame, name: str) -> DataFrame:
        return accounts.select("id", struct(*ACCOUNT_VALUES).alias(name))

    before, after = col("before"), col("after")
    change_flags = {
        name: ~before[name].eqNullSafe(after[name]) for name in ACCOUNT_VALUES
    }
    change_type = when(before.isNull(), "added").when(after.isNull(), "removed")
    return (
        nest_values(old_snapshot, "before")
        .join(nest_values(new_snapshot, "after"), "id", "full")
        .where(~before.eqNullSafe(after))
        .select(
            "id",
            change_type.otherwise("changed").alias("difference"),
            when(change_type.isNull(), matching_condition_names(change_flags)).alias(
                "changed_columns"
            ),
            before["balance"].alias("old_balance"),
            after["balance"].alias("new_balance"),
        )
    )
