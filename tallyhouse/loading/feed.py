"""Incrementally load the transaction feed into the transactions table.

The feed contains new postings, outcomes of pending ones and corrections, keyed by
``reference_id``. Every job here is idempotent and safe to rerun after an interruption.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, lit, struct, when

from tallyhouse.functions.basics import make_struct, sum_or_zero
from tallyhouse.functions.money import money_sum
from tallyhouse.loading.cleaning import get_load_candidates
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.reshape import union_all
from tallyhouse.operators.running import assign_ids
from tallyhouse.operators.sieve import Sieve
from tallyhouse.schema import ARRIVAL_ORDER, TRANSACTION_VALUES
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import (
    MONTH_PARTITION_COLUMN,
    ParquetStore,
    month_partition,
)


def get_valid_messages(feed: DataFrame) -> DataFrame:
    """Return the cleaned messages that have a positive amount and a non-empty reference."""
    return get_load_candidates("transactions", feed).where(col("reference_id") != "")


def last_per_reference(messages: DataFrame) -> DataFrame:
    """Return the latest message for each reference, by arrival order."""
    return first_per_key(
        messages, ["reference_id"], [desc(name) for name in ARRIVAL_ORDER]
    )


def _find_stored_matches(stored: DataFrame, messages: DataFrame) -> DataFrame:
    candidates, _ = Sieve.of(messages, "reference_id").split(stored, "reference_id")
    return candidates.join(messages.select("reference_id"), "reference_id", "left_semi")


def append_transactions(store: ParquetStore, feed: DataFrame) -> DataFrame:
    """Append the first posting of each new reference, with sequential ids in arrival order.

    Returns:
        The appended rows, each with its source ``message_id``.
    """
    store.recover()
    stored = store.read("transactions")
    # Materialize so that the deduplication sort does not run in the same task as the join sorts.
    earliest = materialize(
        first_per_key(get_valid_messages(feed), ["reference_id"], ARRIVAL_ORDER),
        "postings",
    )
    new_rows = earliest.join(
        _find_stored_matches(stored, earliest), "reference_id", "left_anti"
    )
    appended = assign_ids(new_rows, ARRIVAL_ORDER, stored)
    store.append("transactions", appended)
    return appended.select("id", "message_id", *TRANSACTION_VALUES, "reference_id")


def _plan_upsert(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Materialize each reference's latest message and its ``outcome`` before the table changes."""
    latest = last_per_reference(get_valid_messages(feed))
    values = struct(*TRANSACTION_VALUES)
    existing = _find_stored_matches(stored, latest).select(
        "reference_id", col("id").alias("stored_id"), values.alias("before")
    )
    outcome = (
        when(col("stored_id").isNull(), "inserted")
        .when(values == col("before"), "unchanged")
        .otherwise("updated")
    )
    plan = latest.join(existing, "reference_id", "left").withColumns(
        {"outcome": outcome, "stored_date": col("before.transaction_date")}
    )
    return materialize(plan.drop("before"), "upsert")


def _changed_months(plan: DataFrame) -> DataFrame:
    """Return the month partitions with an inserted row or either version of an updated row."""
    outcome = col("outcome")
    months = array(
        when(outcome != "unchanged", month_partition(col("transaction_date"))),
        when(outcome == "updated", month_partition(col("stored_date"))),
    )
    return (
        plan.select(explode(months).alias(MONTH_PARTITION_COLUMN)).dropna().distinct()
    )


def _upsert(store: ParquetStore, feed: DataFrame) -> DataFrame:
    store.recover()
    stored = store.read("transactions")
    plan = _plan_upsert(stored, feed)
    months = [row[MONTH_PARTITION_COLUMN] for row in _changed_months(plan).collect()]
    if not months:
        return plan

    updated = plan.where(col("outcome") == "updated").withColumn("id", col("stored_id"))
    inserted = assign_ids(
        plan.where(col("outcome") == "inserted"), ARRIVAL_ORDER, stored
    )
    store.amend(updated, union_all([updated, inserted]), months)
    return plan


def upsert_transactions(store: ParquetStore, feed: DataFrame) -> DataFrame:
    """Upsert the latest posting of each reference into the transactions table.

    An existing reference keeps its id and takes all the message's values; a new one gets the next
    sequential id. If the store is partitioned by month, only changed partitions are rewritten.

    Returns:
        The latest message per reference, marked ``inserted``, ``updated`` or ``unchanged``.
    """
    return _upsert(store, feed).select(
        "reference_id", "message_id", "outcome", "stored_id", *TRANSACTION_VALUES
    )


def _month_totals(store: ParquetStore, alias: str) -> DataFrame:
    month = month_partition(col("transaction_date")).alias(MONTH_PARTITION_COLUMN)
    totals = make_struct(rows=count("*"), amount=F.sum("amount"))
    return store.read("transactions").groupBy(month).agg(totals.alias(alias))


def reload_changed_months(store: ParquetStore, feed: DataFrame) -> DataFrame:
    """Upsert the feed into a month-partitioned store and return a summary of every partition."""
    store.recover()
    if not store.by_month:
        raise ValueError("the store does not keep its transactions by month")
    before = materialize(_month_totals(store, "before"), "months")
    rewritten = _changed_months(_upsert(store, feed)).withColumn("changed", lit(True))
    return (
        union_all([before, _month_totals(store, "after"), rewritten])
        .groupBy(MONTH_PARTITION_COLUMN)
        .agg(
            sum_or_zero("before.rows").alias("rows_before"),
            sum_or_zero("after.rows").alias("rows_after"),
            money_sum(col("after.amount")).alias("amount_after"),
            (count("changed") > 0).alias("rewritten"),
        )
    )
