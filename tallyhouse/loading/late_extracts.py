"""Merge late-arriving transaction extracts as if they had been part of the full load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from tallyhouse.functions.basics import make_struct
from tallyhouse.loading.cleaning import clean
from tallyhouse.operators.sieve import Sieve
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import ParquetStore, month_partition


def merge_extract(
    store: ParquetStore, raw: DataFrame, keep_null_keys: bool = False
) -> None:
    """Clean ``raw`` transactions and merge them in, keeping the lowest id for each reference.

    New references are appended. Existing data is rewritten only when a lower id replaces a stored
    row; in a month-partitioned store, only the partitions with replaced rows are rewritten. The
    merge is idempotent and safe to rerun after an interruption.
    """
    store.recover()
    cleaned = clean("transactions", raw, keep_null_keys, in_place=True)
    if not store.has("transactions"):
        store.overwrite({"transactions": cleaned})
        return

    null_key_id = when(isnull("reference_id") & lit(keep_null_keys), col("id"))
    join_key = make_struct(reference_id=col("reference_id"), id=null_key_id)
    month = month_partition(col("transaction_date"))
    incoming = cleaned.withColumn("key", join_key)
    stored = store.read("transactions").select(join_key, "id", month)
    # Join only keys and ids here, so that full rows are shuffled just once, on write.
    conflicts = stored.toDF("key", "rival_id", "rival_month").join(
        incoming.select("key", "id"), "key"
    )
    conflicts = materialize(conflicts, "duels")
    replacements = conflicts.where(isnull("rival_id") | (col("id") < col("rival_id")))
    duplicates = conflicts.join(replacements, "key", "left_anti")
    candidates, unmatched = Sieve.of(conflicts, "key").split(incoming, "key")
    to_write = unmatched.unionByName(
        materialize(candidates.join(duplicates, "key", "left_anti"), "winners")
    )
    months = [row[0] for row in replacements.select("rival_month").distinct().collect()]
    replaced_ids = replacements.select(col("rival_id").alias("id"))

    if months and not store.by_month:
        store.amend(replaced_ids, to_write, months)
        return
    if months:
        store.amend(replaced_ids, to_write.where(month.isin(months)), months)
    to_append = to_write.where(~month.isin(months))
    if not to_append.isEmpty():
        store.append("transactions", to_append)
