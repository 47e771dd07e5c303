"""Deduplication and top-N-per-key operators that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, row_number, when

from tallyhouse.functions.basics import any_of
from tallyhouse.operators.joins import skew_join_condition
from tallyhouse.operators.sieve import Sieve
from tallyhouse.sources.scratch import materialize

Keys = Sequence[str | Column]


def top_n_per_key(
    rows: DataFrame, keys: Keys, order: Keys, n: int, rank_col: str = "list_position"
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Filtering directly on the row number lets Spark limit each key to ``n`` rows per task before
    the shuffle, so a hot key is never shuffled in full. This optimisation applies up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``; for larger ``n``, see ``operators.running``.
    """
    ranked_df = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(col(rank_col) <= n)


def first_per_key(rows: DataFrame, keys: Keys, order: Keys) -> DataFrame:
    """Return the first row per key, with all its columns. Null keys are grouped together."""
    return top_n_per_key(rows, keys, order, 1, "_position").drop("_position")


def dedupe_by_key(
    rows: DataFrame, *keys: str, keep_null_keys: bool = False
) -> DataFrame:
    """Deduplicate on the key columns, keeping the row with the lowest ``id``.

    Nulls compare as equal. With ``keep_null_keys``, rows with a null in their key are duplicates
    only if they also share an ``id``. If no keys are given, entire rows are compared.
    """
    if not keys:
        return rows.distinct()
    null_key_id = when(any_of(isnull(key) for key in keys), col("id"))
    return first_per_key(rows, [*keys, null_key_id] if keep_null_keys else keys, ["id"])


def dedupe_in_place(
    rows: DataFrame, key: str, keep_null_keys: bool = False
) -> DataFrame:
    """Deduplicate like ``dedupe_by_key``, but shuffle only the candidate duplicates.

    Duplicate keys are resolved eagerly. ``rows`` is scanned several times and must not change.
    """
    candidates_df, unique_df = Sieve.of_repeats(rows, key).split(rows, key)
    deduped_df = dedupe_by_key(candidates_df, key, keep_null_keys=keep_null_keys)
    return unique_df.unionByName(materialize(deduped_df, "contested"))


def dedupe_selection(subset_df: DataFrame, key: str, among: DataFrame) -> DataFrame:
    """Return the rows of ``subset_df`` that ``dedupe_by_key(among, key)`` would keep.

    ``subset_df`` must be a subset of ``among``. Outside it, only key and id are read and shuffled.
    """
    duplicate_keys = (
        among.groupBy(col(key).alias("_key"))
        .agg(F.min("id").alias("_lowest"), F.max("id").alias("_highest"))
        .where(col("_lowest") < col("_highest"))
    )
    is_duplicate = col(key).eqNullSafe(col("_key")) & (col("id") > col("_lowest"))
    return dedupe_by_key(subset_df, key).join(duplicate_keys, is_duplicate, "left_anti")


def distinct_rows(rows: DataFrame, sift_by: str | None = None) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in ``copies``.

    Args:
        sift_by: a mostly unique column to pre-filter on. Its duplicate values are found eagerly,
            and only candidate duplicates are shuffled and compared. ``rows`` is then scanned
            several times and must not change.
    """
    if sift_by is None:
        return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
    candidates_df, unique_df = Sieve.of_repeats(rows, sift_by).split(rows, sift_by)
    return unique_df.select("*", lit(1).cast("long").alias("copies")).union(
        distinct_rows(candidates_df)
    )


def find_duplicate_candidates(rows: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate key, plus a few false positives, without shuffling rows.

    Duplicate keys are found eagerly. ``rows`` is scanned again and must not change.
    """
    candidates_df, _ = Sieve.of_repeats(rows, key).split(rows, key)
    return candidates_df


def with_repeats(
    rows: DataFrame, key: str, how: str = "inner", weight: Column | int = 1
) -> DataFrame:
    """Add ``occurrences`` and ``kept_id`` (the lowest id) to rows with a duplicate key.

    Other rows are dropped, or kept with nulls when ``how="left"``. Null keys are grouped together.
    This aggregates and joins back, because a window would sort a hot key in a single task.

    Args:
        weight: the number of occurrences each row represents.
    """
    duplicate_keys = (
        rows.groupBy(col(key).alias("_key"))
        .agg(F.sum(lit(weight)).alias("occurrences"), F.min("id").alias("kept_id"))
        .where(col("occurrences") > 1)
    )
    return rows.join(duplicate_keys, skew_join_condition(key, "_key"), how).drop("_key")


def find_dropped_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Return ``id``, ``key_value`` and ``kept_id`` for each id that ``dedupe_by_key`` drops.

    Duplicate keys are found eagerly, and only candidate duplicates are shuffled.
    """
    candidates_df = find_duplicate_candidates(rows.select("id", key), key)
    return (
        with_repeats(materialize(candidates_df.distinct(), "contested"), key)
        .where(col("id") != col("kept_id"))
        .select("id", col(key).alias("key_value"), "kept_id")
    )
