"""Batch pagination that computes row numbers once per list and reuses them across requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, sequence, struct

from tallyhouse.functions.basics import coalesce_zero
from tallyhouse.functions.text import join_with_commas
from tallyhouse.operators import running
from tallyhouse.operators.joins import skew_join_condition
from tallyhouse.operators.paging import (
    collect_page_ids,
    latest_first_order,
    get_page_count,
)
from tallyhouse.operators.sieve import Sieve


def paginate_shared_lists(
    queries: DataFrame, entries: DataFrame, shown: Column
) -> DataFrame:
    """Return ``request_id``, ``total``, ``total_pages`` and the page's ``ids`` for each query.

    Args:
        queries: ``request_id``, the ``list`` key, ``row_offset`` and ``page_limit``.
        entries: ``id`` and ``dated`` of each row, repeated for every ``list`` it belongs to.
        shown: predicate for the entries that appear on pages. The rest count only towards totals.
    """
    # Pre-filter without a join, which would shuffle the largest list into a single task.
    # The joins below drop any remaining unrequested lists.
    candidates, _ = Sieve.of(queries, "list").split(entries, "list")
    by_list = running.Sequences.of(candidates, ["list"], latest_first_order("dated"))
    totals = by_list.rows().groupBy(col("list").alias("counted")).count()
    numbered = by_list.where(shown).measure(place=running.count()).rows()

    offset = col("row_offset")
    limit = col("page_limit")
    queries = queries.withColumn("page", struct("list", offset, limit))
    pages = (
        queries.drop("request_id")
        .distinct()
        .withColumn("place", explode(sequence(offset + 1, offset + limit)))
        .join(numbered, ["list", "place"])
        .groupBy(col("page").alias("answered"))
        .agg(collect_page_ids("place").alias("ids"))
    )
    return (
        queries.join(totals, skew_join_condition("list", "counted"), "left")
        .join(pages, skew_join_condition("page", "answered"), "left")
        .select(
            "request_id",
            coalesce_zero("count").alias("total"),
            get_page_count(coalesce_zero("count"), limit).alias("total_pages"),
            join_with_commas(col("ids")).alias("ids"),
        )
    )
