"""Pagination of sorted results."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc_nulls_first,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.basics import integer_divide
from tallyhouse.operators.running import add_row_numbers, row_index_in_partition
from tallyhouse.session import get_shuffle_partitions

DEFAULT_LIMIT = 25
MAX_LIMIT = 100

# Pagination parameters are parsed leniently: only the leading integer is used.
LEADING_INTEGER = r"^ *([+-]?[0-9]{1,9})"

# Maximum rows per task for a top-k query. Deeper pages fall back to global row numbering.
MAX_TOP_K = 5_000


def latest_first_order(column: str) -> list[Column]:
    """Return the standard sort order for lists: latest first, nulls first, ties broken by id."""
    return [desc_nulls_first(column), asc("id")]


def get_page_count(total: Column, limit: int | Column = DEFAULT_LIMIT) -> Column:
    """Return the page count for ``total`` rows, which is also the page number of row ``total``."""
    return integer_divide(total + limit - 1, limit)


def collect_page_ids(
    place: str, offset: str = "row_offset", limit: str = "page_limit"
) -> Column:
    """Aggregate, in order, the ids of rows whose position ``place`` is on the group's page."""
    on_page = col(place).between(col(offset) + 1, col(offset) + col(limit))
    return sort_array(collect_list(when(on_page, struct(place, "id"))))["id"]


def _parse_integer(value: int | str | None) -> int:
    if isinstance(value, int):
        return value
    match = re.match(LEADING_INTEGER, value or "")
    return int(match[1]) if match else 0


@dataclass(frozen=True)
class Paging:
    """A validated page number and page size."""

    page: int = 1
    limit: int = DEFAULT_LIMIT

    def __post_init__(self) -> None:
        if self.page < 1:
            raise ValueError(
                f"pages are numbered from 1, so there is no page {self.page}"
            )
        if not 1 <= self.limit <= MAX_LIMIT:
            raise ValueError(f"a page holds 1 to {MAX_LIMIT} rows, not {self.limit}")

    @classmethod
    def parse(cls, page: int | str | None, limit: int | str | None) -> "Paging":
        """Parse raw parameters, using the defaults for missing, zero or non-numeric values."""
        return cls(_parse_integer(page) or 1, _parse_integer(limit) or DEFAULT_LIMIT)

    @property
    def offset(self) -> int:
        return (self.page - 1) * self.limit


def _contenders(rows: DataFrame, order: Sequence[Column], count: int) -> DataFrame:
    """Take the top ``count`` rows per partition and repartition them into far fewer partitions.

    A top-k over the result merges in two levels, so no single task receives rows from all the
    others, and upstream work keeps its full parallelism.
    """
    top_k_df = rows.sortWithinPartitions(*order).where(row_index_in_partition() < count)
    return top_k_df.repartition(math.isqrt(get_shuffle_partitions(rows.sparkSession)))


def paginate(rows: DataFrame, order: Sequence[Column], paging: Paging) -> DataFrame:
    """Return one sorted page of ``rows``, with the global row number in ``list_position``."""
    end = paging.offset + paging.limit
    if end > MAX_TOP_K:
        numbered_df = add_row_numbers(rows, order, "list_position")
        on_page = col("list_position").between(paging.offset + 1, end)
        return numbered_df.where(on_page).orderBy("list_position")
    page = (
        _contenders(rows, order, end)
        .orderBy(*order)
        .offset(paging.offset)
        .limit(paging.limit)
    )
    # The unpartitioned window is safe because it only covers one page.
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return page.withColumn("list_position", row_number + paging.offset)


def page_totals(rows: DataFrame, paging: Paging) -> DataFrame:
    """Return one row of pagination metadata: ``total``, ``page``, ``limit`` and ``total_pages``."""
    return rows.agg(
        F.count("*").alias("total"),
        lit(paging.page).alias("page"),
        lit(paging.limit).alias("limit"),
        get_page_count(F.count("*"), paging.limit).alias("total_pages"),
    )
