"""Skew-tolerant row numbers, running totals and lag/lead over sequences of any length.

A standard window sorts each key in a single task, which fails when one account has a third of the
rows or when the window covers the whole table. This module range-partitions rows on their full
sort order into evenly sized slices, so a long sequence spans many slices regardless of how its
timestamps are distributed. Each window function is computed within a slice and then merged with a
carry value, derived from one-row summaries of the sequence's other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.sources.scratch import materialize

_SLICE = "_slice"
_POSITION = "_place"

# The lower 33 bits of monotonically_increasing_id() are the zero-based row index in a partition.
_ROWS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be computed per slice.

    Attributes:
        local: computes the value within a slice, given the slice's ordered window.
        summary: the per-slice aggregate that other slices depend on.
        carry: combines the summaries, given the summary column and a window over the key's slices.
        merge: combines a row's local value with its slice's carry, which may be null.
    """

    local: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id() % _ROWS_PER_PARTITION


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def total(value: Column) -> SlicedWindowFunction:
    """Return the running sum of ``value``, including the current row. Nulls count as zero."""
    value = coalesce(value, lit(0))
    return SlicedWindowFunction(
        local=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(_preceding_frame(window)),
        merge=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def count(condition: Column | None = None) -> SlicedWindowFunction:
    """Return the running count through the current row, optionally filtered by ``condition``."""
    return total(lit(1) if condition is None else condition.cast("int"))


def preceding_max(value: Column) -> SlicedWindowFunction:
    """Return the running maximum of ``value``, excluding the current row."""
    return SlicedWindowFunction(
        local=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=F.max(value),
        carry=lambda maxima, window: F.max(maxima).over(_preceding_frame(window)),
        merge=greatest,
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Return the last non-null ``value`` up to and including the current row (forward fill)."""
    return SlicedWindowFunction(
        local=lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=max_by(value, when(value.isNotNull(), col(_POSITION))),
        carry=lambda values, window: last(values, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        merge=coalesce,
    )


def lag(*columns: str) -> SlicedWindowFunction:
    """Return the previous row's columns as a struct, or null for a sequence's first row."""
    row = struct(*columns)
    return SlicedWindowFunction(
        local=F.lag(row).over,
        summary=max_by(row, _POSITION),
        carry=lambda last_rows, window: F.lag(last_rows).over(window),
        merge=coalesce,
    )


def lead(*columns: str) -> SlicedWindowFunction:
    """Return the next row's columns as a struct, or null for a sequence's last row."""
    row = struct(*columns)
    return SlicedWindowFunction(
        local=F.lead(row).over,
        summary=min_by(row, _POSITION),
        carry=lambda first_rows, window: F.lead(first_rows).over(window),
        merge=coalesce,
    )


def _assign_slices(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    sliced_df = sorted_df.withColumns(
        {_SLICE: spark_partition_id(), _POSITION: row_index_in_partition()}
    )
    return materialize(sliced_df, "slices")


@dataclass(frozen=True)
class Sequences:
    """Rows arranged into one ordered sequence per key.

    Example:
        ``Sequences.of(df, ["account_id"], ["time", "id"]).measure(n=count()).rows()``
    """

    _sliced: DataFrame
    _keys: tuple[str, ...]
    _openers: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
    ) -> "Sequences":
        """Eagerly sort ``df``. End ``order`` with a unique column, as ties cannot span slices."""
        sliced_df = _assign_slices(df, [*keys, *order])
        first_keys = sliced_df.where(col(_POSITION) == 0).select(
            struct(*keys).alias("_opener")
        )
        return cls(sliced_df, tuple(keys), first_keys)

    def where(self, condition: Column) -> "Sequences":
        """Filter the rows without re-sorting them."""
        return replace(self, _sliced=self._sliced.where(condition))

    def measure(self, **window_funcs: SlicedWindowFunction) -> "Sequences":
        """Add one column per named window function."""
        local_window = Window.partitionBy(_SLICE, *self._keys).orderBy(_POSITION)
        df = self._sliced.withColumns(
            {name: func.local(local_window) for name, func in window_funcs.items()}
        )
        join_on = [
            col(key).eqNullSafe(col("_piece")[key]) for key in (_SLICE, *self._keys)
        ]
        merged_df = df.join(
            broadcast(self._carries(window_funcs)), join_on, "left"
        ).withColumns(
            {
                name: func.merge(col(name), col("_carry")[name])
                for name, func in window_funcs.items()
            }
        )
        return replace(self, _sliced=merged_df.drop("_piece", "_carry"))

    def kept(self) -> "Sequences":
        """Materialize the current results so that downstream steps do not recompute them."""
        return replace(self, _sliced=materialize(self._sliced, "measured"))

    def rows(self) -> DataFrame:
        """Return the rows with all window columns computed so far."""
        return self._sliced.drop(_SLICE, _POSITION)

    def _carries(self, window_funcs: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Compute carry values for the keys that may span multiple slices.

        Such a key must be the first key of at least one slice, so the result has at most two rows
        per shuffle partition, regardless of data size.
        """
        is_first_key = struct(*self._keys) == col("_opener")
        spanning_df = self._sliced
        if self._keys:
            spanning_df = spanning_df.join(
                broadcast(self._openers), is_first_key, "left_semi"
            )
        summaries = spanning_df.groupBy(_SLICE, *self._keys).agg(
            *(func.summary.alias(name) for name, func in window_funcs.items())
        )
        carry_window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        carry_cols = (
            func.carry(col(name), carry_window).alias(name)
            for name, func in window_funcs.items()
        )
        return summaries.select(
            struct(_SLICE, *self._keys).alias("_piece"),
            struct(*carry_cols).alias("_carry"),
        )


def add_row_numbers(
    df: DataFrame, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Number all rows consecutively from 1, with one shuffle and no single-task window over them.

    Each slice only needs its starting offset, which is one value per shuffle partition.
    """
    sliced_df = _assign_slices(df, order)
    offset = F.sum("count").over(_cumulative_frame(Window.orderBy(_SLICE))) - col(
        "count"
    )
    slice_starts = (
        sliced_df.groupBy(_SLICE).count().select(_SLICE, (offset + 1).alias("_start"))
    )
    return (
        sliced_df.join(broadcast(slice_starts), _SLICE)
        .withColumn(output_col, col("_start") + col(_POSITION))
        .drop(_SLICE, _POSITION, "_start")
    )


def assign_ids(
    df: DataFrame, order: Sequence[str | Column], existing_df: DataFrame
) -> DataFrame:
    """Assign sequential ids after the maximum ``id`` in ``existing_df``, or from 1 if empty."""
    max_id = existing_df.agg(coalesce(F.max("id"), lit(0))).first()[0]
    return add_row_numbers(df, order, "id").withColumn("id", col("id") + max_id)
