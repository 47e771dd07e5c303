"""Assign values to bins defined by many cut points, without sorting the input rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    when,
)

from tallyhouse.functions.basics import coalesce_zero, sum_or_zero
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import materialize

_MAX_BROADCAST_ENTRIES = 1_000_000


@dataclass(frozen=True)
class Cuts:
    """Per-key cut points for one column, indexed as one sorted array per value bucket."""

    _buckets: DataFrame
    _key: str
    _value: str
    _bucket: Column
    _fullest: int

    @classmethod
    def of(
        cls, cuts_df: DataFrame, df: DataFrame, key: str, value: str, bucket: Column
    ) -> "Cuts":
        """Eagerly index ``cuts_df`` for binning either ``df`` or the cut points themselves.

        Args:
            bucket: a coarse, non-null, monotonically non-decreasing function of ``value``.
        """
        bucket = bucket.alias("_bucket")
        distinct_cuts = cuts_df.select(key, value, bucket).dropna().distinct()
        preceding = (
            Window.partitionBy(key)
            .orderBy("_bucket")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        buckets = (
            union_all([distinct_cuts, df.groupBy(key, bucket).count()])
            .groupBy(key, "_bucket")
            .agg(
                sort_array(collect_list(value)).alias("_cuts"),
                sum_or_zero("count").alias("bucket_rows"),
            )
            .withColumn(
                "_before", coalesce_zero(F.sum(F.size("_cuts")).over(preceding))
            )
        )
        buckets = materialize(buckets, "cuts")
        size = F.size("_cuts")
        max_size, entries = buckets.agg(
            coalesce_zero(F.max(size)), sum_or_zero(size + 1)
        ).first()
        if entries <= _MAX_BROADCAST_ENTRIES:
            buckets = broadcast(buckets)
        return cls(buckets, key, value, bucket, max_size)

    def place(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` (the number of cut points <= the row's value) and ``bucket_rows``."""
        df = df.withColumns({"_bucket": self._bucket, output_col: lit(0)})
        df = df.join(self._buckets, [self._key, "_bucket"])
        # Binary search, unrolled into one projection per step.
        for power in reversed(range(self._fullest.bit_length())):
            probe = col(output_col) + 2**power
            advance = get("_cuts", probe - 1) <= col(self._value)
            df = df.withColumn(
                output_col, when(advance, probe).otherwise(col(output_col))
            )
        binned_df = df.withColumn(output_col, col("_before") + col(output_col))
        return binned_df.drop("_bucket", "_cuts", "_before")
