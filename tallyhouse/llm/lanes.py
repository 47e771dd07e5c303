"""Cumulative sums in random order, for keys that may be arbitrarily skewed.

Each row has a uniform random ``draw`` that orders it within its key. Equal-width ranges of the draw
split every key into evenly sized buckets (lanes) without sampling. Lane totals give each lane's
starting offset, so each window partition is a single lane, and the result does not depend on the
number of lanes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tallyhouse.functions.basics import make_struct
from tallyhouse.sources.scratch import materialize


def _exclusive_prefix_sum(
    weight: Column, partition_by: str, *order_by: Column | str
) -> Column:
    window = (
        Window.partitionBy(partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - weight


def assign_lanes(df: DataFrame, key: str, num_lanes: int) -> DataFrame:
    """Add ``lane``, a struct of the row's nullable ``key`` and its bucket ``number``."""
    return df.withColumn(
        "lane", make_struct(key=col(key), number=floor(col("draw") * num_lanes))
    )


def compute_lane_totals(df: DataFrame, weight: Column) -> DataFrame:
    """Return each ``lane`` with its ``lane_total`` and ``lane_start``, its offset in the key."""
    totals = df.groupBy("lane").agg(F.sum(weight).alias("lane_total"))
    lane_start = _exclusive_prefix_sum(col("lane_total"), "lane.key", "lane.number")
    return materialize(totals.withColumn("lane_start", lane_start), "lanes")


def with_offsets(
    df: DataFrame, totals: DataFrame, weight: Column, *tiebreakers: Column
) -> DataFrame:
    """Add ``offset``, the total weight of the key's preceding rows.

    Rows are ordered by ``draw`` and then by ``tiebreakers``.
    """
    offset = col("lane_start") + _exclusive_prefix_sum(
        weight, "lane", "draw", *tiebreakers
    )
    return df.join(totals.drop("lane_total"), "lane").withColumn("offset", offset)
