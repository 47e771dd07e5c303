"""Connected components using alternating large-star and small-star contractions.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
takes O(log^2 n) iterations regardless of graph diameter and never exceeds the initial edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallyhouse.operators.joins import skew_join_condition
from tallyhouse.sources.scratch import materialize


def _with_lowest_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest``: the minimum of each edge's ``endpoint`` node and that node's neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    joined = edges.join(min_neighbours, skew_join_condition(endpoint, "node"), "left")
    return joined.select("high", "low", coalesce("lowest", endpoint).alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest node in its neighbourhood."""
    return _with_lowest_neighbour(edges, "low").select(
        "high", col("lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest among them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        _with_lowest_neighbour(edges, "high")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("leaf"), count("*").alias("n")
    )
    return degrees.where((col("leaf") == 1) & (col("n") > 1)).isEmpty()


def connected_components(edge_list: DataFrame, src: str, dst: str) -> DataFrame:
    """Label nodes with the lowest node id in their connected component.

    Returns ``id`` and ``component`` for every node except the lowest in each component.
    """
    ordered = edge_list.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = materialize(ordered.where(col("high") != col("low")).distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.select(col("high").alias("id"), col("low").alias("component"))
