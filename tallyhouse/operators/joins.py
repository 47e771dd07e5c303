"""Foreign key joins.

Every table grows with the bank, so these joins use no broadcast hints: Spark broadcasts a side
only if it is small enough. Otherwise the child table is always on the left, where adaptive query
execution (AQE) can split the skewed partition caused by a parent with many children.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tallyhouse.operators.sieve import Sieve


def skew_join_condition(left_key: str, right_key: str) -> Column:
    """Build a null-safe condition for joining rows to an aggregate on its grouping key.

    AQE only splits a skewed partition when both sides come directly from a shuffle. With plain
    equality the aggregate would keep its partitioning, leaving the hot key in a single task.
    Null-safe equality produces different join keys, which forces a shuffle on both sides.
    """
    return col(left_key).eqNullSafe(col(right_key))


def sharing_key(df: DataFrame, key: str, other_df: DataFrame) -> DataFrame:
    """Return rows whose ``key`` also occurs in ``other_df``. Tolerates skew on either side."""
    keys = other_df.select(col(key).alias("_shared")).distinct()
    return df.join(keys, skew_join_condition(key, "_shared"), "left_semi")


def with_parent(
    children: DataFrame,
    link: str,
    parents: DataFrame,
    how: str = "inner",
    **columns: str
) -> DataFrame:
    """Join parent columns, given as ``new_name="parent_column"``, onto each child row.

    ``link`` is the foreign key column that references the parent's ``id``. Any left-sided join
    type works; for example, ``how="left_anti"`` returns the child rows with no parent.
    """
    lookup_df = parents.select(
        col("id").alias("_parent_id"),
        *(col(source).alias(name) for name, source in columns.items()),
    )
    return children.join(lookup_df, col(link) == col("_parent_id"), how).drop(
        "_parent_id"
    )


def filter_by_parent(children: DataFrame, link: str, parents: DataFrame) -> DataFrame:
    """Return child rows whose foreign key matches a row in ``parents``."""
    return with_parent(children, link, parents, "left_semi")


def find_orphans(children: DataFrame, link: str, parents: DataFrame) -> DataFrame:
    """Return child rows that reference a missing parent. Null foreign keys are ignored."""
    return with_parent(
        children.where(col(link).isNotNull()), link, parents, "left_anti"
    )


def find_suspect_foreign_keys(
    children: DataFrame, link: str, parents: DataFrame
) -> Sieve:
    """Eagerly build a Bloom filter of foreign keys that are null or don't match exactly one parent.

    Each task shuffles a key only once, regardless of how many child rows reference it.
    """
    child_keys = children.select(col(link).alias("id"), lit(0).alias("parents"))
    parent_keys = parents.select("id", lit(1).alias("parents"))
    counts_df = (
        child_keys.union(parent_keys)
        .groupBy("id")
        .agg(F.sum("parents").alias("parents"))
    )
    return Sieve.of(counts_df.where(isnull("id") | (col("parents") != 1)), "id")


def with_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Compute ``parents LEFT JOIN children USING (key)``, tolerating skew in ``children``.

    Spark cannot split skewed partitions on the right side of a left join, so this unions an
    inner join with the unmatched parent rows instead.
    """
    unmatched_df = parents.join(children.select(key).distinct(), key, "left_anti")
    return parents.join(children, key).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def filter_by_ids(df: DataFrame, ids: int | DataFrame | None) -> DataFrame:
    """Filter by a single id or by a DataFrame's ``id`` column. ``None`` returns all rows."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        return filter_by_parent(df, "id", ids.select("id").distinct())
    return df.where(col("id") == ids)
