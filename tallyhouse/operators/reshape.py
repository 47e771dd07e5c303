"""Helpers for unioning DataFrames and exploding rows."""

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union named DataFrames, adding each one's name as the first column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def explode_matching_cases(
    df: DataFrame, keep_cols: list[str], cases: Iterable[tuple[Column, Column]]
) -> DataFrame:
    """Evaluate multiple conditions in a single scan.

    ``cases`` contains (condition, struct) pairs. The result has one row per input row and
    matching condition, with ``keep_cols`` followed by the fields of that condition's struct.
    """
    results = array(*(when(condition, result) for condition, result in cases))
    return (
        df.select(*keep_cols, explode(results).alias("_finding"))
        .where(col("_finding").isNotNull())
        .select(*keep_cols, "_finding.*")
    )
