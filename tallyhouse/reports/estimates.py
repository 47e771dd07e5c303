"""Approximate statistics for a raw transaction extract. Only sketches are shuffled, not rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from tallyhouse.functions.basics import sum_or_zero
from tallyhouse.functions.times import month_key, month_start
from tallyhouse.loading.cleaning import get_load_candidates
from tallyhouse.session import get_shuffle_partitions

# 2^14 buckets give a standard error of 0.8%.
_HLL_PRECISION = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_accounts(raw_transactions: DataFrame) -> DataFrame:
    """Estimate distinct transacting accounts per month and overall (``all``) with HyperLogLog."""
    monthly_sketches = (
        raw_transactions.dropna(subset=["account_id", "transaction_date"])
        .groupBy(month_start(col("transaction_date")).alias("month"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("account_id", _HLL_PRECISION).alias("seen"),
        )
        .withColumn("month", month_key(col("month")))
    )
    overall = monthly_sketches.agg(
        lit("all"), sum_or_zero("rows"), hll_union_agg("seen")
    )
    return monthly_sketches.union(overall).select(
        col("month").alias("month_key"),
        col("rows").alias("row_count"),
        hll_sketch_estimate("seen").alias("active_accounts"),
    )


def estimate_amount_quantiles(
    raw_transactions: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive amounts by transaction type and currency."""
    quantiles = percentile_approx(
        "amount", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        get_load_candidates("transactions", raw_transactions)
        .groupBy("transaction_type", "currency")
        .agg(
            count("*").alias("row_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def find_busiest_accounts(
    raw_transactions: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find the accounts with at least ``min_share`` of all transactions (heavy hitters).

    Frequent-items sketches, merged in two stages, yield at most ``8 / min_share`` candidates. At
    that size the error is below half of ``min_share``, so there are no false negatives. A second
    scan computes exact counts for the candidates to remove false positives.
    """
    account_ids = raw_transactions.select("account_id").dropna()
    sketch_size = math.ceil(8 / min_share)
    num_merge_groups = math.isqrt(get_shuffle_partitions(account_ids.sparkSession))
    frequent_items = (
        account_ids.groupBy(spark_partition_id() % num_merge_groups)
        .agg(
            expr(f"approx_top_k(account_id, {sketch_size}, {sketch_size})").alias(
                "frequent"
            )
        )
        .select(inline("frequent"))
        .groupBy("item")
        .agg(F.sum("count").alias("estimate"))
        .orderBy(desc("estimate"))
    )
    candidate_ids = [row.item for row in frequent_items.take(sketch_size)]
    candidate_id = when(col("account_id").isin(candidate_ids), col("account_id"))
    counts = account_ids.groupBy(candidate_id.alias("account_id")).count()
    return (
        counts.withColumn("total_rows", counts.agg(F.sum("count")).scalar())
        .where(col("account_id").isNotNull())
        .where(col("count") / col("total_rows") >= min_share)
        .withColumnRenamed("count", "estimated_count")
    )
