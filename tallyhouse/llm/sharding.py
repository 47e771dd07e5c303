"""Shuffle rows uniformly at random into shards whose row counts differ by at most one.

The method is from Gustedt, "Efficient Sampling of Random Permutations" (2008). First, sample a
communication matrix of how many rows each partition sends to each shard, from the hypergeometric
distribution that a uniform permutation induces. Each partition then permutes its rows and splits
them according to its row of the matrix. After one exchange, each shard permutes the rows it received.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    element_at,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.functions.basics import make_struct, integer_divide
from tallyhouse.llm.columns import unnest_columns, nest_columns, let, uniform
from tallyhouse.llm.lanes import assign_lanes, compute_lane_totals, with_offsets
from tallyhouse.operators.running import row_index_in_partition
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

_LANES_PER_TASK = 16
_HALVINGS_PER_STAGE = 5

# Broadcast a matrix of up to this many cells (128 MiB). A larger one uses a shuffle join.
MAX_BROADCAST_CELLS = 2**24


def hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of the ``successes`` are in ``draws`` without replacement, seeded by ``key``.

    Uses weighted reservoir sampling over the outcomes in ascending order, which needs only the
    ratio of consecutive probabilities. Outcomes so far from the mean that their probability is
    negligible in double precision are skipped.
    """
    success_rate = successes / greatest(population, lit(1))
    mean = draws * success_rate
    max_deviation = 10 * sqrt(mean * (1 - success_rate)) + 40
    lower_bound = greatest(
        floor(mean - max_deviation), draws + successes - population, lit(0)
    )
    upper_bound = least(ceil(mean + max_deviation), draws, successes)

    def update_reservoir(state: Column, outcome: Column) -> Column:
        k = outcome.cast("double")
        ratio = (
            k
            * (population - successes - draws + k)
            / ((successes - k + 1) * (draws - k + 1))
        )
        odds = 1 + state["odds"] * ratio
        should_replace = uniform(0, "outcome", key, outcome) * odds < 1
        return make_struct(
            outcome=when(should_replace, outcome).otherwise(state["outcome"]), odds=odds
        )

    initial_state = make_struct(outcome=lower_bound, odds=0.0)
    return aggregate(
        sequence(lower_bound, upper_bound), initial_state, update_reservoir
    )["outcome"]


def _sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)


def _multivariate_hypergeometric(quotas: Column, draws: Column, key: Column) -> Column:
    """Sample how many of the ``draws`` come from each quota, without replacement."""

    def sample_quota(state: Column, quota: Column) -> Column:
        quota_key = xxhash64(key, F.size(state["dealt"]))
        return let(
            hypergeometric(state["population"], quota, state["draws"], quota_key),
            lambda count: make_struct(
                population=state["population"] - quota,
                draws=state["draws"] - count,
                dealt=concat(state["dealt"], array(count)),
            ),
        )

    initial_state = make_struct(
        population=_sum(quotas), draws=draws, dealt=array().cast("array<long>")
    )
    return aggregate(quotas, initial_state, sample_quota)["dealt"]


def _bisect_groups(groups: DataFrame, seed: int) -> DataFrame:
    """Split each group of ``partitions`` in two and randomly divide its ``quotas`` between them."""
    partitions = col("partitions")
    quotas = col("quotas")
    size = F.size("partitions")
    midpoint = ceil(size / 2).cast("int")
    left = F.slice(partitions, 1, midpoint)
    right = F.slice(partitions, midpoint + 1, size)
    key = xxhash64(lit(seed), partitions[0]["partition"], size)
    halves = let(
        _multivariate_hypergeometric(quotas, _sum(left["count"]), key),
        lambda left_quotas: array(
            make_struct(partitions=left, quotas=left_quotas),
            make_struct(
                partitions=right,
                quotas=zip_with(quotas, left_quotas, lambda a, b: a - b),
            ),
        ),
    )
    return groups.select(inline(halves)).where(F.size("partitions") > 0)


def sample_communication_matrix(counts: DataFrame, shards: int, seed: int) -> DataFrame:
    """Sample how many rows each partition sends to each shard.

    ``counts`` has a ``count`` for each ``partition``. The result has ``partition`` and ``quotas``,
    with one quota per shard. The partitions are bisected recursively to distribute the sampling
    across the cluster. The initial row holds one count per partition and no per-document data.
    """
    all_counts = counts.agg(sort_array(collect_list(struct("partition", "count"))))
    groups = materialize(all_counts.toDF("partitions"), "partition-sizes")
    num_partitions, num_rows = groups.select(
        F.size("partitions"), _sum(col("partitions.count"))
    ).first()
    shard_sizes = transform(
        sequence(lit(1), lit(shards)),
        lambda shard: integer_divide(num_rows + shards - shard.cast("long"), shards),
    )
    groups = groups.where(F.size("partitions") > 0).withColumn("quotas", shard_sizes)
    for depth in range(max(num_partitions - 1, 0).bit_length()):
        if depth and depth % _HALVINGS_PER_STAGE == 0:
            groups = groups.repartition(
                min(2**depth, get_shuffle_partitions(counts.sparkSession))
            )
        groups = _bisect_groups(groups, seed)
    return groups.select(col("partitions")[0]["partition"].alias("partition"), "quotas")


def _prefix_sums(counts: Column) -> Column:
    """Return the cumulative sums of ``counts``, with a leading 0."""
    return aggregate(
        counts,
        array(lit(0)).cast("array<long>"),
        lambda totals, count: concat(totals, array(element_at(totals, -1) + count)),
    )


def _binary_search_floor(starts: Column, place: Column, size: int) -> Column:
    """Return the index of the last of the first ``size`` ``starts`` that is at most ``place``.

    ``starts`` must be sorted in ascending order and begin with 0.
    """
    strides = lit([2**bit for bit in reversed(range(size.bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return when(get(starts, index + stride) <= place, index + stride).otherwise(
            index
        )

    return aggregate(strides, lit(0), advance)


def _permute_within_partitions(rows: DataFrame, seed: int) -> DataFrame:
    """Number each partition's rows in random order, and materialize them to keep it stable."""
    with_sort_key = nest_columns(
        rows, draw=uniform(seed, "send", monotonically_increasing_id())
    )
    permuted = with_sort_key.sortWithinPartitions("draw").select(
        "row",
        spark_partition_id().alias("partition"),
        row_index_in_partition().alias("place"),
    )
    return materialize(permuted, "permuted")


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and the row's ``slot`` within it, both zero-based and contiguous.

    Assignment ignores column values, so nulls, long texts and duplicate rows need no special
    handling, and no value can be a hot key. Remainder rows go to the first shards, and empty input
    gives empty output. The result is deterministic for a given seed and input partitioning.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    permuted = _permute_within_partitions(rows, seed)
    matrix = sample_communication_matrix(
        permuted.groupBy("partition").count(), shards, seed
    )
    boundaries = matrix.select("partition", _prefix_sums(col("quotas")).alias("starts"))
    boundaries = materialize(boundaries, "shard-matrix")
    if boundaries.count() * (shards + 1) <= MAX_BROADCAST_CELLS:
        boundaries = broadcast(boundaries)
    assigned = permuted.join(boundaries, "partition").select(
        "row",
        struct("partition", "place").alias("origin"),
        _binary_search_floor(col("starts"), col("place"), shards).alias("shard"),
        uniform(seed, "receive", "partition", "place").alias("draw"),
    )
    # A shard may be far too large for one task, so split it into lanes to shuffle and permute it.
    num_lanes = math.ceil(
        _LANES_PER_TASK * get_shuffle_partitions(rows.sparkSession) / shards
    )
    assigned = assign_lanes(assigned, "shard", num_lanes)
    row_weight = lit(1)
    shuffled = with_offsets(
        assigned, compute_lane_totals(assigned, row_weight), row_weight, col("origin")
    )
    return unnest_columns(shuffled.withColumnRenamed("offset", "slot"), "shard", "slot")
