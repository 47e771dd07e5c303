import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import queries, sharding
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    read_rows,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan


def draw_samples(spark, num_samples, *distribution_params):
    sample_col = sharding.hypergeometric(
        *(lit(n).cast("long") for n in distribution_params), col("id")
    )
    return np.array(
        [row[0] for row in spark.range(num_samples).select(sample_col).collect()]
    )


def is_chi_square_within_tolerance(observed, expected, freedom):
    statistic = ((observed - expected) ** 2 / expected).sum()
    return abs(statistic - freedom) < 4 * math.sqrt(2 * freedom)


def test_shards_are_balanced_and_contain_each_document_once(spark, any_corpus):
    rows = queries.shard_assignments(spark, any_corpus).collect()
    texts = [
        (d["doc_id"], (d["text"] or "").encode())
        for d in read_rows(any_corpus, "documents")
    ]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in texts
    )
    assert Counter(row[:4] for row in rows) == expected
    positions = sorted((row.slot, row.shard) for row in rows)
    assert positions == [divmod(n, 16) for n in range(len(texts))]


def test_samples_follow_hypergeometric_distribution(spark):
    probabilities = [
        math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8) for k in range(3, 8)
    ]
    observed = np.bincount(draw_samples(spark, 20_000, 12, 7, 8), minlength=8)
    assert not observed[:3].any()
    assert is_chi_square_within_tolerance(
        observed[3:], 20_000 * np.array(probabilities), freedom=4
    )


def test_samples_from_large_population_have_expected_mean_and_stddev(spark):
    samples = draw_samples(spark, 400, 10**11, 10**10, 10**6)
    assert abs(samples.mean() - 10**5) < 4 * 300 / 20
    assert samples.std() == pytest.approx(300, rel=0.15)


def test_communication_matrix_has_exact_marginals_and_random_cells(spark):
    partition_sizes = [200 + 13 * n for n in range(70)]
    counts_df = spark.createDataFrame(
        list(enumerate(partition_sizes)), "partition int, count long"
    )
    matrix_rows = sorted(
        sharding.sample_communication_matrix(counts_df, shards=6, seed=1).collect()
    )
    matrix = np.array([row.quotas for row in matrix_rows])
    assert matrix.sum(axis=1).tolist() == partition_sizes
    assert matrix.sum(axis=0).tolist() == [
        len(range(n, sum(partition_sizes), 6)) for n in range(6)
    ]
    assert is_chi_square_within_tolerance(
        matrix, np.outer(partition_sizes, np.full(6, 1 / 6)), freedom=69 * 5
    )


def test_shard_and_slot_are_uncorrelated_with_input_order(spark):
    df = spark.range(6000, numPartitions=5)
    shuffled_df = sharding.shuffle_into_shards(df, shards=3, seed=4)
    observed = np.zeros((20, 3, 4))
    for row in shuffled_df.collect():
        observed[row.id // 300, row.shard, row.slot // 500] += 1
    assert is_chi_square_within_tolerance(observed, 25, freedom=19 * 11)
    assert to_multiset(shuffled_df) == to_multiset(
        sharding.shuffle_into_shards(df, shards=3, seed=4)
    )
    assert to_multiset(shuffled_df) != to_multiset(
        sharding.shuffle_into_shards(df, shards=3, seed=5)
    )


def test_sharding_shuffles_once_and_preserves_other_columns(spark):
    shuffled_df = sharding.shuffle_into_shards(
        with_conflicting_columns(create_documents_df(spark, ["a", "a", None])), 5
    )
    assert_conflicting_columns_preserved(shuffled_df, "shard", "slot")
    assert get_executed_plan(shuffled_df).count("Exchange hashpartitioning") == 1


def test_matrix_size_selects_broadcast_or_shuffle_join_with_same_result(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df, partition_exchange = (
        spark.range(500, numPartitions=5),
        "Exchange hashpartitioning(partition#",
    )
    broadcast_join_df = sharding.shuffle_into_shards(df, shards=3)
    assert partition_exchange not in get_executed_plan(broadcast_join_df)
    monkeypatch.setattr(sharding, "MAX_BROADCAST_CELLS", 19)
    shuffle_join_df = sharding.shuffle_into_shards(df, shards=3)
    assert partition_exchange in get_executed_plan(shuffle_join_df) and to_multiset(
        shuffle_join_df
    ) == to_multiset(broadcast_join_df)
