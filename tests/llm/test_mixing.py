from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm import mixing, queries
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_edge_case_documents,
    read_rows,
    create_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, to_tuples


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while weights:
        shares = {
            s: budget * weight / sum(weights.values()) for s, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets


def create_schedules_df(spark, **weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<double>"
    )


def create_balanced_sources_df(spark, sources, docs_per_source):
    rows = [
        {"doc_id": n, "source": s, "text": "two words"}
        for n, s in enumerate(sources * docs_per_source)
    ]
    return create_df(spark, "documents", rows)


def test_sampled_size_is_within_half_a_document_of_source_target(spark, any_corpus):
    docs = [
        (doc["doc_id"], doc["source"], len(split_words(doc["text"])))
        for doc in read_rows(any_corpus, "documents")
    ]
    rows = queries.source_mix(spark, any_corpus).collect()
    assert Counter((row.doc_id, row.source, row.size) for row in rows) == Counter(docs)
    by_source = defaultdict(list)
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size)
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_training_order_follows_weight_schedules(spark):
    weights = {"fading": [2.0, 0.0], "late": [0.0, 0.0, 3.0], "steady": [0.5]}
    plan = mixing.plan_mix(
        create_balanced_sources_df(spark, list(weights), 600),
        create_schedules_df(spark, **weights),
    )
    ordered_rows = mixing.build_training_order(plan).collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    # 1800 samples / total weight of 2.25 = 800 samples per unit of area under a schedule.
    counts_per_quarter = {
        "fading": [350, 250, 150, 50],
        "late": [0, 0, 150, 450],
        "steady": [100] * 4,
    }
    for source, expected in counts_per_quarter.items():
        positions = [row.position for row in ordered_rows if row.source == source]
        assert np.histogram(positions, 4, (0, 1))[0].tolist() == expected
    epochs = [row.epoch for row in ordered_rows if row.source == "fading"]
    assert epochs == [0] * 600 + [1] * 200


def test_excludes_sources_without_positive_weight_and_caps_repeats(spark):
    docs_df = create_balanced_sources_df(
        spark, ["a", "unlisted", "zero", "empty", "negative"], 3
    )
    schedules_df = create_schedules_df(
        spark, a=[1.0], zero=[0.0, 0.0], empty=[], negative=[-1.0, None]
    )
    mixed_df = mixing.mix(docs_df, schedules_df, budget=5.0, max_repeats=3)
    assert to_multiset(mixed_df.select("source")) == {("a",): 9}


def test_order_does_not_depend_on_partitioning(spark, configure):
    def run_mix(num_partitions):
        configure({"spark.sql.shuffle.partitions": str(num_partitions)})
        docs_df = with_conflicting_columns(
            create_df(spark, "documents", make_edge_case_documents(), num_partitions)
        )
        result_df = mixing.mix(
            docs_df, queries.assign_source_schedules(docs_df), budget=1.5
        )
        assert result_df.dtypes == docs_df.dtypes
        assert_conflicting_columns_preserved(result_df)
        return to_tuples(result_df)

    assert run_mix(1) == run_mix(7)


def test_duplicate_rows_are_evenly_distributed_across_lanes_and_training_order(spark):
    docs_df = spark.range(6000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'a' AS source", "'two words' AS text"
    )
    for assigned_df in mixing._assign_document_lanes(docs_df, seed=0):
        lane_counts = to_multiset(assigned_df.select("lane.number"))
        assert lane_counts.total() == 6000 and max(
            lane_counts.values()
        ) < 1.25 * 6000 / len(lane_counts)
    ordered_rows = mixing.build_training_order(
        mixing.plan_mix(docs_df, create_schedules_df(spark, a=[1.0]))
    ).collect()
    assert [row.position for row in ordered_rows] == pytest.approx(
        (np.arange(6000) + 0.5) / 6000
    )
    duplicate_positions = [row.position for row in ordered_rows if row.doc_id == 0]
    assert np.histogram(duplicate_positions, 4, (0, 1))[0] == pytest.approx(
        [500] * 4, rel=0.15
    )
