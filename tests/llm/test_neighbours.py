import math
from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.llm import neighbours, queries
from tallyhouse.llm.kmeans_tree import KMeansTree
from tests.llm.corpus import (
    read_rows,
    create_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, to_tuples


def compute_recall(results, vectors, query_ids, k):
    """Validate ranks and scores, then return recall@k against a brute-force search."""
    results_by_query = defaultdict(list)
    for row in sorted(results):
        results_by_query[row.query_id].append(row)
    assert sorted(results_by_query) == sorted(query_ids)
    hits = 0
    for query_id, rows in results_by_query.items():
        scores = {
            n: float(vector @ vectors[query_id])
            for n, vector in vectors.items()
            if n != query_id
        }
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[r.vec_id] for r in rows]
        )
        exact_top_k = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        hits += len({row.vec_id for row in rows} & set(exact_top_k))
    return hits / (k * len(query_ids))


def generate_clustered_vectors(count):
    """Generate vectors with varying norms, clustered around 30 centres."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    points = centres[rng.integers(30, size=count)] + rng.normal(0, 0.2, (count, 16))
    return (points * rng.uniform(0.5, 2, (count, 1))).astype(np.float32).astype(float)


def create_usable_vectors_df(spark, points):
    rows = [
        {"vec_id": n, "embedding": point} for n, point in enumerate(points.tolist())
    ]
    embeddings_df = with_conflicting_columns(create_df(spark, "embeddings", rows))
    return neighbours.filter_valid_vectors(embeddings_df, "vec_id", "embedding")


def test_recall_on_sample_embeddings(spark, large_dir):
    vectors = {
        r["vec_id"]: np.array(r["embedding"])
        for r in read_rows(large_dir, "embeddings")
    }
    results = queries.nearest_neighbours(spark, large_dir).collect()
    assert (
        compute_recall(results, vectors, [n for n in vectors if n % 20 == 0], 20) >= 0.9
    )


def test_clustered_vectors_need_few_leaf_visits_even_for_out_of_sample_queries(spark):
    points = generate_clustered_vectors(4000)
    vectors_df = create_usable_vectors_df(spark, points)
    index = neighbours.TreeIndex.build(vectors_df, sample_rows=1500, leaf_rows=16)
    query_df = vectors_df.where("id % 10 = 0")
    low_recall, high_recall = (
        index.calibrate(query_df, 10, target, sample_rows=80) for target in (0.5, 0.95)
    )
    assert low_recall.visits < high_recall.visits < len(index.tree.value.leaves) / 4
    results = index.search(query_df, 10, high_recall).collect()
    assert (
        compute_recall(results, dict(enumerate(points)), range(0, 4000, 10), 10) >= 0.9
    )


def test_splitting_skewed_leaf_preserves_results(spark, monkeypatch, configure):
    points = generate_clustered_vectors(900)
    points[::3] = 10 * points[0]
    vectors_df = create_usable_vectors_df(spark, points)
    index = neighbours.TreeIndex.build(vectors_df)
    query_df = vectors_df.where("id % 5 = 0")
    calibration = index.calibrate(query_df, 4)
    baseline = to_multiset(index.search(query_df, 4, calibration))
    assert [hit[2] for hit in sorted(baseline) if hit[0] == 15] == [0, 3, 6, 9]

    monkeypatch.setattr(neighbours, "CELL_VECTORS", 50)
    monkeypatch.setattr(neighbours, "CELL_QUERIES", 20)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    assert to_multiset(index.search(query_df, 4, calibration)) == baseline


def test_split_leaf_of_near_duplicates_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 50)
    points = generate_clustered_vectors(900)
    points[::3] = (10 * points[0] + points[::3] / 100).astype(np.float32)
    vectors_df = create_usable_vectors_df(spark, points)
    index = neighbours.TreeIndex.build(vectors_df, leaf_rows=400)
    assert max(to_multiset(index.filed.select("leaf")).values()) >= 150
    query_df = vectors_df.where("id % 5 = 0")
    results = index.search(
        query_df, 4, index.calibrate(query_df, 4, recall=1.0)
    ).collect()
    assert compute_recall(results, dict(enumerate(points)), range(0, 900, 5), 4) == 1


def test_pruning_duplicate_vectors_preserves_recall(spark):
    points = generate_clustered_vectors(900)
    points[::3] = 10 * points[0]
    vectors_df = create_usable_vectors_df(spark, points)
    index = neighbours.TreeIndex.build(vectors_df)
    assert (index.filed.count(), index._contenders(4).count()) == (900, 605)
    results = index.search(
        vectors_df, 4, index.calibrate(vectors_df, 4, 1.0, sample_rows=900)
    ).collect()
    assert compute_recall(results, dict(enumerate(points)), range(900), 4) == 1


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark, tmp_path):
    embeddings = [
        (0, [1, 0]),
        (-20, [0, 2]),
        (3, [1, 1]),
        (3, [1, 1]),
        (3, [5, 5]),
        (2, [1, 1]),
        (7, [-1]),
        (20, None),
        (40, [0, -0.0]),
        (60, [1, None]),
        (80, [math.nan, 1]),
        (100, [-math.inf, 1]),
        (120, []),
        (None, [9, 9]),
    ]
    rows = [{"vec_id": n, "embedding": vector} for n, vector in embeddings]
    result_df = queries.nearest_neighbours(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    assert sorted(to_tuples(result_df)) == [
        *[(-20, 1, 2, 2), (-20, 2, 3, 2), (-20, 3, 0, 0), (-20, 4, 7, 0)],
        *[(0, 1, 2, 1), (0, 2, 3, 1), (0, 3, -20, 0), (0, 4, 7, -1)],
    ]


@pytest.mark.parametrize("kind", ["float", "double"])
def test_vector_precision_is_preserved_and_scores_are_double(spark, kind):
    points_df = spark.range(2).selectExpr(
        "id", f"array({kind}(0.1), {kind}(0.7)) AS point"
    )
    vectors_df = neighbours.filter_valid_vectors(points_df, "id", "point")
    assert dict(vectors_df.dtypes)["vector"] == f"array<{kind}>"
    index = neighbours.TreeIndex.build(vectors_df)
    x, y = points_df.first().point
    result_df = index.search(vectors_df, 1, index.calibrate(vectors_df, 1))
    assert to_multiset(result_df.select("score")) == {(x * x + y * y,): 2}


@pytest.mark.parametrize("ids", [[], [0], [1, 2]], ids=["empty", "alone", "no query"])
def test_returns_no_rows_without_queries_or_candidates(spark, tmp_path, ids):
    rows = [{"vec_id": n, "embedding": [1.0]} for n in ids]
    assert queries.nearest_neighbours(
        spark, write_corpus(tmp_path, embeddings=rows)
    ).isEmpty()


def test_traversal_visits_every_leaf_once():
    points = generate_clustered_vectors(1000)
    tree = KMeansTree.fit(points, branching=3, leaf_rows=10, seed=0)
    assert sorted(tree.best_bins(points[0])) == tree.leaves
    assert set(tree.leaves_of(points)) <= set(tree.leaves)
