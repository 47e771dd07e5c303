import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.compression_classifier import CompressionClassifier
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    create_df,
    table,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, column


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def generate_low_quality_text(seed, num_words=80):
    """Generate synthetic text degraded with uppercase letters and excess punctuation."""
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


def test_every_row_gets_a_probability(spark, any_corpus):
    rows = queries.quality_scores(spark, any_corpus).collect()
    ids = [doc["doc_id"] for doc in read_rows(any_corpus, "documents")]
    assert Counter(row[:2] for row in rows) == Counter((n, is_held_out(n)) for n in ids)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_held_out_auc_accuracy_and_calibration(spark, large_dir):
    quality = {row["doc_id"]: row["quality"] for row in read_rows(large_dir, "labels")}
    rows = queries.quality_scores(spark, large_dir).where("held_out").collect()
    scores, labels = np.array(
        [(r.score, quality[r.doc_id]) for r in rows if r.doc_id in quality]
    ).T
    assert (scores[labels == 1][:, None] > scores[labels == 0]).mean() > 0.98
    assert ((scores >= 0.3) == labels).mean() > 0.96
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    labels = read_rows(small_dir, "labels")
    for label in labels:
        label["quality"] ^= is_held_out(label["doc_id"])
    pq.write_table(table("labels", labels), tmp_path / "labels.parquet")
    shutil.copy(f"{small_dir}/documents.parquet", tmp_path)
    flipped_df = queries.quality_scores(spark, str(tmp_path))
    assert to_multiset(flipped_df) == to_multiset(
        queries.quality_scores(spark, small_dir)
    )


def test_long_text_is_scored_without_truncation(spark):
    docs_df = create_documents_df(
        spark,
        [
            generate_text(n) if n % 2 else generate_low_quality_text(n)
            for n in range(200)
        ],
    )
    labels_df = create_df(
        spark, "labels", [{"doc_id": n, "quality": n % 2} for n in range(200)]
    )
    classifier = CompressionClassifier.fit(
        docs_df, labels_df, sample_rows=100, dictionary_bytes=4096
    )
    texts = [
        generate_text(900, 5000),
        generate_text(900, 5000) + generate_low_quality_text(901, 50_000),
        generate_text(902),
        generate_low_quality_text(903),
    ]
    scores = column(
        classifier.score(create_documents_df(spark, texts)), "score", order="doc_id"
    )
    assert scores[0] > scores[1]
    assert scores[2] > 0.9 and scores[3] < 0.1


@pytest.mark.parametrize(("labelled", "low", "high"), [(0, 0.5, 0.5), (3, 0.9, 1)])
def test_falls_back_to_prior_with_no_labels_or_single_class(spark, labelled, low, high):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [generate_text(1), generate_text(2), generate_text(3), None]
        )
    )
    labels_df = create_df(
        spark, "labels", [{"doc_id": n, "quality": 1} for n in range(labelled)]
    )
    scored_df = CompressionClassifier.fit(docs_df, labels_df).score(docs_df)
    assert all(low <= row.score <= high for row in scored_df.collect())
    assert_conflicting_columns_preserved(scored_df, "score")
