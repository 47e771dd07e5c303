"""Corpus pipeline tests. All documents, including low-quality text and credentials, are synthetic."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.sources.scratch import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_edge_case_documents,
    generate_text,
    create_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, get_executed_plan

STAGES = dict(corpus_pipeline.STAGES)
JUNK, SHORT, COPY, NEAR_COPY, LEAK = range(900, 905)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    texts = {n: generate_text(n, 2000 if n == 1 else 80) for n in range(120)}
    texts |= {
        n: generate_text(n).replace(" ", "### ") for n in (*range(120, 130), JUNK)
    }
    texts |= {SHORT: "too short", COPY: texts[0], NEAR_COPY: texts[1] + " more"}
    texts[LEAK] = generate_text(LEAK) + " password=made-up-1234"
    docs = [
        {
            "doc_id": n,
            "text": text,
            "lang": "en",
            "source": "abc"[n % 3],
            "n_chars": len(text),
        }
        for n, text in texts.items()
    ]
    labels = [{"doc_id": n, "quality": int(n < 120)} for n in range(130)]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), documents=docs, labels=labels
    )


def test_each_stage_processes_previous_stage_output(spark, planted):
    docs_df = queries.read_table(spark, planted, "documents")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, planted), name)
        results.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, pieces = results
    assert sorted(row.doc_id for row in filtered) == [
        *range(120),
        COPY,
        NEAR_COPY,
        LEAK,
    ]
    assert sorted(row.doc_id for row in deduplicated) == [*range(120), LEAK]

    (changed_row,) = set(redacted) - set(deduplicated)
    assert changed_row.text == generate_text(LEAK) + " password=[REDACTED]"
    assert (changed_row.n_chars, len(redacted)) == (
        len(changed_row.text),
        len(deduplicated),
    )

    assert set(mixed) <= set(redacted) and set(Counter(mixed).values()) == {1, 2}
    packed_doc_counts = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert packed_doc_counts == Counter(row.doc_id for row in mixed)
    assert {piece.section for piece in pieces} == {0, 1, 2, 3}
    pipeline_output = corpus_pipeline.run(spark, planted).collect()
    assert Counter(piece[:5] for piece in pipeline_output) == Counter(
        piece[:5] for piece in pieces
    )


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_preserves_schema_and_values_of_edge_case_rows(spark, odd_corpus, name):
    docs_df = with_conflicting_columns(
        create_df(spark, "documents", make_edge_case_documents())
    )
    result_df = STAGES[name](spark, docs_df, odd_corpus)
    assert result_df.dtypes == docs_df.dtypes
    assert_conflicting_columns_preserved(result_df)
    output_rows = to_multiset(result_df)
    input_rows = to_multiset(docs_df)
    assert set(output_rows) <= set(input_rows)
    expected_counts = {
        "quality_rules": 16,
        "near_duplicates": 20,
        "secret_scan": input_rows.total(),
    }
    assert output_rows.total() == expected_counts.get(name, output_rows.total())
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_packs_all_edge_case_rows(spark, odd_corpus):
    docs_df = with_conflicting_columns(
        create_df(spark, "documents", make_edge_case_documents())
    )
    pieces_df = STAGES["packing"](spark, docs_df, odd_corpus)
    assert to_multiset(pieces_df.where("start = 0").select("doc_id")) == to_multiset(
        docs_df.select("doc_id")
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
