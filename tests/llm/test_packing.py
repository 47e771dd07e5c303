import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor
from tokenizers import Tokenizer

from tallyhouse.llm import packing, queries, tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    create_df,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoder():
    return queries.load_word_encoder()


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def get_sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    return list(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZÉß×÷'s.,!<|>1 \n\u0301\u00a0Σ") | st.text(), max_size=5))
def test_word_encoder_matches_reference_tokenizer(encoder, plain_ids, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert list(encoded) == [plain_ids(text).tobytes() for text in texts]


def test_token_ids_do_not_depend_on_cache_or_batch_size(monkeypatch, plain_ids):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 5)
    monkeypatch.setattr(tokens, "_BYTES_AT_ONCE", 20)
    expected = [plain_ids(text).tobytes() for text in EDGE_CASE_TEXTS]
    for encoder in (
        queries.load_word_encoder(),
        tokens.TokenEncoder("word_bpe_49k.json", end_id=2),
    ):
        assert list(encoder.encode(pa.array(EDGE_CASE_TEXTS))) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=60), st.integers(16, 33))
def test_best_fit_decreasing_matches_linear_search(lengths, window_size):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        capacity = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=None,
        )
        if capacity is not None:
            remaining_capacities.remove(capacity)
        remaining_capacities.append((capacity or window_size) - length)
    token_counts = Counter()
    for length, (window_id, _) in zip(
        lengths, packing.best_fit_decreasing(lengths, window_size)
    ):
        token_counts[window_id] += length
    assert sorted(token_counts.values()) == sorted(
        window_size - capacity for capacity in remaining_capacities
    )


def test_packing_uses_best_fit_not_first_fit():
    assert packing.best_fit_decreasing([1, 4, 7, 5], 10) == [
        (1, 9),
        (1, 5),
        (0, 0),
        (1, 0),
    ]


def test_every_token_is_packed_exactly_once(spark, any_corpus, plain_ids):
    expected = Counter()
    for doc in read_rows(any_corpus, "documents"):
        ids = plain_ids(doc["text"])
        for start in range(0, len(ids), 4096):
            chunk = ids[start : start + 4096]
            expected[doc["doc_id"], start, len(chunk), zlib.crc32(chunk), len(ids)] += 1
    pieces = queries.packed_pieces(spark, any_corpus).collect()
    assert Counter(piece[:5] for piece in pieces) == expected
    sequence_lengths = get_sequence_lengths(pieces)
    assert max(sequence_lengths, default=0) <= 4096
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths) / 4096 + 1


def test_sequences_preserve_piece_order_and_are_right_padded(spark, encoder, plain_ids):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, ["a", "b c d"])
    ).coalesce(1)
    (sequence,) = packing.assemble_sequences(
        packing.pack_documents(docs_df, encoder, 8), 8, pad_id=300
    ).collect()
    assert sequence.piece_lengths == [4, 2]
    expected = [*plain_ids("b c d"), *plain_ids("a"), 300, 300]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected


def test_sequences_do_not_span_tasks_pools_or_sections(spark, encoder):
    rows = [{"doc_id": n, "text": generate_text(n, 5 + n % 40)} for n in range(1200)]
    docs_df = create_df(spark, "documents", rows, parts=2).sortWithinPartitions(
        "doc_id"
    )
    section = floor(col("doc_id") / 600)
    pieces = packing.pack_documents(
        docs_df, encoder, 16, pool_windows=10_000, section=section
    ).collect()
    assert max(get_sequence_lengths(pieces)) <= 16
    assert len({(piece.sequence_id, piece.section) for piece in pieces}) == len(
        get_sequence_lengths(pieces)
    )
    assert (
        max(
            get_sequence_lengths(
                packing.pack_documents(docs_df, encoder, 16, pool_windows=1).collect()
            )
        )
        <= 16
    )


def test_sequence_uses_minimum_section_of_its_pieces(spark, encoder):
    docs_df = create_documents_df(spark, ["a b c", "a b", None]).coalesce(1)
    pieces_df = packing.pack_documents(docs_df, encoder, 4, section=col("doc_id") + 5)
    sequences = packing.assemble_sequences(pieces_df, 4).orderBy("section").collect()
    assert [(row.section, row.piece_lengths) for row in sequences] == [
        (5, [4]),
        (6, [3, 1]),
    ]
