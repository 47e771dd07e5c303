import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import bit_planes, queries, simhash
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    create_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, get_executed_plan, to_tuples


def reference_fingerprint(text):
    words = split_words("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def all_links(fingerprints, radius):
    return [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]


def generate_clustered_fingerprints(count, seed):
    """Generate distinct fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        if (
            candidate := rng.choice([*fingerprints, rng.getrandbits(64)]) ^ flip_mask
        ) not in fingerprints:
            fingerprints.append(candidate)
    return fingerprints


def test_fingerprints_and_groups_match_brute_force(spark, any_corpus):
    docs = [
        (d["doc_id"], reference_fingerprint(d["text"]))
        for d in read_rows(any_corpus, "documents")
    ]
    fingerprints = {value for _, value in docs}
    components = find_connected_components(fingerprints, all_links(fingerprints, 3))

    def get_min_doc_id(value):
        return min(
            {n for n, other in docs if other in components[value]} - {None},
            default=None,
        )

    expected = Counter(
        (doc_id, f"{value:016x}", get_min_doc_id(value)) for doc_id, value in docs
    )
    assert to_multiset(queries.near_duplicates(spark, any_corpus)) == expected


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_slicing_finds_exactly_the_pairs_within_radius_per_bucket(radius):
    fingerprints = [5, 5, *generate_clustered_fingerprints(298, seed=radius)]
    bucket_ends = np.repeat([2, 3, 64, 200, 300], [2, 1, 61, 136, 100])
    pair_batches = bit_planes.find_pairs_within_radius(
        np.array(fingerprints, np.uint64), bucket_ends, radius
    )
    assert sorted(pair for batch in pair_batches for pair in zip(*batch)) == [
        (i, j)
        for i in range(300)
        for j in range(i + 1, bucket_ends[i])
        if hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]


@pytest.mark.parametrize(
    ("fingerprints", "masks"), [(10**6, 4), (10**10, 10), (10**12, 20)]
)
def test_any_three_bits_are_excluded_by_at_least_one_mask(fingerprints, masks):
    bucket_masks = simhash.bucket_masks(fingerprints, radius=3)
    assert len(bucket_masks) == masks
    for bits in itertools.combinations(range(64), 3):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in bucket_masks)


def test_dense_buckets_preserve_connectivity_with_fewer_edges(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    fingerprints = np.array(
        list({*generate_clustered_fingerprints(400, seed=1), *range(512)}), np.uint64
    ).view(np.int64)
    fingerprints = fingerprints.tolist()
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = to_tuples(simhash.find_near_duplicate_edges(df, radius=3, slice_rows=64))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, all_links(fingerprints, 3)
    )
    assert len(edges) < len(all_links(fingerprints, 3)) / 2


def test_heavily_skewed_bucket_is_rebucketed(spark, monkeypatch):
    fingerprints = list(
        {
            value % 2**63 & ~0xFFFF
            for value in generate_clustered_fingerprints(600, seed=2)
        }
        | {1, 2**40 + 3}
    )
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    replicated_row_counts = []
    original_sliced = simhash._sliced

    def sliced_spy(*args):
        tiles_df = original_sliced(*args)
        replicated_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(simhash, "_sliced", sliced_spy)
    edges = to_tuples(simhash.find_near_duplicate_edges(df, radius=3, slice_rows=16))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, all_links(fingerprints, 3)
    )
    assert (
        len(replicated_row_counts) > 1
        and replicated_row_counts[1] < len(fingerprints) ** 2 / 16 / 2
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    long_text = generate_text(1, 3000)
    rows = [
        {"doc_id": 5, "text": long_text},
        {"doc_id": 3, "text": long_text + " more", "source": "b"},
        {"doc_id": 3, "text": long_text + " more", "source": "a"},
        {"doc_id": None, "text": long_text.replace("k", "K")},
        {"doc_id": 3, "text": generate_text(2)},
        *[{"doc_id": None, "text": generate_text(3)}] * 2,
        {"doc_id": 8, "text": None},
        {"doc_id": 9, "text": " "},
    ]
    deduped_df = simhash.drop_near_duplicates(
        with_conflicting_columns(create_df(spark, "documents", rows))
    )
    assert to_multiset(deduped_df.select("doc_id", "text", "source")) == Counter(
        [
            (3, long_text + " more", "a"),
            (3, generate_text(2), None),
            (None, generate_text(3), None),
            (8, None, None),
        ]
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_texts_are_shuffled_only_once(spark, configure, small_dir):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = queries.read_table(spark, small_dir, "documents")
    plan = get_executed_plan(simhash.drop_near_duplicates(docs_df))
    assert (
        plan[: plan.index("FileScan parquet [doc_id")].count(
            "Exchange hashpartitioning"
        )
        == 1
    )
