"""Group near-duplicate documents by SimHash fingerprint.

Fingerprints are deduplicated first, then bucketed as in Manku et al., "Detecting Near-Duplicates
for Web Crawling" (2007): when split into blocks, two fingerprints within Hamming distance
``radius`` differ in at most that many blocks, so they share a bucket for some choice of blocks.
Buckets are searched by bit-sliced comparison. An oversized bucket is recursively rebucketed on its
remaining bits while that saves work, then split into tiles that are distributed across tasks. Each
task emits a spanning forest of its matches instead of all pairs. There are no false negatives.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.functions.basics import make_struct
from tallyhouse.llm.bit_planes import find_pairs_within_radius
from tallyhouse.llm.columns import unnest_columns, nest_columns, encode_utf8
from tallyhouse.llm.workers import use_small_batches
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.joins import skew_join_condition
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

_HASH_SEED = 42
_HASHES_PER_BATCH = 2**15
_TARGET_BUCKET_ROWS = 1024


def _fingerprint(text: bytes, shingle_size: int) -> int:
    # On bytes, lower() and split() are ASCII-only, which matches the definition of a word here.
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_size, len(words)))),
        strict=False,
    )
    digests = map(
        xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(_HASH_SEED)
    )
    hashes = np.fromiter(digests, "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _HASHES_PER_BATCH].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    majority_bits = np.packbits(2 * bit_counts > len(hashes), bitorder="little")
    return int.from_bytes(majority_bits.tobytes(), "little", signed=True)


def fingerprint(text: Column | str, shingle_size: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bitwise strict majority of the word shingles' XXH64 hashes.

    ASCII letters are lowercased, and repeated shingles count each time. A text with fewer than
    ``shingle_size`` words is a single shingle. A null text, or one without words, returns 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    return simhash(encode_utf8(text))


def _to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def bucket_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    Larger inputs get more and wider masks, which keeps the typical bucket small.
    """
    for num_blocks in range(radius + 1, radius + 4):
        if (
            num_fingerprints >> (64 * (num_blocks - radius) // num_blocks)
            <= _TARGET_BUCKET_ROWS
        ):
            break
    boundaries = [64 * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [2**high - 2**low for low, high in itertools.pairwise(boundaries)]
    return [
        _to_signed_int64(sum(subset))
        for subset in itertools.combinations(block_masks, num_blocks - radius)
    ]


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Extend ``mask`` into more selective masks.

    Any two fingerprints within ``radius`` that match under ``mask`` match under at least one.
    """
    unused_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [
        _to_signed_int64(mask | sum(unused_bits[block :: radius + 1]))
        for block in range(radius + 1)
    ]


def _rebucket(keyed: DataFrame, masks: Column) -> DataFrame:
    """Split each ``bucket`` into sub-buckets under each mask, keeping its id as ``parent``.

    Bucket ids are hashes: a collision only costs some extra comparisons.
    """
    exploded = keyed.withColumn("mask", explode(masks.cast("array<long>")))
    bucket = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return exploded.withColumns({"parent": col("bucket"), "bucket": bucket})


def _split_into_tiles(
    keyed: DataFrame, masks: list[int], radius: int, slice_rows: int
) -> DataFrame:
    """Split buckets into bounded-size tiles so any two members within ``radius`` share a tile."""
    bucket_sizes = keyed.groupBy("bucket").count()
    oversized = materialize(
        bucket_sizes.where(col("count") > 2 * slice_rows), "crowded-buckets"
    )
    split_candidates = oversized.where(col("count") > 2 * (radius + 1) * slice_rows)
    if split_candidates.isEmpty():
        return _sliced(keyed, oversized, slice_rows)

    refined_masks = {mask: _refine_mask(mask, radius) for mask in masks}
    mask_lookup = map_from_arrays(
        lit(list(refined_masks)), lit(list(refined_masks.values()))
    )
    sub_buckets = _rebucket(
        keyed.join(split_candidates, "bucket", "left_semi"), mask_lookup[col("mask")]
    )
    pair_count = F.pow("count", 2)
    split_costs = (
        sub_buckets.groupBy("parent", "bucket")
        .count()
        .groupBy("parent")
        .agg(F.sum(pair_count))
    )
    to_split = split_candidates.join(
        split_costs.toDF("bucket", "pairs"), "bucket"
    ).where(2 * col("pairs") < pair_count)
    to_split = materialize(to_split.select("bucket"), "redealt-buckets")
    tiles = _sliced(keyed.join(to_split, "bucket", "left_anti"), oversized, slice_rows)
    rebucketed = materialize(
        sub_buckets.join(to_split.toDF("parent"), "parent"), "buckets"
    )
    return tiles.union(
        _split_into_tiles(
            rebucketed, sum(refined_masks.values(), []), radius, slice_rows
        )
    )


def _sliced(keyed: DataFrame, crowded: DataFrame, slice_rows: int) -> DataFrame:
    """Build one ``tile`` per pair of slices in a bucket. Buckets not in ``crowded`` get two slices."""
    with_counts = keyed.join(crowded, "bucket", "left")
    num_slices = coalesce(ceil(col("count") / slice_rows), lit(2))
    slice_id = pmod(xxhash64("fingerprint"), num_slices)
    other_slice_id = (slice_id + col("ahead")) % num_slices
    tile = xxhash64(
        "bucket", least(slice_id, other_slice_id), greatest(slice_id, other_slice_id)
    )
    exploded = with_counts.withColumn(
        "ahead", explode(sequence(lit(1), num_slices - 1))
    )
    return exploded.select(tile.alias("tile"), "fingerprint")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches into (tiles, fingerprints) arrays aligned to tile boundaries."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(rows[0], rows[0, -1])
        pending = rows[:, last_tile_start:]
        yield rows[:, :last_tile_start]
    yield pending


def _find_component_roots(
    size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run union-find on ``pairs``, mapping each index below ``size`` to its component's minimum."""
    roots = np.arange(size)
    for left, right in pairs:
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, slice_rows: int = 2048
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same components as all pairs within ``radius``.

    ``fingerprints`` must have one row per distinct ``fingerprint``.
    """

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles, values in _rebatch_by_tile(batches):
            tile_ends = np.searchsorted(tiles, tiles, side="right")
            roots = _find_component_roots(
                len(values),
                find_pairs_within_radius(values.view(np.uint64), tile_ends, radius),
            )
            is_non_root = values != values[roots]
            yield pa.record_batch(
                {"one": values[is_non_root], "other": values[roots][is_non_root]}
            )

    masks = bucket_masks(fingerprints.count(), radius)
    root_bucket = fingerprints.withColumn("bucket", lit(0))
    tiles = _split_into_tiles(
        _rebucket(root_bucket, lit(masks)), masks, radius, slice_rows
    )
    partitioned = tiles.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "tile"
    )
    return partitioned.sortWithinPartitions("tile").mapInArrow(
        build_spanning_forest, "one long, other long"
    )


def _compute_fingerprints(
    docs: DataFrame, member_col: Column | str, shingle_size: int
) -> DataFrame:
    use_small_batches(docs.sparkSession)
    fingerprints = docs.select(
        member_col, fingerprint("text", shingle_size).alias("fingerprint")
    )
    return materialize(fingerprints, "simhash")


def _find_representatives(
    fingerprints: DataFrame, member_col: str, radius: int
) -> DataFrame:
    """Map each distinct fingerprint (``known``) to its group's minimum ``member_col`` (``leader``)."""
    if not 0 <= radius < 32:
        raise ValueError("radius must be from 0 to 31")
    vertices = fingerprints.groupBy("fingerprint").agg(
        F.min(member_col).alias("lowest")
    )
    vertices = materialize(vertices, "fingerprints")
    edges = find_near_duplicate_edges(vertices.select("fingerprint"), radius)
    with_roots = vertices.join(
        connected_components(edges, "one", "other"),
        col("fingerprint") == col("id"),
        "left",
    ).withColumn("root", coalesce("component", "fingerprint"))
    representatives = with_roots.groupBy(col("root").alias("group")).agg(
        F.min("lowest").alias("leader")
    )
    with_representatives = with_roots.join(
        representatives, skew_join_condition("root", "group")
    )
    return with_representatives.select(col("fingerprint").alias("known"), "leader")


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is
    the lowest id in the document's connected component, or null if all its ids are null. Null and
    empty texts share the fingerprint 0, which is matched like any other. Duplicate rows are
    preserved, and a shared id does not connect rows. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, "doc_id", shingle_size)
    grouped = fingerprints.join(
        _find_representatives(fingerprints, "doc_id", radius),
        skew_join_condition("fingerprint", "known"),
    )
    return grouped.select("doc_id", "fingerprint", col("leader").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one full row per group from ``near_duplicate_groups``.

    The row with the lowest id is kept, with nulls last. Ties are broken by row content, so the
    result does not depend on input order.
    """
    dedup_key = concat_ws(" ", xxhash64("text"), "doc_id")
    member_col = make_struct(
        no_id=isnull("doc_id"), doc_id=col("doc_id"), key=dedup_key
    ).alias("member")
    representatives = _find_representatives(
        _compute_fingerprints(docs, member_col, shingle_size), "member", radius
    )
    tiebreaker = col("row").dropFields("text").cast("string")
    deduplicated = first_per_key(
        nest_columns(docs, key=dedup_key), ["key"], [tiebreaker]
    )
    return unnest_columns(
        deduplicated.join(
            representatives.select("leader.key").distinct(), "key", "left_semi"
        )
    )
