"""Pack documents into training sequences using best-fit decreasing bin packing.

The method is from Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only documents
longer than the context window are split, into full windows and one remainder. Pieces are placed,
longest first, into the open window with the least remaining capacity that still fits them.

Each task packs its own partition in pools of a few thousand windows. Pools of that size need almost
no padding, avoid a shuffle, and keep documents close to their input order.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.tokens import TOKEN_DTYPE, TokenEncoder
from tallyhouse.llm.workers import broadcast, use_small_batches

_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "section",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)

# Each task's sequence ids start at its partition id times this value.
_SEQUENCES_PER_TASK = 2**33

# A pool wastes at most about one window, so a pool of this size can be flushed early cheaply.
_MIN_POOL_WINDOWS = 256

_PIECES_PER_BATCH = 1024


class _Piece(NamedTuple):
    doc_id: int | None
    section: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class WindowCapacityTree:
    """A segment tree of open windows, indexed by remaining capacity.

    Each node stores the maximum capacity in its range, so finding the best fit takes one descent.
    """

    def __init__(self, window_size: int):
        self._leaves = 1 << window_size.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room = defaultdict(list)

    def add(self, window_id: int, capacity: int) -> None:
        """Insert window ``window_id`` with ``capacity`` tokens remaining."""
        self._with_room[capacity].append(window_id)
        self._refresh(capacity)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit window for ``length``, if any, and return its id and capacity."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        window_id = self._with_room[capacity].pop()
        self._refresh(capacity)
        return window_id, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(lengths: list[int], window_size: int) -> list[tuple[int, int]]:
    """Return a window id and offset for each length, which must be from 1 to ``window_size``."""
    placements = [(0, 0)] * len(lengths)
    windows = WindowCapacityTree(window_size)
    num_windows = 0
    for idx in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        window_id, capacity = windows.take(lengths[idx]) or (num_windows, window_size)
        num_windows = max(num_windows, window_id + 1)
        placements[idx] = window_id, window_size - capacity
        windows.add(window_id, capacity - lengths[idx])
    return placements


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch], encoder: TokenEncoder, window_size: int
) -> Iterator[_Piece]:
    for batch in batches:
        metadata = zip(
            batch["doc_id"].to_pylist(), batch["section"].to_pylist(), strict=True
        )
        for (doc_id, section), ids in zip(
            metadata, encoder.encode(batch["text"]), strict=True
        ):
            num_tokens = len(ids) // TOKEN_DTYPE.itemsize
            for start in range(0, num_tokens, window_size):
                chunk = ids[
                    start
                    * TOKEN_DTYPE.itemsize : (start + window_size)
                    * TOKEN_DTYPE.itemsize
                ]
                yield _Piece(
                    doc_id,
                    section,
                    start,
                    min(window_size, num_tokens - start),
                    num_tokens,
                    chunk,
                )


def _group_into_pools(
    pieces: Iterable[_Piece], window_size: int, pool_windows: int
) -> Iterator[list[_Piece]]:
    pool, num_tokens = [], 0
    for piece in pieces:
        is_new_section = pool and piece.section != pool[-1].section
        max_windows = (
            min(pool_windows, _MIN_POOL_WINDOWS) if is_new_section else pool_windows
        )
        if num_tokens + piece.length > max_windows * window_size:
            yield pool
            pool, num_tokens = [], 0
        pool.append(piece)
        num_tokens += piece.length
    if pool:
        yield pool


def _to_record_batches(
    pool: list[_Piece], sequence_ids: np.ndarray, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    columns = dict(zip(_Piece._fields, zip(*pool, strict=True), strict=True))
    columns.update(sequence_id=sequence_ids, offset=offsets)
    for start in range(0, len(pool), _PIECES_PER_BATCH):
        batch_columns = {
            name: values[start : start + _PIECES_PER_BATCH]
            for name, values in columns.items()
        }
        yield pa.RecordBatch.from_pydict(batch_columns, _PIECE_SCHEMA)


def pack_documents(
    docs: DataFrame,
    encoder: TokenEncoder,
    window: int = 4096,
    pool_windows: int = 2048,
    section: Column | None = None,
) -> DataFrame:
    """Tokenize each ``text`` and pack its pieces into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within its document,
    ``doc_tokens``, ``sequence_id``, ``offset`` within that sequence, ``section`` and token ``ids``.
    Sequence ids are unique but not consecutive. They depend on the input partitioning, so
    materialize the pieces before grouping them.

    A null or empty text yields one piece containing only the end token. Every row is packed,
    including duplicates and rows with a null id. Pieces of equal length are placed in input order.
    Other columns are ignored, and empty input produces an empty result.

    Args:
        pool_windows: how many windows' worth of tokens a task buffers and packs together.
        section: an integer identifying the phase of training that a document belongs to. The pool
            is flushed when it changes, unless the pool is still too small to pack efficiently.
    """
    if window < 1 or pool_windows < 1:
        raise ValueError("window and pool_windows must be at least 1")
    use_small_batches(docs.sparkSession)
    # Broadcast the encoder so that its word cache is reused across tasks.
    broadcast_encoder = broadcast(docs.sparkSession, encoder)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for pool in _group_into_pools(
            _tokenize_and_split(batches, broadcast_encoder.value, window),
            window,
            pool_windows,
        ):
            window_ids, offsets = np.array(
                best_fit_decreasing([p.length for p in pool], window)
            ).T
            yield from _to_record_batches(pool, base_sequence_id + window_ids, offsets)
            base_sequence_id += window_ids.max() + 1
            pool.clear()

    texts = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8("text").alias("text"),
        lit(section).cast("long").alias("section"),
    )
    return texts.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate materialized pieces into padded training sequences.

    Returns ``sequence_id``, the ``piece_lengths`` for the attention mask, ``ids`` padded with
    ``pad_id`` to ``window`` tokens, and the earliest ``section`` among the pieces. Sorting by
    section and then by sequence id gives the training order.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.min("section").alias("section")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded = rpad(
        ids,
        window * TOKEN_DTYPE.itemsize,
        lit(np.array([pad_id], TOKEN_DTYPE).tobytes()),
    )
    lengths = col("pieces.length").alias("piece_lengths")
    return grouped.select("sequence_id", lengths, padded.alias("ids"), "section")
