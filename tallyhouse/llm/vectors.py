"""Conversion of Arrow batches to vectors, and exact top-k search within a block."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

HITS_SCHEMA = "query_id long, vec_id long, score double, leaf int"

_QUERIES_PER_BLOCK = 128


def as_matrix(lists: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack numeric lists into a float64 matrix, padding short rows with zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    matrix = np.zeros((len(lists), dim))
    matrix[np.arange(dim) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten()
    return matrix


class Vectors(NamedTuple):
    """A batch of vectors and their ids."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table, dim: int) -> "Vectors":
        return cls(np.asarray(batch["id"]), as_matrix(batch["vector"], dim))


def iter_query_blocks(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[pa.RecordBatch | pa.Table]:
    """Yield query blocks small enough that their score matrix against a batch fits in memory."""
    return (
        batch.slice(i, _QUERIES_PER_BLOCK)
        for i in range(0, len(batch), _QUERIES_PER_BLOCK)
    )


def top_k_hits(
    queries: Vectors,
    corpus: Vectors,
    leaves: np.ndarray,
    approx_scores: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` hits in ``corpus`` as ``HITS_SCHEMA``, excluding self-matches.

    ``approx_scores`` holds the matrix product, with -inf for pairs that were not compared. Its
    rounding error depends on the block shape, so candidates in or near the top ``k`` are rescored
    with a fixed summation order. This gives identical vectors identical scores in every task.
    """
    approx_scores[queries.ids[:, None] == corpus.ids] = -np.inf
    kth_idx = max(approx_scores.shape[1] - k, 0)
    kth_scores = np.partition(approx_scores, kth_idx, axis=1)[:, kth_idx]
    score_bound = np.abs(queries.matrix).sum(axis=1) * np.abs(corpus.matrix).max()
    tolerance = 4 * np.finfo(float).eps * queries.matrix.shape[1] * score_bound
    query_idx, corpus_idx = np.nonzero(
        (approx_scores >= (kth_scores - tolerance)[:, None]) & (approx_scores > -np.inf)
    )
    scores = np.zeros(len(query_idx))
    for query_col, corpus_col in zip(queries.matrix.T, corpus.matrix.T, strict=True):
        scores += query_col[query_idx] * corpus_col[corpus_idx]
    ranked = np.lexsort((corpus.ids[corpus_idx], -scores, query_idx))
    top_k = ranked[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    return pa.record_batch(
        {
            "query_id": queries.ids[query_idx[top_k]],
            "vec_id": corpus.ids[corpus_idx[top_k]],
            "score": scores[top_k],
            "leaf": leaves[corpus_idx[top_k]],
        }
    )
