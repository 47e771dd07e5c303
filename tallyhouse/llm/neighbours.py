"""Approximate maximum inner product search with calibrated recall.

A k-means tree is fitted on a bounded sample, and every vector is assigned to one of its leaves.
Exact neighbours are computed by brute force for a sample of the queries, and the number of leaves
probed per query is increased until that sample reaches the target recall. Every query is then
routed to the cells that contain its leaves. Each cell holds a bounded number of vectors and
queries, so large or frequently probed leaves are split across tasks. Redundant duplicate vectors
are pruned first.
"""

import itertools
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.llm.columns import bounded_sample
from tallyhouse.llm.kmeans_tree import KMeansTree
from tallyhouse.llm.vectors import (
    HITS_SCHEMA,
    Vectors,
    as_matrix,
    top_k_hits,
    iter_query_blocks,
)
from tallyhouse.llm.workers import broadcast
from tallyhouse.operators.dedupe import first_per_key, top_n_per_key
from tallyhouse.operators.reshape import union_all
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

# Cell size limits. These do not affect the result.
CELL_VECTORS = 2**15
CELL_COMPONENTS = 2**23
CELL_QUERIES = 50_000
_MIN_CELL_SIZE = 1024

_PROBE_GROWTH_FACTOR = 1.1


def filter_valid_vectors(rows: DataFrame, key: str, vector_col: str) -> DataFrame:
    """Return the ``id`` and ``vector`` of the rows that are valid for search.

    Drops rows with a null id, and vectors that are null, all zero, or have a null or non-finite
    component. Rows are deduplicated by id, keeping the vector that sorts first.

    Single-precision vectors are stored and shuffled as is. All arithmetic uses double precision.
    """
    typed = rows.select(
        col(key).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    if dict(typed.dtypes)["vector"] != "array<float>":
        typed = typed.withColumn("vector", col("vector").cast("array<double>"))
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    return materialize(
        first_per_key(typed.where(is_valid), ["id"], ["vector"]), "vectors"
    )


@dataclass(frozen=True)
class ProbeCalibration:
    """The number of leaves to probe per query (``visits``) and the resulting sample ``recall``.

    ``visited`` holds the leaves probed by each sampled query and is used to estimate query load.
    """

    visits: int
    recall: float
    visited: np.ndarray


def _top_k_per_query(hits: DataFrame, count: int) -> DataFrame:
    return top_n_per_key(hits, ["query_id"], [desc("score"), "vec_id"], count, "rank")


def _search_cell(
    candidates: pa.Table, queries: pa.RecordBatch, width: int, count: int
) -> Iterator:
    """Score each query against its probed leaves in ``candidates``, which must be sorted by leaf."""
    vectors = Vectors.of(candidates, width)
    leaves = np.asarray(candidates["leaf"])
    unique_leaves, starts = np.unique(leaves, return_index=True)
    spans = list(zip(unique_leaves, starts, [*starts[1:], len(leaves)], strict=True))
    for block in iter_query_blocks(queries):
        query_vectors = Vectors.of(block, width)
        probed_leaves = block["leaves"].flatten().to_numpy()
        query_indices = np.repeat(
            np.arange(len(block)), block["leaves"].value_lengths()
        )
        approx_scores = np.full((len(block), len(leaves)), -np.inf)
        for leaf, start, end in spans:
            leaf_queries = query_indices[probed_leaves == leaf]
            approx_scores[leaf_queries, start:end] = (
                query_vectors.matrix[leaf_queries] @ vectors.matrix[start:end].T
            )
        yield top_k_hits(query_vectors, vectors, leaves, approx_scores, count)


def _split_batches_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Split sorted batches at cell boundaries and between each cell's vectors and queries."""
    for batch in batches:
        run_keys = 2 * batch["cell"].to_numpy() + np.asarray(batch["leaf"].is_null())
        starts = np.flatnonzero(np.diff(run_keys, prepend=-1))
        for start, end in itertools.pairwise([*starts, len(batch)]):
            yield *divmod(run_keys[start], 2), batch[start:end]


def _replicate_to_cells(
    candidates: DataFrame, routed_queries: DataFrame, layout: pa.Table
) -> DataFrame:
    """Replicate each vector across a row of its group's grid, and each query down a column."""
    grids = routed_queries.sparkSession.createDataFrame(layout)
    grids = F.broadcast(grids.withColumnRenamed("leaf", "at"))

    def hash_bucket(count_col: str) -> Column:
        return pmod(xxhash64("id"), count_col)

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    candidates = candidates.join(grids, col("leaf") == col("at"))
    candidates = candidates.withColumn("part", hash_bucket("parts")).withColumn(
        "block", explode_buckets("blocks")
    )
    queries = routed_queries.join(grids, col("leaves")[0] == col("at"))
    queries = queries.withColumn("part", explode_buckets("parts")).withColumn(
        "block", hash_bucket("blocks")
    )
    cell = col("first_cell") + col("part") * col("blocks") + col("block")
    combined = candidates.unionByName(queries, allowMissingColumns=True)
    return combined.select(cell.alias("cell"), "id", "vector", "leaf", "leaves")


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree and the indexed vectors, with columns ``id``, ``vector`` and ``leaf``."""

    tree: Broadcast[KMeansTree]
    filed: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 2**16,
        branching: int = 16,
        leaf_rows: int = 64,
        seed: int = 0,
    ) -> "TreeIndex":
        """Index the output of ``filter_valid_vectors``. Shorter vectors are treated as zero-padded.

        Args:
            sample_rows: the maximum number of vectors used to fit the tree, which bounds its size.
            leaf_rows: the maximum number of sampled vectors per leaf.
        """
        width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
        sample = bounded_sample(vectors, "id", sample_rows, seed).toArrow()
        points = (
            as_matrix(sample["vector"], width) if len(sample) else np.zeros((1, width))
        )
        tree = broadcast(
            vectors.sparkSession, KMeansTree.fit(points, branching, leaf_rows, seed)
        )

        @arrow_udf("int")
        def assign_leaf(batch: pa.Array) -> pa.Array:
            return pa.array(tree.value.leaves_of(as_matrix(batch, width)))

        return cls(
            tree,
            materialize(
                vectors.withColumn("leaf", assign_leaf("vector")), "vector-index"
            ),
        )

    def calibrate(
        self,
        queries: DataFrame,
        count: int,
        recall: float = 0.95,
        sample_rows: int = 256,
        seed: int = 0,
    ) -> ProbeCalibration:
        """Probe more leaves until sample recall minus two standard errors reaches ``recall``."""
        tree = self.tree.value
        sample = bounded_sample(
            self._cut_to_width(queries), "id", sample_rows, seed
        ).toArrow()
        sample = sample.sort_by("id")
        num_leaves = len(tree.leaves)
        query_vectors = Vectors.of(sample, tree.width)
        probe_orders = np.array(
            [list(tree.best_bins(query)) for query in query_vectors.matrix], int
        )
        probe_orders = probe_orders.reshape(len(sample), num_leaves)
        leaf_ranks = np.zeros((len(sample), len(tree.children)), int)
        np.put_along_axis(leaf_ranks, probe_orders, np.arange(num_leaves), axis=1)

        ground_truth = self._brute_force(sample, count).toArrow()
        if not len(ground_truth):
            return ProbeCalibration(num_leaves, 1.0, probe_orders)
        query_indices = np.searchsorted(
            query_vectors.ids, np.asarray(ground_truth["query_id"])
        )
        probe_ranks = leaf_ranks[query_indices, np.asarray(ground_truth["leaf"])]
        _, query_indices, neighbour_counts = np.unique(
            query_indices, return_inverse=True, return_counts=True
        )
        num_probes = 1
        while True:
            recalls = (
                np.bincount(query_indices, probe_ranks < num_probes) / neighbour_counts
            )
            margin = 2 * recalls.std() / math.sqrt(len(recalls))
            if num_probes == num_leaves or recalls.mean() - margin >= recall:
                log.info(
                    "recall is %.3f with %d of %d leaves",
                    recalls.mean(),
                    num_probes,
                    num_leaves,
                )
                return ProbeCalibration(
                    num_probes, float(recalls.mean()), probe_orders[:, :num_probes]
                )
            num_probes = min(math.ceil(num_probes * _PROBE_GROWTH_FACTOR), num_leaves)

    def search(
        self, queries: DataFrame, count: int, calibration: ProbeCalibration
    ) -> DataFrame:
        """Find the approximate top ``count`` vectors for each query from ``filter_valid_vectors``.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties go to the
        lower id. A vector with the query's own id is never returned. If the probed leaves hold too
        few vectors, more leaves are probed. The result is empty if there are no vectors or queries.
        """
        width = self.tree.value.width

        def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, runs in itertools.groupby(
                _split_batches_by_cell(batches), key=lambda run: run[0]
            ):
                vector_batches = []
                for _, is_query_batch, batch in runs:
                    if not is_query_batch:
                        vector_batches.append(batch)
                    elif vector_batches:
                        yield from _search_cell(
                            pa.Table.from_batches(vector_batches), batch, width, count
                        )

        candidates = self._contenders(count)
        sizes = dict(candidates.groupBy("leaf").count().collect())
        layout = self._layout(sizes, calibration.visited, queries.count())
        routed_queries = self._routed(
            self._cut_to_width(queries), layout, calibration.visits, count
        )
        num_partitions = get_shuffle_partitions(queries.sparkSession)
        cells = (
            _replicate_to_cells(candidates, routed_queries, layout)
            .repartitionById(num_partitions, (col("cell") % num_partitions).cast("int"))
            .sortWithinPartitions("cell", asc_nulls_last("leaf"))
        )
        top_hits = _top_k_per_query(cells.mapInArrow(search_cells, HITS_SCHEMA), count)
        return top_hits.select("query_id", "rank", "vec_id", "score")

    def _cut_to_width(self, queries: DataFrame) -> DataFrame:
        return queries.select(
            "id", F.slice("vector", 1, self.tree.value.width).alias("vector")
        )

    def _contenders(self, count: int) -> DataFrame:
        """Return the indexed vectors, excluding duplicates that cannot rank in any top ``count``.

        Identical vectors tie, and ties go to the lower id. Only the first ``count + 1`` duplicates
        are therefore needed, with the extra one in case the query itself is among them.
        """
        hashed = self.filed.withColumn("hash", xxhash64("vector"))
        frequent_hashes = hashed.groupBy("hash").count().where(col("count") > count + 1)
        frequent_hashes = materialize(frequent_hashes.select("hash"), "common-vectors")
        if frequent_hashes.isEmpty():
            return self.filed
        duplicates = hashed.join(frequent_hashes, "hash", "left_semi")
        top_duplicates = top_n_per_key(
            duplicates, ["leaf", "hash", "vector"], ["id"], count + 1
        )
        infrequent_vectors = hashed.join(frequent_hashes, "hash", "left_anti")
        return union_all([infrequent_vectors, top_duplicates]).select(
            *self.filed.columns
        )

    def _brute_force(self, sample: pa.Table, count: int) -> DataFrame:
        width = self.tree.value.width

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = Vectors.of(batch, width)
                leaves = batch["leaf"].to_numpy()
                for block in iter_query_blocks(sample):
                    query_vectors = Vectors.of(block, width)
                    yield top_k_hits(
                        query_vectors,
                        vectors,
                        leaves,
                        query_vectors.matrix @ vectors.matrix.T,
                        count,
                    )

        return _top_k_per_query(
            self._contenders(count).mapInArrow(score_batches, HITS_SCHEMA), count
        )

    def _layout(
        self, sizes: dict[int, int], probed_leaves: np.ndarray, num_queries: int
    ) -> pa.Table:
        """Group adjacent leaves and assign each group a grid of cells.

        The grid has a row for each ``part`` of the group's vectors and a column for each ``block``
        of its expected queries. The result has one record per leaf, so the tree bounds its size.
        """
        # Every probed cell adds a copy of the query and a list of hits, so make cells as large as
        # memory and an even load across tasks allow.
        vectors_per_task = math.ceil(
            sum(sizes.values()) / get_shuffle_partitions(self.filed.sparkSession)
        )
        max_capacity = min(
            CELL_VECTORS, math.ceil(CELL_COMPONENTS / self.tree.value.width)
        )
        capacity = min(max(vectors_per_task, _MIN_CELL_SIZE), max_capacity)
        groups, remaining = [], 0
        for leaf in self.tree.value.leaves:
            if not groups or sizes.get(leaf, 0) > remaining:
                groups.append([])
                remaining = capacity
            groups[-1].append(leaf)
            remaining -= sizes.get(leaf, 0)
        rows, first_cell = [], 0
        for group in groups:
            query_fraction = np.isin(probed_leaves, group).any(axis=1).sum() / max(
                len(probed_leaves), 1
            )
            num_parts = max(
                math.ceil(sum(sizes.get(leaf, 0) for leaf in group) / capacity), 1
            )
            num_blocks = max(math.ceil(query_fraction * num_queries / CELL_QUERIES), 1)
            grid = {"first_cell": first_cell, "parts": num_parts, "blocks": num_blocks}
            rows += [
                {"leaf": leaf, "size": sizes.get(leaf, 0), **grid} for leaf in group
            ]
            first_cell += num_parts * num_blocks
        return pa.Table.from_pylist(rows)

    def _routed(
        self, queries: DataFrame, layout: pa.Table, num_probes: int, count: int
    ) -> DataFrame:
        """Return one row per query and probed group, with the ``leaves`` to probe in that group."""
        tree = self.tree
        leaf_lookup = {
            row["leaf"]: (row["first_cell"], row["size"]) for row in layout.to_pylist()
        }

        def route_query(query: np.ndarray) -> list[list[int]]:
            leaves_by_group, num_candidates = {}, 0
            for rank, leaf in enumerate(tree.value.best_bins(query)):
                if rank >= num_probes and num_candidates > count:
                    break
                group, size = leaf_lookup[leaf]
                leaves_by_group.setdefault(group, []).append(leaf)
                num_candidates += size
            return list(leaves_by_group.values())

        @arrow_udf("array<array<int>>")
        def route_batch(batch: pa.Array) -> pa.Array:
            matrix = as_matrix(batch, tree.value.width)
            return pa.array(map(route_query, matrix), pa.list_(pa.list_(pa.int32())))

        return queries.withColumn("leaves", explode(route_batch("vector")))
