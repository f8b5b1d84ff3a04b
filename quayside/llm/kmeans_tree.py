"""Approximate nearest neighbour search with a hierarchical k-means tree (Muja and Lowe, 2009).

The tree is fitted on a bounded sample and broadcast, and every row is assigned to a leaf. A query
traverses the tree in best-bin-first order and is compared only with rows in the leaves it probes. The
number of leaves to probe depends entirely on the data, so it is calibrated against an exact search.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import vectors
from quayside.llm.vectors import CellLayout, as_matrix, find_nearest_centroids
from quayside.llm.workers import map_batches
from quayside.workspace import stage_table

# A node is split only if it holds more than this many sample points.
MIN_POINTS_TO_SPLIT = 8
WIDENING_FACTOR = 1.1


class EuclideanDistance:
    """Euclidean (L2) distance metric."""

    sql_type = "double"

    def rough(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return vectors.pairwise_squared_distances(queries, rows)

    def exact(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(vectors.squared_norms(queries - rows))


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree where node i has centroid ``centres[i]`` and child nodes ``children[i]``. Node 0 is the root."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        branching: int,
        max_leaf_points: float,
        rng: np.random.Generator,
    ) -> KMeansTree:
        """Split nodes with k-means until each has at most ``max_leaf_points`` points, or only identical ones."""
        centroids, children, stack = (
            [np.zeros(points.shape[1])],
            [range(0)],
            [(0, points)],
        )
        while stack:
            node, node_points = stack.pop()
            if len(node_points) <= max(max_leaf_points, MIN_POINTS_TO_SPLIT):
                continue
            child_centroids = vectors.k_means(
                node_points,
                min(branching, math.ceil(len(node_points) / max(max_leaf_points, 1))),
                rng,
            )
            labels = find_nearest_centroids(node_points, child_centroids)
            if labels.min() < labels.max():
                children[node] = range(
                    len(centroids), len(centroids) + len(child_centroids)
                )
                stack += [
                    (child, node_points[labels == label])
                    for label, child in enumerate(children[node])
                ]
                centroids += list(child_centroids)
                children += [range(0)] * len(child_centroids)
        return cls(np.array(centroids), children)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by descending to the nearest child at every level."""
        leaves = np.zeros(len(points), np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if children := self.children[node]:
                leaves[indices] = children.start + find_nearest_centroids(
                    points[indices], self.centres[children]
                )
                stack += [
                    (child, indices[leaves[indices] == child])
                    for child in np.unique(leaves[indices])
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, resuming from the nearest unexplored branch after each descent."""
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            while children := self.children[node]:
                distances = vectors.squared_norms(
                    self.centres[children.start : children.stop] - query
                )
                (_, node), *siblings = sorted(zip(distances.tolist(), children))
                for branch in siblings:
                    heapq.heappush(heap, branch)
            yield node


@dataclass(frozen=True)
class Calibration:
    """The number of ``leaves`` to probe and the ``recall`` it achieved on the sampled queries."""

    leaves: int
    recall: float


@dataclass(frozen=True)
class TreeIndex:
    """A fitted tree, the indexed rows (``members``, with their leaf in ``cell``), and row counts by node (``sizes``)."""

    tree: KMeansTree
    members: DataFrame
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        branching: int = 32,
        leaf_rows: int = 64,
        max_sample_values: int = 1 << 21,
        seed: int = 0,
    ) -> TreeIndex:
        """Index all ``(vec_id, vector)`` rows, fitting the tree on a sample of up to ``max_sample_values`` components."""
        n_rows, dimensions = rows.agg(
            F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
        ).first()
        sample = vectors.sample_rows(
            rows, n_rows, max(1, max_sample_values // dimensions), seed
        )
        points = as_matrix(sample["vector"], dimensions)
        max_leaf_points = leaf_rows * len(sample) / max(n_rows, 1)
        tree = KMeansTree.fit(
            points, branching, max_leaf_points, np.random.default_rng(seed)
        )
        broadcast_tree = rows.sparkSession.sparkContext.broadcast(tree)

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = broadcast_tree.value.leaves_of(
                    as_matrix(batch["vector"], dimensions)
                )
                yield batch.append_column("cell", pa.array(leaves))

        assigned_rows = map_batches(
            rows, assign_leaves, "vec_id long, vector array<double>, cell long"
        )
        members = stage_table(
            assigned_rows.select("*", vectors.unique_row_hash()), "tree-index"
        )
        return cls(
            tree, members, vectors.count_rows_per_cell(members, len(tree.centres))
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, max_queries: int = 256
    ) -> Calibration:
        """Increase the number of probed leaves until measured recall is two standard errors above ``recall``.

        Recall is measured on a sample of up to ``max_queries`` queries.
        """
        sample = vectors.sample_rows(queries, queries.count(), max_queries, seed=0)
        points = as_matrix(sample["vector"], self.tree.centres.shape[1])
        ground_truth = (
            self._exact_search(sample, k)
            .groupBy("query_id")
            .agg(F.collect_list("cell"))
        )
        true_leaves = dict(ground_truth.collect())
        true_leaf_ranks = []
        for query_id, point in zip(sample["vec_id"].to_pylist(), points):
            if query_id in true_leaves:
                rank_by_leaf = {
                    leaf: rank
                    for rank, leaf in enumerate(
                        _iter_non_empty_leaves(self.tree, self.sizes, point), 1
                    )
                }
                true_leaf_ranks.append(
                    np.array([rank_by_leaf[leaf] for leaf in true_leaves[query_id]])
                )

        n_leaves = 1
        while True:
            recalls = np.array(
                [(ranks <= n_leaves).mean() for ranks in true_leaf_ranks] or [1.0]
            )
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
                recall, 1
            ):
                return Calibration(n_leaves, float(recalls.mean()))
            n_leaves = math.ceil(n_leaves * WIDENING_FACTOR)

    def search(self, queries: DataFrame, k: int, n_leaves: int) -> DataFrame:
        """Find the ``k`` nearest rows in each query's first ``n_leaves`` leaves, probing more if they hold too few rows."""
        dimensions = self.tree.centres.shape[1]
        layout = CellLayout.of(queries.sparkSession, self.sizes, dimensions)
        broadcast_index = queries.sparkSession.sparkContext.broadcast(
            (self.tree, self.sizes, layout)
        )

        def assign_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            *_, layout = broadcast_index.value
            for batch in batches:
                blocks = layout.block_of(
                    batch["cell"].to_numpy(), batch["lot"].to_numpy()
                )
                yield batch.drop_columns("lot").append_column("block", pa.array(blocks))

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tree, sizes, layout = broadcast_index.value
            values_per_query = n_leaves * dimensions
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in vectors.iter_row_slices(len(batch), values_per_query)
            ):
                query_leaves = [
                    _select_leaves(tree, sizes, point, n_leaves, k + 1)
                    for point in as_matrix(chunk["vector"], dimensions)
                ]
                yield layout.route(
                    chunk,
                    np.repeat(np.arange(len(chunk)), list(map(len, query_leaves))),
                    np.concatenate(query_leaves),
                )

        members = map_batches(
            self.members,
            assign_blocks,
            "vec_id long, vector array<double>, cell long, block long",
        )
        routed_queries = map_batches(
            queries,
            route_queries,
            "vec_id long, vector array<double>, block long, cells array<long>",
        )
        return vectors.search_blocks(members, routed_queries, EuclideanDistance(), k)

    def _exact_search(self, sample: pa.Table, k: int) -> DataFrame:
        broadcast_queries = self.members.sparkSession.sparkContext.broadcast(
            sample.combine_chunks().to_batches()
        )

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                for queries in broadcast_queries.value:
                    yield from vectors.find_top_k_matches(
                        queries, rows, EuclideanDistance(), k
                    )

        return vectors.rank_matches(
            map_batches(
                self.members, search_batches, vectors.match_schema(EuclideanDistance())
            ),
            k,
        )


def approximate_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find each query's ``k`` approximate nearest neighbours by Euclidean distance.

    Returns ``(query_id, rank, vec_id, score, leaves_visited, calibrated_recall)``. Ties are broken by
    the smaller id, and a query never matches a row with its own id. Rows with a null id are excluded, as
    are vectors that are null, all zero, or contain null or non-finite components. Shorter vectors are
    zero-padded. Duplicate rows remain separate candidates, but queries are deduplicated. Empty input
    returns no rows. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_non_zero = F.exists("vector", lambda value: value != 0)
    rows, queries = (
        vectors.select_valid_vectors(df, id_col, vector_col).filter(is_non_zero)
        for df in (rows, queries)
    )
    index, queries = TreeIndex.build(rows), stage_table(
        vectors.deduplicate_queries(queries), "queries"
    )
    calibration = index.calibrate(queries, k, recall)
    return index.search(queries, k, calibration.leaves).select(
        "query_id",
        "rank",
        "vec_id",
        F.col("cost").alias("score"),
        F.lit(calibration.leaves).alias("leaves_visited"),
        F.lit(calibration.recall).alias("calibrated_recall"),
    )


def _iter_non_empty_leaves(
    tree: KMeansTree, sizes: np.ndarray, query: np.ndarray
) -> Iterator[int]:
    return (leaf for leaf in tree.best_bins(query) if sizes[leaf])


def _select_leaves(
    tree: KMeansTree, sizes: np.ndarray, query: np.ndarray, min_leaves: int, rows: int
) -> np.ndarray:
    """Select leaves in best-bin-first order until there are at least ``min_leaves``, holding at least ``rows`` rows."""
    selected = []
    for leaf in _iter_non_empty_leaves(tree, sizes, query):
        selected.append(leaf)
        rows -= sizes[leaf]
        if len(selected) >= min_leaves and rows <= 0:
            break
    return np.array(selected, np.int64)
