"""Shared vector search utilities: vector validation, k-means, and memory-bounded search of selected cells.

A search partitions rows into *cells* and selects the cells each query must probe. ``CellLayout`` arranges
the cells contiguously and splits them into blocks, which merges small cells and splits skewed ones. A task
holds one block in memory and streams through the queries that probe it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    bounds_to_row_indices,
    run_bounds,
)
from quayside.llm.columns import long_id_column
from quayside.llm.workers import map_batches
from quayside.operators.columns import quoted
from quayside.session import get_shuffle_partitions

MIN_BLOCK_ROWS, MAX_BLOCK_VALUES = 256, 1 << 21
# Upper bound on the number of elements in any matrix within a task.
MAX_MATRIX_ELEMENTS = 1 << 21
# Well above the rounding error of a double-precision matrix product, relative to the magnitude of its terms.
ROUNDING_TOLERANCE = 1e-11


class DistanceMetric(Protocol):
    """A cost function between vectors, where a lower cost means a nearer neighbour."""

    sql_type: str

    def rough(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return a query-by-row matrix that ranks rows in the same order as the exact cost, up to rounding error."""

    def exact(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the exact cost between each query and the row at the same index."""


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``(vec_id, vector)`` in double precision for rows with a non-null id and only finite components."""
    vectors = df.select(
        long_id_column(id_col).alias("vec_id"),
        F.col(quoted(vector_col)).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    return vectors.filter(F.isnotnull("vec_id") & is_finite)


def deduplicate_queries(queries: DataFrame) -> DataFrame:
    """Deduplicate queries by id, keeping the lexicographically smallest vector."""
    return queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def sample_rows(vectors: DataFrame, row_count: int, limit: int, seed: int) -> pa.Table:
    """Collect at most ``limit`` of ``row_count`` rows, sampled by hash so the result is independent of partitioning."""
    row_hash = F.xxhash64(F.lit(seed), "vec_id", "vector")
    return (
        vectors.filter(F.pmod(row_hash, max(row_count, 1)) < 2 * limit)
        .orderBy(row_hash)
        .limit(limit)
        .toArrow()
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``dimensions``."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix[:, :dimensions]


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each point."""
    return np.einsum("ij,ij->i", points, points)


def pairwise_squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute all squared Euclidean distances between ``points`` and ``others`` with one matrix product."""
    return np.maximum(
        squared_norms(points)[:, None]
        + squared_norms(others)
        - 2 * (points @ others.T),
        0,
    )


def iter_row_slices(rows: int, width: int) -> Iterator[slice]:
    """Yield row slices sized to keep a matrix with ``width`` columns within ``MAX_MATRIX_ELEMENTS``."""
    step = max(1, MAX_MATRIX_ELEMENTS // max(1, width))
    return (slice(start, start + step) for start in range(0, rows, step))


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    nearest = np.zeros(len(points), np.int64)
    for chunk in iter_row_slices(len(points), len(centroids)):
        nearest[chunk] = pairwise_squared_distances(points[chunk], centroids).argmin(
            axis=1
        )
    return nearest


def k_means(
    points: np.ndarray, k: int, rng: np.random.Generator, iterations: int = 10
) -> np.ndarray:
    """Fit up to ``k`` centroids with Lloyd's algorithm, dropping empty clusters."""
    centroids = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(iterations):
        assignments = find_nearest_centroids(points, centroids)
        order = np.argsort(assignments, kind="stable")
        cluster_bounds = run_bounds(assignments[order])
        centroids = (
            np.add.reduceat(points[order], cluster_bounds[:-1])
            / np.diff(cluster_bounds)[:, None]
        )
    return centroids


def count_rows_per_cell(df: DataFrame, num_cells: int) -> np.ndarray:
    """Return the number of rows in each ``cell``."""
    sizes = np.zeros(num_cells, np.int64)
    cell_counts = df.groupBy("cell").count().toArrow()
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return sizes


@dataclass(frozen=True)
class CellLayout:
    """A mapping of cells to blocks of ``block_rows`` rows. Cell i spans row offsets ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    block_rows: int

    @classmethod
    def of(
        cls, spark: SparkSession, cell_sizes: np.ndarray, dimensions: int
    ) -> CellLayout:
        """Build a layout whose blocks fit in a task and, given enough rows, use every shuffle partition."""
        rows_per_partition = -(-int(cell_sizes.sum()) // get_shuffle_partitions(spark))
        return cls(
            lengths_to_bounds(cell_sizes),
            max(
                MIN_BLOCK_ROWS,
                min(rows_per_partition, MAX_BLOCK_VALUES // max(1, dimensions)),
            ),
        )

    @property
    def blocks(self) -> int:
        """The number of blocks."""
        return int(-(-self.bounds[-1] // self.block_rows))

    def block_of(self, cells: np.ndarray, row_hashes: np.ndarray) -> np.ndarray:
        """Return each row's block, using its hash to choose an offset within its cell."""
        return (
            self.bounds[cells] + row_hashes % np.diff(self.bounds)[cells]
        ) // self.block_rows

    def blocks_of(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(indices into cells, blocks)`` for every block that overlaps one of the non-empty ``cells``."""
        first = self.bounds[cells] // self.block_rows
        last = (self.bounds[cells + 1] - 1) // self.block_rows
        return np.repeat(np.arange(len(cells)), last - first + 1), concat_ranges(
            first, last - first + 1
        )

    def route(
        self, queries: pa.RecordBatch, query_idx: np.ndarray, cells: np.ndarray
    ) -> pa.RecordBatch:
        """Convert (query index, cell) pairs to one row per query and ``block``, listing the ``cells`` to probe."""
        pair_idx, blocks = self.blocks_of(cells)
        order = np.lexsort((blocks, query_idx[pair_idx]))
        pair_idx, blocks = pair_idx[order], blocks[order]
        probe_bounds = run_bounds(query_idx[pair_idx], blocks)
        routed = queries.take(query_idx[pair_idx[probe_bounds[:-1]]]).append_column(
            "block", pa.array(blocks[probe_bounds[:-1]])
        )
        return routed.append_column(
            "cells", pa.ListArray.from_arrays(probe_bounds, cells[pair_idx])
        )


def unique_row_hash() -> Column:
    """Return a hash that differs even between duplicate rows. It is stable only once the table is materialised."""
    return F.xxhash64(F.monotonically_increasing_id()).alias("lot")


def search_blocks(
    candidates: DataFrame, probes: DataFrame, metric: DistanceMetric, k: int
) -> DataFrame:
    """Return each query's top ``k`` matches in the cells it probes, ranked by ``rank_matches``.

    Both inputs have ``vec_id``, ``vector`` and ``block``. Candidates also have a ``cell``, probes a list of ``cells``.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_block, buffered_rows = None, None
        for (block, is_probe), runs in groupby(_runs(batches), lambda run: run[0]):
            if not is_probe:
                buffered_block = block
                buffered_rows = pa.concat_batches([rows for _, rows in runs])
            elif block == buffered_block:
                for _, queries in runs:
                    yield from find_top_k_matches(queries, buffered_rows, metric, k)

    combined = candidates.unionByName(probes, allowMissingColumns=True).repartition(
        "block"
    )
    matches = map_batches(
        combined.sortWithinPartitions("block", F.asc_nulls_last("cell")),
        search_partition,
        match_schema(metric),
    )
    return rank_matches(matches, k)


def match_schema(metric: DistanceMetric) -> str:
    """Return the output schema of ``find_top_k_matches``."""
    return f"query_id long, vec_id long, cell long, cost {metric.sql_type}"


def find_top_k_matches(
    queries: pa.RecordBatch, rows: pa.RecordBatch, metric: DistanceMetric, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` rows, excluding rows with the query's own id.

    If ``queries`` has a ``cells`` column, only those cells are searched and ``rows`` must be sorted by cell.
    """
    dimensions = max(
        batch["vector"].value_lengths().to_numpy().max(initial=0)
        for batch in (queries, rows)
    )
    points = as_matrix(rows["vector"], dimensions)
    row_ids = rows["vec_id"].to_numpy()
    cells = rows["cell"].to_numpy()
    for chunk in iter_row_slices(len(queries) if len(rows) else 0, len(rows)):
        query_vectors, query_ids = (
            as_matrix(queries["vector"][chunk], dimensions),
            queries["vec_id"][chunk].to_numpy(),
        )
        if "cells" in queries.schema.names:
            approx_costs = _approximate_costs_in_cells(
                query_vectors, queries["cells"][chunk], points, cells, metric
            )
        else:
            approx_costs = metric.rough(query_vectors, points)
        approx_costs[query_ids[:, None] == row_ids] = np.inf

        # Also compute exact costs for rows that rounding error may have pushed out of the top k.
        kth = min(k, len(rows)) - 1
        threshold = np.partition(approx_costs, kth)[:, kth] + ROUNDING_TOLERANCE * (
            squared_norms(query_vectors) + squared_norms(points).max()
        )
        query_idx, row_idx = np.nonzero(
            (approx_costs <= threshold[:, None]) & (approx_costs < np.inf)
        )
        if len(query_idx):
            pair_slices = iter_row_slices(len(query_idx), dimensions)
            costs = np.concatenate(
                [
                    metric.exact(
                        query_vectors[query_idx[pairs]], points[row_idx[pairs]]
                    )
                    for pairs in pair_slices
                ]
            )
            order = np.lexsort((row_ids[row_idx], costs, query_idx))
            top_k = order[concat_ranges(0, np.diff(run_bounds(query_idx))) < k]
            columns = [
                query_ids[query_idx[top_k]],
                row_ids[row_idx[top_k]],
                cells[row_idx[top_k]],
                costs[top_k],
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "cell", "cost"])


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` lowest-cost matches with their ``rank``, breaking ties by the smaller id."""
    window = Window.partitionBy("query_id").orderBy("cost", "vec_id")
    return matches.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _approximate_costs_in_cells(
    queries: np.ndarray,
    cells_per_query: pa.ListArray,
    points: np.ndarray,
    cells: np.ndarray,
    metric: DistanceMetric,
) -> np.ndarray:
    cell_bounds = run_bounds(cells)
    query_idx = bounds_to_row_indices(
        lengths_to_bounds(cells_per_query.value_lengths().to_numpy())
    )
    probed_cells = cells_per_query.flatten().to_numpy()
    approx_costs = np.full((len(queries), len(points)), np.inf)
    for start, end in pairwise(cell_bounds):
        if len(cell_query_idx := query_idx[probed_cells == cells[start]]):
            approx_costs[cell_query_idx, start:end] = metric.rough(
                queries[cell_query_idx], points[start:end]
            )
    return approx_costs


def _runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Yield ``((block, is_probe), rows)`` for each contiguous run of a block's candidates or probes."""
    for batch in batches:
        blocks = batch["block"].to_numpy()
        is_probe = batch["cell"].is_null().to_numpy(zero_copy_only=False)
        for start, end in pairwise(run_bounds(blocks, is_probe)):
            yield (blocks[start], is_probe[start]), batch[start:end]
