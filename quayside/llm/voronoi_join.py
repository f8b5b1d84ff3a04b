"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, VLDB 2012).

Rows and queries are assigned to the cell of the nearest pivot by angle. Angles satisfy the triangle
inequality, so a row's norm and its angle to a pivot bound its inner product with any query in that
pivot's cell. Likewise, a cell's maximum angle and its range of norms bound the products of all its rows.

Each query first searches its nearest cells, where its k-th score sets a *threshold* that any better row must
reach. The query then probes only the cells that can reach its threshold, and a row is replicated only to the query
groups whose lowest threshold it can reach. Each group is searched exactly, on the original integers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import vectors
from quayside.llm.arrays import lengths_to_bounds, run_bounds
from quayside.llm.vectors import CellLayout, as_matrix, iter_row_slices, squared_norms
from quayside.llm.workers import map_batches
from quayside.session import run_concurrently
from quayside.workspace import stage_table

# Well above the rounding error of an angle, even near zero.
BOUND_TOLERANCE = 1e-6
# The inner product of two vectors with norms below this fits in 64 bits.
MAX_NORM = 2**31
INITIAL_ROWS_PER_NEIGHBOUR = 8
PROBE_COLUMNS = ["vec_id", "vector", "cells", "block"]


class NegativeInnerProduct:
    """The inner product of two integer vectors, negated so that the best match has the lowest cost."""

    sql_type = "long"

    def rough(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return -(queries @ rows.T)

    def exact(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return -np.einsum("ij,ij->i", queries.astype(np.int64), rows.astype(np.int64))


@dataclass(frozen=True)
class CellStats:
    """Per-cell statistics: row count, maximum angle to the pivot (``widest``), and minimum and maximum of a column."""

    counts: np.ndarray
    widest: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, value_col: str, num_pivots: int) -> CellStats:
        """Compute the statistics from a DataFrame with ``cell``, ``angle`` and the ``value_col`` column."""
        stats = np.zeros((4, num_pivots))
        aggregates = F.count("*"), F.max("angle"), F.min(value_col), F.max(value_col)
        for cell, *values in df.groupBy("cell").agg(*aggregates).collect():
            stats[:, cell] = values
        return cls(stats[0].astype(np.int64), *stats[1:])


@dataclass(frozen=True)
class RowIndex:
    """An index of the rows: unit-norm ``pivots``, per-cell norm statistics (``cells``) and the layout (``blocks``)."""

    pivots: np.ndarray
    cells: CellStats
    blocks: CellLayout

    def place_rows(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Assign each row to its block."""
        blocks = self.blocks.block_of(batch["cell"].to_numpy(), batch["lot"].to_numpy())
        yield batch.select(["vec_id", "vector", "cell"]).append_column(
            "block", pa.array(blocks)
        )

    def visit_nearest(
        self, batch: pa.RecordBatch, rows: int
    ) -> Iterator[pa.RecordBatch]:
        """Route each query to the blocks of its nearest cells, adding cells until their row count reaches ``rows``."""
        width = len(self.pivots) + self.blocks.blocks * self.pivots.shape[1]
        for queries in (batch[chunk] for chunk in iter_row_slices(len(batch), width)):
            nearest_cells = np.argsort(
                _compute_norms_and_angles(queries["vector"], self.pivots)[1]
            )
            sizes = self.cells.counts[nearest_cells]
            query_idx, cell_ranks = np.nonzero(
                (sizes > 0) & (np.cumsum(sizes, axis=1) - sizes < rows)
            )
            yield self.blocks.route(
                queries, query_idx, nearest_cells[query_idx, cell_ranks]
            ).select(PROBE_COLUMNS)


@dataclass(frozen=True)
class JoinPlan:
    """The routing of rows and queries to tasks, each of which searches one row block for one query group.

    ``asking`` holds the per-cell threshold statistics of the queries.
    """

    index: RowIndex
    asking: CellStats
    groups: CellLayout

    def copy_rows(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Replicate each row to every query group with a cell whose lowest threshold the row can reach."""
        cells = np.flatnonzero(self.asking.counts)
        layout = self.index.blocks
        cell_idx, groups = self.groups.blocks_of(cells)
        group_starts = run_bounds(groups)[:-1]
        width = len(cell_idx) + len(group_starts) * self.index.pivots.shape[1]
        for rows in (
            batch[chunk]
            for chunk in iter_row_slices(len(batch) if len(cells) else 0, width)
        ):
            norms, angles = _compute_norms_and_angles(
                rows["vector"], self.index.pivots[cells]
            )
            meets_threshold = (
                norms[:, None] * _cosine_upper_bound(angles, self.asking.widest[cells])
                >= self.asking.least[cells]
            )
            row_idx, group_idx = np.nonzero(
                np.logical_or.reduceat(
                    meets_threshold[:, cell_idx], group_starts, axis=1
                )
            )
            row_blocks = layout.block_of(
                rows["cell"].to_numpy(), rows["lot"].to_numpy()
            )[row_idx]
            task_ids = groups[group_starts[group_idx]] * layout.blocks + row_blocks
            yield rows.select(["vec_id", "vector", "cell"]).take(row_idx).append_column(
                "block", pa.array(task_ids)
            )

    def copy_queries(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Replicate each query to every block with a cell that can reach the query's threshold."""
        pivots = self.index.pivots
        cell_stats = self.index.cells
        layout = self.index.blocks
        for queries in (
            batch[chunk]
            for chunk in iter_row_slices(
                len(batch), len(pivots) + layout.blocks * pivots.shape[1]
            )
        ):
            cosines = _cosine_upper_bound(
                _compute_norms_and_angles(queries["vector"], pivots)[1],
                cell_stats.widest,
            )
            upper_bounds = cosines * np.where(
                cosines > 0, cell_stats.greatest, cell_stats.least
            )
            should_probe = (upper_bounds >= queries["bar"].to_numpy()[:, None]) & (
                cell_stats.counts > 0
            )
            routed = layout.route(queries, *np.nonzero(should_probe))
            groups = self.groups.block_of(
                routed["cell"].to_numpy(), routed["lot"].to_numpy()
            )
            task_ids = groups * layout.blocks + routed["block"].to_numpy()
            yield routed.drop_columns("block").append_column(
                "block", pa.array(task_ids)
            ).select(PROBE_COLUMNS)


def top_inner_products(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: float = 1,
    max_pivots: int = 1024,
    group_queries: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's exact top ``k`` inner products as ``(query_id, rank, vec_id, score)``.

    Each component x is quantised to the integer ``floor(scale * x)``. Pivots are fitted on a sample of at
    most 32 rows per pivot, which affects only speed. Ties are broken by the smaller id, and a query never
    matches a row with its own id. Rows without an id, and vectors that are null or contain null or non-finite
    components, are excluded. Vectors with fewer dimensions are zero-padded. Duplicate rows remain separate
    candidates, but queries are deduplicated. Empty inputs produce no rows. Other columns are ignored.

    A vector whose scaled norm is ``MAX_NORM`` or more could overflow the score, so it is excluded
    like a non-finite one. Use a smaller ``scale`` to include it.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates, probes = replicate(
        _quantise_vectors(rows, scale, id_col, vector_col),
        vectors.deduplicate_queries(
            _quantise_vectors(queries, scale, id_col, vector_col)
        ),
        k,
        max_pivots,
        group_queries,
    )
    matches = vectors.search_blocks(candidates, probes, NegativeInnerProduct(), k)
    return matches.select("query_id", "rank", "vec_id", (-F.col("cost")).alias("score"))


def replicate(
    rows: DataFrame, queries: DataFrame, k: int, max_pivots: int, group_queries: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate rows and queries to the tasks that need them, in the format ``search_blocks`` expects."""
    spark = rows.sparkSession
    row_count, dimensions = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_pivots = max(1, min(max_pivots, math.isqrt(row_count)))
    sample = as_matrix(
        vectors.sample_rows(rows, row_count, 32 * num_pivots, seed=0)["vector"],
        dimensions or 1,
    )
    sample = _normalize_vectors(
        sample if len(sample) else np.zeros((1, sample.shape[1]))
    )
    pivots = _normalize_vectors(
        vectors.k_means(sample, num_pivots, np.random.default_rng(0))
    )

    rows, queries = run_concurrently(
        lambda: _assign_cells(rows, pivots), lambda: _assign_cells(queries, pivots)
    )
    row_stats = CellStats.of(rows, "length", len(pivots))
    index = RowIndex(
        pivots, row_stats, CellLayout.of(spark, row_stats.counts, pivots.shape[1])
    )
    probe_nearest = partial(RowIndex.visit_nearest, rows=INITIAL_ROWS_PER_NEIGHBOUR * k)
    initial_matches = vectors.search_blocks(
        *_replicate_by_plan(index, rows, RowIndex.place_rows, queries, probe_nearest),
        NegativeInnerProduct(),
        k,
    )
    kth_costs = initial_matches.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), "cost"
    )
    # Thresholds are normalised by the query's norm. Zero vectors and queries with under k initial matches have none.
    threshold = F.coalesce(F.try_divide(-F.col("cost"), "length"), F.lit(-math.inf))
    queries = stage_table(
        queries.join(kth_costs, "vec_id", "left")
        .withColumn("bar", threshold)
        .drop("cost"),
        "voronoi-queries",
    )

    query_stats = CellStats.of(queries, "bar", len(pivots))
    plan = JoinPlan(
        index,
        query_stats,
        CellLayout(lengths_to_bounds(query_stats.counts), group_queries),
    )
    return _replicate_by_plan(
        plan, rows, JoinPlan.copy_rows, queries, JoinPlan.copy_queries
    )


def _replicate_by_plan(
    plan: RowIndex | JoinPlan,
    rows: DataFrame,
    route_rows: Callable,
    queries: DataFrame,
    route_queries: Callable,
) -> tuple[DataFrame, DataFrame]:
    broadcast_plan = rows.sparkSession.sparkContext.broadcast(plan)

    def apply_routing(df: DataFrame, route: Callable, extra_field: str) -> DataFrame:
        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                routed
                for batch in batches
                for routed in route(broadcast_plan.value, batch)
            )

        return map_batches(
            df,
            route_batches,
            f"vec_id long, vector array<double>, {extra_field}, block long",
        )

    return apply_routing(rows, route_rows, "cell long"), apply_routing(
        queries, route_queries, "cells array<long>"
    )


def _quantise_vectors(
    df: DataFrame, scale: float, id_col: str, vector_col: str
) -> DataFrame:
    def add_square(total: Column, value: Column) -> Column:
        return total + (value * scale) ** 2

    within_max_norm = (
        F.aggregate("vector", F.lit(0.0), add_square) < float(MAX_NORM) ** 2
    )
    quantised = F.transform(
        "vector", lambda value: F.floor(value * scale).cast("double")
    )
    return (
        vectors.select_valid_vectors(df, id_col, vector_col)
        .filter(within_max_norm)
        .withColumn("vector", quantised)
    )


def _assign_cells(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Stage each vector with its norm (``length``), its nearest pivot's ``cell`` and its ``angle`` to that pivot."""
    broadcast_pivots = df.sparkSession.sparkContext.broadcast(pivots)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_row_slices(len(batch), len(broadcast_pivots.value))
        ):
            norms, angles = _compute_norms_and_angles(
                rows["vector"], broadcast_pivots.value
            )
            columns = [*rows.columns, norms, angles.argmin(axis=1), angles.min(axis=1)]
            yield pa.record_batch(
                columns, ["vec_id", "vector", "length", "cell", "angle"]
            )

    assigned = map_batches(
        df,
        assign_batches,
        "vec_id long, vector array<double>, length double, cell long, angle double",
    )
    return stage_table(assigned.select("*", vectors.unique_row_hash()), "voronoi-cells")


def _normalize_vectors(points: np.ndarray) -> np.ndarray:
    """Scale points to unit norm. Zero vectors get an arbitrary direction."""
    points = np.where(points.any(axis=1)[:, None], points, 1)
    return points / np.sqrt(squared_norms(points))[:, None]


def _compute_norms_and_angles(
    column: pa.Array, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's norm and its angle to every pivot.

    Dimensions that no row has are truncated, since they cannot affect an inner product.
    """
    points = as_matrix(column, pivots.shape[1])
    return np.sqrt(squared_norms(points)), np.arccos(
        (_normalize_vectors(points) @ pivots.T).clip(-1, 1)
    )


def _cosine_upper_bound(angles: np.ndarray, max_angles: np.ndarray) -> np.ndarray:
    """Bound the cosine between a vector at ``angles`` to a pivot and any vector within ``max_angles`` of that pivot."""
    return np.cos((angles - max_angles).clip(0)) + BOUND_TOLERANCE
