"""Tests for the k-means tree search and the Voronoi join against a brute-force baseline."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quayside.llm.kmeans_tree import KMeansTree, TreeIndex, approximate_neighbours
from quayside.llm.vectors import CellLayout, search_blocks, select_valid_vectors
from quayside.llm.voronoi_join import (
    NegativeInnerProduct,
    replicate,
    top_inner_products,
)
from quayside.sources.tables import literal_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [-math.inf, 0.0]),
    (None, [1.0, 1.0]),
]
EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (1, [1.0, 0.0]),
    (2, [1.0]),
    (3, [0.0, 0.0]),
    (4, [-2.5, 7.0]),
    (4, [-2.5, 7.0]),
    (5, []),
]


def table(spark, rows):
    return literal_table(
        spark, "vec_id long, embedding array<double>", rows
    ).repartition(3)


def generate_clustered_vectors(
    count: int, spread: float, copies: int = 0, dimensions: int = 8
) -> list[tuple]:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, dimensions))[rng.integers(12, size=count)]
    points += rng.normal(scale=spread, size=points.shape)
    points[:copies] = points[0]
    return list(enumerate(points.tolist()))


def brute_force_top_k(
    rows: list[tuple], queries: list[tuple], k: int, cost_fn
) -> list[tuple]:
    result = []
    for query_id, query in dict(queries).items():
        costs = sorted(
            (cost_fn(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, cost)
            for rank, (cost, vec_id) in enumerate(costs[:k], 1)
        ]
    return result


def distance(one: list, other: list) -> float:
    return math.dist([*one, *[0] * len(other)], [*other, *[0] * len(one)])


def top_k_by_inner_product(
    rows: list[tuple], queries: list[tuple], k: int, scale: int
) -> list[tuple]:
    def negative_inner_product(query, vector):
        return -sum(
            math.floor(x * scale) * math.floor(y * scale) for x, y in zip(query, vector)
        )

    return [
        (*match, -cost)
        for *match, cost in brute_force_top_k(rows, queries, k, negative_inner_product)
    ]


@pytest.mark.parametrize("spread, copies", [(0.3, 1000), (5, 0)])
def test_tree_search_meets_recall_with_exact_distances_and_no_full_scan(
    spark, spread, copies
):
    rows = generate_clustered_vectors(3000, spread, copies)
    neighbours = approximate_neighbours(
        table(spark, rows), table(spark, rows[::8])
    ).collect()
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(rows, rows[::8], 10, math.dist)
    }
    assert len(neighbours) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.93 * len(ground_truth)
    distances = [
        math.dist(rows[row.query_id][1], rows[row.vec_id][1]) for row in neighbours
    ]
    assert [row.score for row in neighbours] == pytest.approx(distances, rel=1e-14)
    assert neighbours[0].leaves_visited < 20 and neighbours[0].calibrated_recall >= 0.95


def test_tree_fit_on_sample_indexes_all_rows_and_higher_recall_needs_more_leaves(spark):
    vectors = select_valid_vectors(
        table(spark, generate_clustered_vectors(3000, 5)), "vec_id", "embedding"
    )
    index = TreeIndex.build(
        vectors, branching=4, leaf_rows=20, max_sample_values=8 * 600
    )
    low, high = (
        index.calibrate(vectors, 5, recall, max_queries=50) for recall in (0.5, 1)
    )
    assert index.sizes.sum() == 3000
    assert low.leaves < high.leaves and low.recall >= 0.5 and high.recall == 1


def test_best_bin_first_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = np.array([vector for _, vector in generate_clustered_vectors(500, 1)])
    tree = KMeansTree.fit(points, 3, 10, np.random.default_rng(0))
    leaves = [node for node, children in enumerate(tree.children) if not children]
    for point, assigned_leaf in zip(points[:20], tree.leaves_of(points)):
        visit_order = list(tree.best_bins(point))
        assert visit_order[0] == assigned_leaf and sorted(visit_order) == leaves


def test_tree_search_handles_edge_case_rows(spark):
    df = with_conflicting_columns(
        table(spark, EDGE_CASE_VECTORS + INVALID_VECTORS),
        "vector",
        "cell",
        "score",
        "rank",
    )
    nonzero_rows = [row for row in EDGE_CASE_VECTORS if any(row[1])]
    neighbours = approximate_neighbours(df, df).select(
        "query_id", "rank", "vec_id", "score"
    )
    assert_same_rows(
        neighbours, brute_force_top_k(nonzero_rows, nonzero_rows, 10, distance)
    )


@pytest.mark.parametrize(
    "spread, copies, scale", [(0.05, 0, 1024), (0.2, 600, 2), (3, 0, 1 << 26)]
)
def test_voronoi_join_is_exact_with_ties_skew_and_products_beyond_double_precision(
    spark, spread, copies, scale
):
    rows = generate_clustered_vectors(1800, spread, copies)
    neighbours = top_inner_products(
        table(spark, rows), table(spark, rows[::20]), 10, scale, group_queries=16
    )
    assert_same_rows(neighbours, top_k_by_inner_product(rows, rows[::20], 10, scale))


def test_voronoi_join_replicates_rows_only_to_groups_that_need_them(spark):
    normalised_rows = [
        (vec_id, [round(1000 * x / math.hypot(*v)) for x in v])
        for vec_id, v in generate_clustered_vectors(2400, 0.02)
    ]
    vectors = select_valid_vectors(table(spark, normalised_rows), "vec_id", "embedding")
    candidates, _ = replicate(
        vectors, vectors.filter("vec_id < 240"), k=5, max_pivots=64, group_queries=20
    )
    assert 2400 <= candidates.count() < 2400 * 12 / 2


def test_voronoi_join_is_exact_with_low_replication_on_loose_clusters_with_varying_norms(
    spark,
):
    scale_factors = np.random.default_rng(1).lognormal(sigma=0.6, size=2400)
    scaled_rows = [
        (vec_id, [round(100 * x * scale_factors[vec_id]) for x in v])
        for vec_id, v in generate_clustered_vectors(2400, 0.4)
    ]
    vectors = select_valid_vectors(table(spark, scaled_rows), "vec_id", "embedding")
    candidates, routed_queries = replicate(
        vectors, vectors.filter("vec_id < 240"), k=5, max_pivots=64, group_queries=20
    )
    assert candidates.count() < 2400 * 12 / 4
    assert (
        routed_queries.selectExpr("vec_id", "explode(cells)").distinct().count()
        < 240 * 48 / 2
    )
    neighbours = search_blocks(
        candidates, routed_queries, NegativeInnerProduct(), 5
    ).selectExpr("query_id", "rank", "vec_id", "-cost")
    assert_same_rows(
        neighbours, top_k_by_inner_product(scaled_rows, scaled_rows[:240], 5, 1)
    )


def test_voronoi_join_is_exact_when_all_inner_products_are_negative(spark):
    rows = [
        (vec_id, [abs(x) + 1 for x in vector])
        for vec_id, vector in generate_clustered_vectors(900, 0.5)
    ]
    queries = [(vec_id, [-x for x in vector]) for vec_id, vector in rows[::30]]
    neighbours = top_inner_products(
        table(spark, rows), table(spark, queries), 3, 64, group_queries=4
    )
    assert_same_rows(neighbours, top_k_by_inner_product(rows, queries, 3, 64))


def test_voronoi_join_handles_edge_case_rows(spark):
    df = with_conflicting_columns(
        table(spark, [*EDGE_CASE_VECTORS, *INVALID_VECTORS, (904, [1e30, 1.0])]),
        "vector",
        "cell",
        "score",
        "distance",
    )
    assert_same_rows(
        top_inner_products(df, df, 3, scale=4),
        top_k_by_inner_product(EDGE_CASE_VECTORS, EDGE_CASE_VECTORS, 3, 4),
    )


@pytest.mark.parametrize("search", [approximate_neighbours, top_inner_products])
@pytest.mark.parametrize(
    "rows, queries",
    [
        ([], EDGE_CASE_VECTORS),
        (EDGE_CASE_VECTORS, []),
        (EDGE_CASE_VECTORS[:1], EDGE_CASE_VECTORS[:1]),
    ],
)
def test_search_returns_no_rows_without_queries_or_candidates(
    spark, search, rows, queries
):
    assert search(table(spark, rows), table(spark, queries)).collect() == []


def test_layout_splits_skewed_cell_across_blocks_and_packs_small_cells():
    layout = CellLayout(np.array([0, 10, 20, 1020, 1030]), block_rows=100)
    assert set(layout.block_of(np.full(1000, 2), np.arange(1000))) == set(range(11))
    assert [part.tolist() for part in layout.blocks_of(np.array([0, 1, 3]))] == [
        [0, 1, 2],
        [0, 0, 10],
    ]
