"""Connected components of rows that are transitively linked by shared values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup
from quayside.workspace import materialize, stage_table


def connected_components(links: DataFrame, node: str, link: str) -> DataFrame:
    """Return ``(node, component)`` for every node that shares a non-null link with another.

    ``component`` is a representative node. Nodes that share a link are connected to the smallest of
    them rather than pairwise, so a link shared by n nodes costs O(n) edges. The graph is then contracted
    until no edges remain: every node merges into the minimum neighbour of its minimum neighbour.
    Ordering by node converges in two or three iterations on typical data. Once an iteration fails to
    halve the edge count, each later one orders nodes by a new hash, which needs only logarithmically
    many iterations on any graph (Bögeholz, Brand and Todor, ICDE 2020). Every iteration is staged to
    shared storage.

    ``links`` is read more than once.
    """
    node_links = links.filter(F.isnotnull(link)).select(
        F.col(node).alias("a"), F.col(link).alias("link")
    )
    representatives = (
        node_links.groupBy("link")
        .agg(F.min("a").alias("b"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
        .drop("size")
    )
    edges = _stage_edges(
        lookup(node_links, representatives, ["link"], "inner", salt="rows")
    )

    mappings = []
    edge_count, use_hash_order = edges.count(), False
    while edge_count or not mappings:
        rank = (
            F.xxhash64(F.lit(len(mappings)), "neighbour")
            if use_hash_order
            else F.col("neighbour")
        )
        min_neighbours = _find_min_neighbours(edges, rank)
        mapping = stage_table(
            _relabel_nodes(min_neighbours, "component", min_neighbours), "merges"
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, mapping)
        edges = _stage_edges(edges)
        previous_count = edge_count
        edge_count = edges.count()
        use_hash_order = use_hash_order or edge_count * 2 > previous_count

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components.withColumnRenamed("node", node)


def with_component_totals(
    rows: DataFrame, components: DataFrame, node: str, **totals: Column
) -> DataFrame:
    """Add per-component aggregates to each node's row. An unlinked node forms its own component."""
    labelled = materialize(
        rows.join(components, node, "left").withColumn(
            "component", F.coalesce("component", node)
        )
    )
    component_totals = labelled.groupBy("component").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return lookup(labelled, component_totals, ["component"], salt="rows").drop(
        "component"
    )


def _stage_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return stage_table(
        non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct(),
        "edges",
    )


def _find_min_neighbours(edges: DataFrame, rank: Column) -> DataFrame:
    """Return ``(node, component)``, mapping each node to the minimum by ``rank`` of itself and its neighbours."""
    endpoints = F.explode(F.array("a", "b"))
    return (
        edges.withColumn("node", endpoints)
        .withColumn("neighbour", endpoints)
        .groupBy("node")
        .agg(F.min_by("neighbour", rank).alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``. Unmapped nodes are unchanged."""
    joined = lookup(
        df, mapping.withColumnRenamed("component", "_merged"), {"node": column}
    )
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")
