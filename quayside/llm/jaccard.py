"""Exact Jaccard self-join on word shingles with adaptive prefix filtering (Wang, Li and Feng, SIGMOD 2012).

Each set is sorted by ascending shingle frequency. A set of n shingles must share
o = ceil(threshold * n) with any similar set, so its first n - o + m contain at least m of them. Each
document chooses its own m: a longer prefix probes more documents, but requires m matches before a
candidate is verified. Two documents can only link if their prefix overlap reaches the smaller m.

Documents that share a prefix token form a candidate *block* (the ``circle`` column), keyed by its
most representative member, the *head*, so a cluster of near duplicates mostly shares one block.
Documents close enough to the head to be guaranteed similar to each other form a *clique*, whose links
are counted without pairwise comparison. The rest of a large block is partitioned into bounded tiles,
each processed with matrix products. A tile outputs a spanning forest and link counts rather than
pairs, and exact duplicates are collapsed into one document beforehand.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import lengths_to_bounds, concat_ranges, bounds_to_row_indices
from quayside.llm.columns import long_id_column, clean_text_column, unique_column_name
from quayside.llm.shingle_sets import build_shingle_sets
from quayside.operators.columns import with_pushdown_barrier
from quayside.operators.components import connected_components
from quayside.operators.joins import lookup
from quayside.operators.skew import HotKeys, find_hot_keys
from quayside.session import get_shuffle_partitions
from quayside.workspace import stage_table

SHINGLE_WORDS, THRESHOLD = 5, 0.75
# Approximate size limits for each side of a tile. Tiles shrink towards the minimum to use idle cores.
MAX_TILE_DOCUMENTS = 2048
MAX_TILE_TOKENS = 500_000
MIN_TILE_DOCUMENTS = 128
ROWS_PER_PRODUCT, COLUMNS_PER_PRODUCT = 512, 1024
# Broadcast up to this many duplicate keys (16 bytes each). Larger sets use a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000
SET_COLUMNS = (
    "node",
    "n_shingles",
    "copies",
    "tokens",
    "weights",
    "prefix_length",
    "matches",
)


def jaccard_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    count_links: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicate rows into connected components by Jaccard similarity.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id``, ``group`` and ``n_links`` per row.
    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    ``component_id`` is the minimum id in the row's component, and ``n_links`` counts its direct links.

    A text with fewer than ``shingle_words`` words is a single shingle. Null texts and texts without
    words have no shingles and no links. Repeated rows are treated as exact duplicates. Rows with a null
    id are linked normally; ``group`` identifies a component even if all its ids are null. Long texts are
    not truncated. Other columns are ignored, and empty input returns no rows.

    Counting links requires comparing near duplicates that are not in the same clique. With
    ``count_links=False``, rows linked to the same block head are not compared and ``n_links`` is omitted.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        long_id_column(id_col).alias("doc_id"),
        clean_text_column(text_col).alias("text"),
    )
    documents, shares = build_shingle_sets(texts, shingle_words)
    sets = stage_table(_add_prefixes(documents, shares, ratio), "shingle-sets")
    distinct = _deduplicate_sets(sets)
    block_members, known_links = (
        _find_cliques if count_links else _link_to_block_heads
    )(distinct, _assign_candidate_blocks(distinct), ratio)
    links = stage_table(
        _find_tile_components(block_members, ratio).unionByName(known_links),
        "jaccard-links",
    )

    edges = links.select(F.explode(F.array("node", "root")).alias("node"), "root")
    components = connected_components(edges, "node", "root").join(
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    nodes = distinct.select("node", "copies", "least_id").join(
        components, "node", "left"
    )
    nodes = nodes.select(
        "node",
        "least_id",
        F.coalesce("component", "node").alias("group"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    nodes = stage_table(nodes, "jaccard-nodes")
    nodes = lookup(
        nodes,
        nodes.groupBy("group").agg(F.min("least_id").alias("component_id")),
        ["group"],
        salt="rows",
    )
    members = lookup(sets.select("document", "node"), nodes, ["node"], salt="rows")
    result = documents.join(members, "document", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("group", "document").alias("group"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each ``jaccard_groups`` component, preserving the input columns.

    Rows without words are always kept. Ties between rows with the same id and text are broken arbitrarily.
    """
    groups = jaccard_groups(docs, threshold, shingle_words, False, id_col, text_col)
    key_col = unique_column_name(docs, "row_key")

    def build_row_key(doc_id, text_hash):
        return F.struct(
            F.isnull(doc_id).alias("unnamed"),
            doc_id.alias("doc_id"),
            text_hash.alias("text_hash"),
        )

    non_empty = groups.filter(F.col("n_shingles") > 0).withColumn(
        key_col, build_row_key(F.col("doc_id"), F.col("text_hash"))
    )
    key_counts = stage_table(
        non_empty.groupBy("group", key_col).count(), "near-duplicates"
    )
    key_counts = lookup(
        key_counts,
        key_counts.groupBy("group").agg(F.min(key_col).alias("first")),
        ["group"],
        salt="rows",
    )
    duplicates = key_counts.withColumn(
        "stays", F.col(key_col) == F.col("first")
    ).filter(~F.col("stays") | (F.col("count") > 1))
    duplicates = stage_table(duplicates.select(key_col, "stays"), "surplus-rows")
    n_duplicate_keys, n_tied_keys = duplicates.agg(
        F.count("*"), F.count_if("stays")
    ).first()
    if n_duplicate_keys <= MAX_BROADCAST_ROWS:
        duplicates = F.broadcast(duplicates)

    keyed_docs = docs.withColumn(
        key_col,
        build_row_key(long_id_column(id_col), F.xxhash64(clean_text_column(text_col))),
    )
    deduped = keyed_docs.join(duplicates.select(key_col), key_col, "anti")
    if n_tied_keys:
        deduped = deduped.union(
            keyed_docs.join(
                duplicates.filter("stays").select(key_col), key_col, "semi"
            ).dropDuplicates([key_col])
        )
    return deduped.drop(key_col)


def _add_prefixes(
    documents: DataFrame, shares: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return documents with enough shared shingles to link, with their sorted tokens and lowest-cost prefix.

    A prefix costs one unit per document probed through its tokens, plus one verification per
    candidate. By Markov's inequality, there are at most (total matches) / (required matches) candidates.
    """
    by_token = shares.repartition("document").groupBy("document", "frequency", "token")
    token_weights = by_token.agg(F.sum("weight").alias("weight"))
    rarest_first = Window.partitionBy("document").orderBy("frequency", "token")
    prefix_window = rarest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = rarest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    min_overlap = F.expr(
        f"(n_shingles * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )
    n_shared = F.sum("weight").over(full_window)
    n_other_docs = (F.col("frequency") - 1).cast("double")
    min_matches = F.sum("weight").over(prefix_window) - (n_shared - min_overlap)
    n_probed = F.sum(n_other_docs).over(prefix_window)
    max_candidates = F.least(
        n_probed,
        F.try_divide(
            F.sum(n_other_docs * F.col("weight")).over(prefix_window), min_matches
        ),
    )
    cost = F.when(
        min_matches >= 1, n_probed + max_candidates * F.count("*").over(full_window)
    )
    option = F.struct(
        cost.alias("cost"),
        F.count("*").over(prefix_window).alias("prefix_length"),
        min_matches.alias("matches"),
    )
    prefix_options = token_weights.join(documents, "document").withColumns(
        {"option": option, "may_link": n_shared >= min_overlap}
    )

    by_document = prefix_options.filter("may_link").groupBy(
        "document", "doc_id", "n_shingles"
    )
    sets = by_document.agg(
        F.sort_array(F.collect_list(F.struct("frequency", "token", "weight"))).alias(
            "ordered"
        ),
        F.min(F.when(F.isnotnull("option.cost"), F.col("option"))).alias("option"),
        F.sum("weight").alias("shared"),
        F.sum(n_other_docs * F.col("weight")).alias("company"),
    )
    # Identical sets hash to the same node. A set with an unshared shingle is unique, so salt its hash.
    unique_salt = F.when(F.col("shared") < F.col("n_shingles"), F.col("document"))
    # Length filter: a larger candidate cannot reach the threshold even if it contains every shared shingle.
    max_candidate_size = F.expr(
        f"shared * {ratio.numerator + ratio.denominator} div {ratio.numerator} - n_shingles"
    )
    return sets.select(
        "document",
        "doc_id",
        F.xxhash64("ordered.token", unique_salt).alias("node"),
        "n_shingles",
        F.col("ordered.token").alias("tokens"),
        F.col("ordered.weight").alias("weights"),
        "option.prefix_length",
        "option.matches",
        (F.col("company") / F.col("n_shingles")).alias("typicality"),
        max_candidate_size.alias("max_partner"),
    )


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    first_values = (
        F.first(name).alias(name)
        for name in sets.drop("document", "doc_id", "node").columns
    )
    distinct = sets.groupBy("node").agg(
        *first_values, F.count("*").alias("copies"), F.min("doc_id").alias("least_id")
    )
    return stage_table(distinct, "distinct-sets")


def _assign_candidate_blocks(distinct: DataFrame) -> DataFrame:
    """Return each node's blocks (``circles``), keyed by head node, and the most representative head (``leader``)."""
    prefix = F.slice("tokens", 1, F.col("prefix_length").cast("int"))
    postings = distinct.select(
        "node",
        "n_shingles",
        "max_partner",
        "typicality",
        F.explode(prefix).alias("token"),
    )
    token_stats = postings.groupBy("token").agg(
        F.max(F.struct("typicality", "node")).alias("head"),
        F.min("n_shingles").alias("smallest"),
        F.count("*").alias("size"),
    )
    shared_postings = lookup(
        postings, token_stats.filter(F.col("size") > 1), ["token"], "inner", salt="rows"
    )
    by_node = shared_postings.filter(F.col("smallest") <= F.col("max_partner")).groupBy(
        "node"
    )
    block_ids = F.sort_array(F.collect_set("head.node"))
    leader = F.max("head")["node"]
    return stage_table(
        by_node.agg(block_ids.alias("circles"), leader.alias("leader")), "circles"
    )


def _find_cliques(
    distinct: DataFrame, circles: DataFrame, ratio: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return one row per set and block with a nullable ``clique``, and ``(node, root, n_links)`` within cliques.

    Two sets containing a and b of their leader's h shared shingles overlap by at least a + b - h.
    They must link if, for each of them, this bound meets the threshold against a set of the same size and overlap.
    """
    sets = distinct.select(*SET_COLUMNS).join(circles, "node")
    with_overlap = _add_head_overlap(
        sets, distinct, "leader", find_hot_keys(circles, ["leader"])
    )
    in_clique = _meets_threshold(
        2 * F.col("overlap") - F.col("its_shared"), 2 * F.col("n_shingles"), ratio
    )
    clique = F.when(in_clique, F.col("leader")).alias("clique")
    sets = stage_table(with_overlap.select(*SET_COLUMNS, "circles", clique), "cliques")

    clique_members = sets.select("node", "copies", "clique").filter(
        F.isnotnull("clique")
    )
    totals = clique_members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    n_links = (F.col("rows") - F.col("copies")).alias("n_links")
    return _explode_blocks(sets), lookup(
        clique_members, totals, ["clique"], "inner", salt="rows"
    ).select("node", "root", n_links)


def _link_to_block_heads(
    distinct: DataFrame, circles: DataFrame, ratio: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Treat all sets linked to a block's head as its clique. A connectivity-only variant of ``_find_cliques``."""
    members = _explode_blocks(
        distinct.select(*SET_COLUMNS).join(circles.drop("leader"), "node")
    )
    with_overlap = _add_head_overlap(
        members, distinct, "circle", find_hot_keys(_explode_blocks(circles), ["circle"])
    )
    clique = F.when(
        _meets_threshold(
            F.col("overlap"), F.col("n_shingles") + F.col("its_size"), ratio
        ),
        F.col("circle"),
    )
    members = stage_table(
        with_overlap.select(*members.columns, clique.alias("clique")), "circle-members"
    )
    linked_members = members.filter(F.isnotnull("clique"))
    return members, linked_members.select(
        "node", F.col("circle").alias("root"), F.lit(0).alias("n_links")
    )


def _explode_blocks(sets: DataFrame) -> DataFrame:
    return sets.select("*", F.posexplode("circles").alias("earlier", "circle"))


def _add_head_overlap(
    sets: DataFrame, distinct: DataFrame, head_col: str, hot: HotKeys
) -> DataFrame:
    """Add each set's ``overlap`` with the head in ``head_col``.

    Also adds the head's total (``its_size``) and shared (``its_shared``) shingle counts.
    """

    def sum_weights(entries: Column) -> Column:
        return F.aggregate(
            entries, F.lit(0).cast("long"), lambda acc, entry: acc + entry.weights
        )

    weighted_tokens = F.arrays_zip("tokens", "weights")
    head_fields = {
        "its_tokens": weighted_tokens,
        "its_size": F.col("n_shingles"),
        "its_shared": sum_weights(weighted_tokens),
    }
    joined = lookup(
        sets,
        distinct.withColumns(head_fields).select("node", *head_fields),
        {"node": head_col},
        salt="rows",
        hot=hot,
    )
    # A token has the same weight in every set, so tokens in both sets are adjacent duplicates after sorting.
    merged = with_pushdown_barrier(
        joined, "both", F.sort_array(F.concat(weighted_tokens, "its_tokens"))
    )
    intersection = F.filter(
        "both", lambda entry, i: entry.tokens == F.get("both", i + 1).tokens
    )
    return merged.withColumn("overlap", sum_weights(intersection))


def _meets_threshold(overlap: Column, size_sum: Column, ratio: Fraction) -> Column:
    return overlap * (ratio.denominator + ratio.numerator) >= size_sum * ratio.numerator


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile ``(circle, low, high)`` that pairs its ``slice`` with itself or another.

    Members of a block's largest clique are *settled* (already linked to each other); the rest are *open*.
    Open slices come first and are paired with every slice. Settled slices are paired only with open ones.
    """
    target_slices = F.lit(2 * math.sqrt(get_shuffle_partitions(members.sparkSession)))

    def count_slices(n_sets: Column, n_tokens: Column) -> Column:
        min_slices = F.greatest(n_sets / MAX_TILE_DOCUMENTS, n_tokens / MAX_TILE_TOKENS)
        return F.ceil(
            F.greatest(min_slices, F.least(n_sets / MIN_TILE_DOCUMENTS, target_slices))
        )

    clique_sizes = members.groupBy("circle", "clique").agg(
        F.count("*").alias("sets"), F.sum(F.size("tokens")).alias("tokens")
    )
    largest_clique = F.max(
        F.when(F.isnotnull("clique"), F.struct("sets", "tokens", "clique"))
    ).alias("largest")
    totals = clique_sizes.groupBy("circle").agg(
        largest_clique, F.sum("sets").alias("sets"), F.sum("tokens").alias("tokens")
    )
    settled_sets = F.zeroifnull("largest.sets")
    settled_tokens = F.zeroifnull("largest.tokens")
    open_slices = count_slices(
        F.col("sets") - settled_sets, F.col("tokens") - settled_tokens
    )
    slice_counts = totals.filter(open_slices > 0).select(
        "circle",
        F.col("largest.clique").alias("settled_clique"),
        open_slices.alias("open_slices"),
        (open_slices + count_slices(settled_sets, settled_tokens)).alias("slices"),
    )
    joined = lookup(members, slice_counts, ["circle"], "inner", salt="rows")
    n_open = F.col("open_slices")
    is_settled = F.col("clique") == F.col("settled_clique")
    slice_id = F.when(
        is_settled, n_open + F.pmod("node", F.col("slices") - n_open)
    ).otherwise(F.pmod("node", n_open))
    other_slice_id = F.explode(
        F.sequence(F.lit(0), F.when(is_settled, n_open).otherwise(F.col("slices")) - 1)
    )
    slice_pairs = joined.withColumns({"slice": slice_id, "other": other_slice_id})
    tiles = slice_pairs.withColumns(
        {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
    )
    return tiles.select(*members.columns, "slice", "low", "high")


def _find_tile_components(members: DataFrame, ratio: Fraction) -> DataFrame:
    """Return ``(node, root, n_links)`` per tile: each node's local root and its link count outside its clique."""

    def process_tile(tile: pa.Table) -> pa.Table:
        return _process_tile(tile, ratio)

    return (
        _assign_tiles(members)
        .groupBy("circle", "low", "high")
        .applyInArrow(process_tile, "node long, root long, n_links long")
    )


def _process_tile(tile: pa.Table, ratio: Fraction) -> pa.Table:
    column_names = (
        "node",
        "n_shingles",
        "copies",
        "matches",
        "prefix_length",
        "earlier",
        "slice",
    )
    nodes, sizes, copies, min_matches, prefix_lengths, n_earlier_blocks, slices = (
        tile[name].to_numpy() for name in column_names
    )
    low, high = (
        np.flatnonzero(slices == tile[side][0].as_py()) for side in ("low", "high")
    )
    tokens = _WeightedLists(tile["tokens"], tile["weights"])
    blocks = _WeightedLists(tile["circles"])
    cliques = tile["clique"].fill_null(0).to_numpy()
    no_clique = tile["clique"].is_null().to_numpy()

    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for start in range(0, len(low), ROWS_PER_PRODUCT):
        left = low[start : start + ROWS_PER_PRODUCT]
        is_candidate = tokens.common(left, high, prefix_lengths) >= np.minimum.outer(
            min_matches[left], min_matches[high]
        )
        # Count each pair once: in its clique, or else in its first common block, and in one direction only.
        is_candidate &= (
            (cliques[left, None] != cliques[high])
            | no_clique[left, None]
            | no_clique[high]
        )
        is_candidate &= blocks.common(left, high, n_earlier_blocks) == 0
        is_candidate &= (slices[left, None] != slices[high]) | (left[:, None] < high)
        rows = is_candidate.any(axis=1)
        columns = is_candidate.any(axis=0)
        left = left[rows]
        right = high[columns]
        is_candidate = is_candidate[np.ix_(rows, columns)]

        overlap = tokens.common(left, right, tokens.lengths)
        union = np.add.outer(sizes[left], sizes[right]) - overlap
        is_linked = is_candidate & (
            overlap * ratio.denominator >= union * ratio.numerator
        )
        n_links[left] += is_linked @ copies[right]
        n_links[right] += copies[left] @ is_linked
        rows, columns = np.nonzero(is_linked & (roots[left, None] != roots[right]))
        roots = _merge_components(roots, np.stack([left[rows], right[columns]]))
    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "n_links": n_links[has_links],
        }
    )


def _merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Apply ``edges`` with union-find and return the lowest index in each tile member's component."""
    while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


class _WeightedLists:
    """A list column of a tile. Values are distinct within a list and have the same weight in every list."""

    def __init__(self, values: pa.ChunkedArray, weights: pa.ChunkedArray | None = None):
        lists = values.combine_chunks()
        self.lengths = lists.value_lengths().to_numpy()
        self._starts = lengths_to_bounds(self.lengths)
        self._values = lists.flatten().to_numpy()
        self._weights = (
            np.ones(len(self._values))
            if weights is None
            else weights.combine_chunks().flatten().to_numpy()
        )

    def common(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the weighted overlap of the first ``lengths`` values for every pair of left and right lists."""
        indices = [
            concat_ranges(self._starts[side], lengths[side]) for side in (left, right)
        ]
        rows = [
            bounds_to_row_indices(lengths_to_bounds(lengths[side]))
            for side in (left, right)
        ]
        values = [self._values[side_indices] for side_indices in indices]
        shared_values = np.intersect1d(*values)
        overlap = np.zeros((len(left), len(right)))
        for start in range(0, len(shared_values), COLUMNS_PER_PRODUCT):
            columns = shared_values[start : start + COLUMNS_PER_PRODUCT]
            left_matrix = _build_matrix(
                len(left), columns, rows[0], values[0], self._weights[indices[0]]
            )
            overlap += (
                left_matrix
                @ _build_matrix(
                    len(right), columns, rows[1], values[1], np.ones(len(rows[1]))
                ).T
            )
        return overlap.astype(np.int64)


def _build_matrix(
    n_rows: int,
    columns: np.ndarray,
    rows: np.ndarray,
    values: np.ndarray,
    cells: np.ndarray,
) -> np.ndarray:
    """Scatter ``cells`` into a dense matrix, indexed by ``rows`` and the position of ``values`` in ``columns``.

    ``columns`` must be sorted. Values missing from it are skipped.
    """
    in_range = np.flatnonzero((values >= columns[0]) & (values <= columns[-1]))
    column_indices = np.searchsorted(columns, values[in_range])
    is_match = columns[column_indices] == values[in_range]
    matrix = np.zeros((n_rows, len(columns)))
    matrix[rows[in_range[is_match]], column_indices[is_match]] = cells[
        in_range[is_match]
    ]
    return matrix
