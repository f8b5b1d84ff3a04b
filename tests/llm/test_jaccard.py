"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from quayside.llm import jaccard
from quayside.llm.jaccard import drop_near_duplicates, jaccard_groups
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    generate_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
    } - {()}


def brute_force_components(
    rows: list[tuple], threshold: float = 0.75, size: int = 5
) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each row by comparing all pairs."""
    shingle_sets = [shingles(text, size) for _, text, _ in rows]
    components = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= Fraction(str(threshold)) * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_set), *rest)
        for row, shingle_set, *rest in zip(
            rows, shingle_sets, component_ids, link_counts
        )
    ]


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    """Replace random words, using few distinct replacements so copies also share shingles the original lacks."""
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(["xx", "yy"])
    return words


def make_near_duplicate_corpus() -> list[tuple]:
    rng = random.Random(1)
    base_words = generate_words(90, 100)
    chain_words = generate_words(400, 101)
    texts = [
        " ".join(apply_random_edits(base_words, rng.randint(0, 4), rng))
        for _ in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        f"{generate_text(60, 102)} {generate_text(length, 200 + length)}"
        for length in range(1, 30)
    ]
    texts += ["Just three words", "just  THREE\nwords ", "just three", "É x", "é x"]
    # The pair with 3 and 4 shingles is exactly at the threshold; the pair with 3 and 5 is below it.
    texts += [" ".join(generate_words(9, 103)[:length]) for length in (7, 8)] + [
        generate_text(7, 104),
        generate_text(9, 104),
    ]
    rng.shuffle(texts)
    null_id_rows = [(None, "two rows share this text and have no id", None)] * 2 + [
        (None, texts[0], None)
    ]
    return [
        *make_edge_case_rows(),
        *((1000 + i, text, "copies") for i, text in enumerate(texts)),
        *null_id_rows,
    ]


@pytest.fixture
def small_tiles(monkeypatch, settings):
    monkeypatch.setattr(jaccard, "MAX_TILE_DOCUMENTS", 16)
    with settings(
        {
            "spark.quayside.minSplitRows": "20",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "25",
        }
    ):
        yield


def test_components_and_link_counts_match_brute_force(spark, small_tiles):
    rows = make_near_duplicate_corpus()
    result_df = jaccard_groups(
        with_conflicting_columns(
            documents(spark, rows), "n_shingles", "document", "group"
        )
    )
    assert_same_rows(
        result_df.select("doc_id", "n_shingles", "component_id", "n_links"),
        brute_force_components(rows),
    )


def test_skipping_connected_pairs_preserves_components_with_custom_threshold_and_shingle_size(
    spark, small_tiles
):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.choices("abcde", k=rng.randint(0, 12))), None)
        for doc_id in range(250)
    ]
    result_df = jaccard_groups(
        documents(spark, rows), threshold=0.6, shingle_words=2, count_links=False
    )
    assert_same_rows(
        result_df.select("doc_id", "n_shingles", "component_id"),
        [row[:3] for row in brute_force_components(rows, 0.6, 2)],
    )


def test_handles_skew_from_exact_and_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "MIN_TILE_DOCUMENTS", 2000)
    base_text = generate_text(60, 1)
    texts = [
        text
        for i in range(1200)
        for text in (f"{base_text} tail{i}", base_text, generate_text(20, i + 2))
    ]
    result_df = jaccard_groups(
        documents(spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)])
    )
    expected = [
        (doc_id, doc_id, 0) if doc_id % 3 == 2 else (doc_id, 0, 2399)
        for doc_id in range(3600)
    ]
    assert_same_rows(result_df.select("doc_id", "component_id", "n_links"), expected)


def test_clique_links_are_counted_without_pairwise_comparison(spark):
    def make_clique_inputs(*rows: tuple):
        schema = "node long, n_shingles long, copies long, tokens array<long>, weights array<long>"
        sets_df = spark.createDataFrame(rows, schema).selectExpr(
            "*", "1L AS prefix_length", "1L AS matches"
        )
        return sets_df, sets_df.selectExpr(
            "node", "array(0L) AS circles", "0L AS leader"
        )

    # Any two clique members share 90 of 120 shingles. The outlier has one shingle too many to meet the threshold.
    clique_rows = [(node, 105, 2, [7], [90]) for node in range(50)]
    outlier_row = (50, 106, 1, [7], [90])
    members_df, clique_links_df = jaccard._find_cliques(
        *make_clique_inputs(*clique_rows, outlier_row), Fraction(3, 4)
    )
    assert_same_rows(clique_links_df, [(node, 0, 98) for node in range(50)])
    assert jaccard._assign_tiles(members_df.filter("node < 50")).isEmpty()
    assert jaccard._find_tile_components(members_df, Fraction(3, 4)).isEmpty()


@pytest.mark.parametrize("broadcast_rows", [0, jaccard.MAX_BROADCAST_ROWS])
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(jaccard, "MAX_BROADCAST_ROWS", broadcast_rows)
    text = generate_text(80, 1)
    duplicate_row = (7, generate_text(30, 2), "a")
    null_id_row = (None, generate_text(30, 3), None)
    expected = [
        (1, f"{text} end", "a"),
        (4, None, "a"),
        (5, "", None),
        (6, "", "b"),
        duplicate_row,
        null_id_row,
    ]
    docs_df = documents(
        spark,
        [
            *expected,
            (2, text, "b"),
            (3, text, "c"),
            (None, text, "c"),
            duplicate_row,
            null_id_row,
        ],
    )
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(docs_df, "row_key", "stays")
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "source",
        "row_key",
        "stays",
        "scratch",
        "odd.name",
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text", "source"), expected)


def test_prefix_is_extended_when_extra_matches_prune_many_candidates(spark):
    docs_df = spark.createDataFrame(
        [(1, 1, 40), (2, 2, 40)], "document long, doc_id long, n_shingles long"
    )
    long_prefix_rows = [(token, 1, 2 if token != 10 else 3, 1) for token in range(11)]
    long_prefix_rows += [(token, 1, 3, 1) for token in range(11, 40)]
    short_prefix_rows = [
        (token, 2, 2 if token < 11 else 1_000_000, 1) for token in range(40)
    ]
    shared_tokens_df = spark.createDataFrame(
        long_prefix_rows + short_prefix_rows,
        "token long, document long, frequency long, weight long",
    )
    sets_df = jaccard._add_prefixes(docs_df, shared_tokens_df, Fraction(3, 4))
    prefixes = {
        row.doc_id: (row.prefix_length, row.matches) for row in sets_df.collect()
    }
    assert prefixes[2] == (11, 1)
    assert prefixes[1][1] > 1 and prefixes[1][0] == 10 + prefixes[1][1]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
