"""Tests for the shared operators, checked against brute-force references and native Spark joins and windows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from datetime import date
from fractions import Fraction
from functools import cache
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.errors import MissingColumnsError
from quayside.operators import columns, dedup, filters, ordering
from quayside.operators.components import connected_components
from quayside.operators.edit_distance import join_nearest_match, build_single_edit_links
from quayside.operators.frequent import find_frequent_values
from quayside.operators.joins import lookup
from quayside.operators.quantiles import exact_quantiles
from quayside.operators.rules import with_labels, with_matching_rules
from quayside.operators.skew import find_hot_keys
from quayside.operators.substrings import substring_join
from quayside.session import MIN_SPLIT_ROWS_SETTING
from quayside.sources.tables import literal_table
from tests.builders import make_df
from tests.comparison import assert_same_rows

SPLIT_AND_UNSPLIT = [
    pytest.param("1", id="split"),
    pytest.param("100000", id="unsplit"),
]


def generate_texts(seed: int, count: int, alphabet: str, max_length: int) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


def make_single_column_df(spark, schema: str, values):
    return literal_table(spark, schema, [(value,) for value in values])


@cache
def edit_distance(left: str, right: str) -> int:
    if not (left and right):
        return len(left + right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def test_project_layout_reports_or_skips_missing_columns(spark):
    df = literal_table(spark, "`a.b` int, c int", [(1, 2)])
    with pytest.raises(
        MissingColumnsError, match="ledger lacks required columns: x, y"
    ):
        columns.project_layout(df, ["x", "c", "y"], source="ledger")
    projected = columns.project_layout(
        df, {"c": "C ", "x": "X", "a.b": "A.B"}, strict=False
    )
    assert projected.first().asDict() == {"C ": 2, "A.B": 1}


def test_headers_are_normalized_and_resolved_through_synonyms(spark):
    raw = literal_table(spark, "a int, b int, c int, d int", [(1, 2, 3, 4)]).toDF(
        " Fecha\n de  pago", " ", "Fecha de pago", "CLIENTE"
    )
    normalized = columns.normalize_headers(raw)
    assert normalized.first().asDict() == {"Fecha de pago": 1, "CLIENTE": 4}
    synonyms = {
        "client": ["Razón", " cliente"],
        "party": ["Imputable"],
        "reason": ["Motivo"],
    }
    resolved = columns.resolve_columns(
        normalized, synonyms, ["client"], {"party": F.lit(0)}
    )
    assert resolved.first().asDict() == {"client": 4, "party": 0}
    with pytest.raises(MissingColumnsError, match="reason"):
        columns.resolve_columns(normalized, synonyms, ["reason"])


def test_union_by_name_handles_schema_drift(spark):
    merged = columns.union_by_name(
        [
            literal_table(spark, "a int, b int", [(1, 2)]),
            literal_table(spark, "c int, a int", [(3, 4)]),
        ]
    )
    assert merged.columns == ["a", "b", "c"]
    assert_same_rows(merged, [(1, 2, None), (4, None, 3)])
    names = columns.deduplicate_column_names(
        ["Eta", "ETA", "eta", "File"], taken=["file"]
    )
    assert names == ["Eta", "ETA (2)", "eta (3)", "File (2)"]


def test_client_scope(spark):
    clients = [
        (" acme sa", None),
        ("Grupo Zeta", " general x"),
        ("Grupo Zeta", "OTRA"),
        ("Grupo Zeta", None),
        (None, "GENERAL"),
    ]
    df = literal_table(spark, "client string, business_unit string", clients)
    scope = filters.ClientScope(
        names=["Acme SA"], patterns=["zeta"], unit_prefixes=["GENERAL"]
    )
    assert_same_rows(filters.filter_client_scope(df, scope), clients[:2])
    assert_same_rows(filters.filter_client_scope(df, filters.ClientScope()), clients)


def test_date_ranges_and_months(spark):
    winter = filters.DateRange.of_periods("2024-02", "2023-12")
    assert winter == filters.DateRange(date(2023, 12, 1), date(2024, 2, 29))
    assert winter.periods == ["2023-12", "2024-01", "2024-02"]
    with pytest.raises(ValueError, match="before its start"):
        filters.DateRange(winter.end, winter.start)
    days = make_single_column_df(
        spark,
        "day date",
        [date(2023, 2, 1), winter.start, winter.end, date(2024, 3, 1), None],
    )
    assert_same_rows(
        filters.filter_date_range(days, "day", winter), [(winter.start,), (winter.end,)]
    )
    assert_same_rows(filters.filter_months(days, "day", 2024, [2, 12]), [(winter.end,)])
    assert filters.filter_months(days, "day", months=[2, 12]).count() == 3


def test_exclusion_filters_differ_in_null_handling(spark):
    df = make_single_column_df(spark, "concept string", ["Tax paid", "7", "-1", None])
    assert_same_rows(
        filters.filter_excluding(df, {"concept": ["TAX"]}), [("7",), ("-1",)]
    )
    assert_same_rows(
        filters.drop_matching(df, F.col("concept") == "Tax paid"),
        [("7",), ("-1",), (None,)],
    )
    assert_same_rows(filters.filter_positive(df, "concept"), [("7",)])


@pytest.mark.parametrize("min_rows", SPLIT_AND_UNSPLIT)
def test_lookup_matches_native_join(spark, settings, min_rows):
    left_keys = [1] * 9 + [4] * 9 + [None] * 9 + [2, 3]
    right_keys = [1] * 30 + [2] * 9 + [None] * 9 + [3]
    left_df = literal_table(
        spark, "key int, id int", [(key, index) for index, key in enumerate(left_keys)]
    )
    right_df = literal_table(
        spark,
        "key bigint, n int",
        [(key, index % 4) for index, key in enumerate(right_keys)],
    )
    cases = [
        *product(["inner", "left", "left_semi", "left_anti"], [None, "rows"]),
        ("inner", "table"),
        ("left", "table"),
    ]
    with settings({MIN_SPLIT_ROWS_SETTING: min_rows}):
        assert all(
            bool(find_hot_keys(side, ["key"])) == (min_rows == "1")
            for side in (left_df, right_df)
        )
        for how, salt in cases:
            assert_same_rows(
                lookup(left_df, right_df, ["key"], how, salt),
                left_df.join(right_df, "key", how),
            )


def test_dedup_keeps_one_whole_row_per_key_and_all_null_key_rows(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        (None, 3, "x"),
        (None, 4, "x"),
        ("b", 5, "only"),
    ]
    df = literal_table(spark, "key string, place int, value string", rows).repartition(
        3
    )
    latest = dedup.keep_latest(df, ["key"], ["place"])
    assert_same_rows(latest, rows[1:])
    assert_same_rows(dedup.keep_latest(latest, ["key"], ["place"]), latest)
    assert_same_rows(dedup.keep_first(df, ["key"], ["place"]), rows[:1] + rows[2:])
    assert_same_rows(
        dedup.build_duplicate_report(df, ["key"], ["place"]),
        [(*rows[0], 2, 1, False), (*rows[1], 2, 2, True)],
    )


def test_propagate_in_group_overwrites_with_last_value(spark):
    rows = [
        ("a", 1, "x"),
        ("a", None, "y"),
        ("a", 3, None),
        (None, 4, "own"),
        (None, 5, None),
    ]
    df = literal_table(spark, "key string, place int, value string", rows)
    expected = [("a", 1, "y"), ("a", None, "y"), ("a", 3, "y"), *rows[3:]]
    assert_same_rows(
        dedup.propagate_in_group(df, ["key"], ["value"], ["place"]), expected
    )


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("min_rows", SPLIT_AND_UNSPLIT)
def test_group_windows_match_native_windows(spark, settings, min_rows, by):
    rng = random.Random(1)
    keys = ["hot", None] * 6 + ["a", "b", "z"]
    days = [
        None,
        date(2026, 1, 1),
        date(2026, 1, 2),
    ]
    amounts = [None, -3, 10]
    rows = [
        (row_id, rng.choice(keys), rng.choice(days), rng.choice(amounts))
        for row_id in range(300)
    ]
    df = literal_table(
        spark, "id int, key string, day date, amount int", rows
    ).repartition(4)
    with settings({MIN_SPLIT_ROWS_SETTING: min_rows}):
        actual = ordering.apply_group_windows(
            df,
            by,
            ["day", "id"],
            number=ordering.RowNumber(),
            so_far=ordering.RunningSum("amount"),
            size=ordering.GroupSize(),
            overall=ordering.GroupSum("amount"),
            before=ordering.Lag("amount"),
            after=ordering.Lead("amount"),
        )
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy(F.asc_nulls_last("day"), "id")
    expected = df.select(
        "*",
        F.row_number().over(ordered_window),
        F.coalesce(F.sum("amount").over(ordered_window), F.lit(0)),
        F.count("*").over(group_window),
        F.sum("amount").over(group_window),
        F.lag("amount").over(ordered_window),
        F.lead("amount").over(ordered_window),
    )
    assert_same_rows(actual, expected)


def test_sorting_and_top_k(spark):
    rows = [("g", "b", 2), ("g", "a", 2), ("g", "c", 2), (None, "d", 1)]
    df = literal_table(spark, "key string, name string, n int", rows)
    for nulls_first, names in ((False, "abcd"), (True, "dabc")):
        assert [
            row.name
            for row in ordering.sort_report(df, ["key", "name"], nulls_first).collect()
        ] == list(names)
    top_two = ordering.top_k(df, ["key"], "n", "name", 2)
    assert_same_rows(top_two.select("name", "rank_no"), [("a", 1), ("b", 2), ("d", 1)])


@pytest.mark.parametrize("min_rows", SPLIT_AND_UNSPLIT)
def test_exact_quantiles_use_nearest_rank(spark, settings, min_rows):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.choices(range(-5, 40), k=size)) for size in (1, 2, 10, 11, 97)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    probabilities = {"low": Fraction(1, 4), "high": Fraction(9, 10)}
    with settings({MIN_SPLIT_ROWS_SETTING: min_rows}):
        quantiles = exact_quantiles(
            literal_table(spark, "key int, value int", rows),
            ["key"],
            "value",
            **probabilities,
        )
    expected = [
        (n, n, *(values[math.ceil(p * n) - 1] for p in probabilities.values()))
        for n, values in groups.items()
    ]
    assert_same_rows(quantiles, expected)


def test_substring_join_finds_every_occurrence(spark):
    texts, needles = generate_texts(3, 60, "ab😀", 20), generate_texts(
        4, 150, "ab😀", 6
    )
    needles = sorted({*needles, *(text[1:] for text in texts[::5])})
    actual = substring_join(
        make_single_column_df(spark, "text string", [*texts, None]),
        "text",
        make_single_column_df(spark, "needle string", [*needles, None]),
        "needle",
    )
    candidates = [
        (text, needle, start)
        for text, needle in product(texts, needles)
        for start in range(len(text) if needle else 1)
    ]
    assert_same_rows(
        actual,
        [
            (text, needle)
            for text, needle, start in candidates
            if text.startswith(needle, start)
        ],
    )


@pytest.mark.parametrize(
    "max_inline", [pytest.param(1000, id="inline"), pytest.param(0, id="joined")]
)
def test_rule_matching_follows_like_semantics(spark, max_inline):
    patterns = generate_texts(5, 150, "aÑ%%%_\\.(", 5)
    texts = generate_texts(6, 120, "Añ%_\\.(\n😀", 5)
    fields = ("goods", "goods", "operation_type", "client")
    rules = [
        {
            "rule_set": "set",
            "priority": index,
            "field": fields[index % 4],
            "pattern": pattern,
            "label": "x",
        }
        for index, pattern in enumerate(patterns)
    ]
    rows = [*zip(texts, reversed(texts)), (None, "a"), (None, None)]

    def matches(rule: dict, values: dict) -> bool:
        regex = "".join(
            {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in rule["pattern"]
        )
        value = values.get(rule["field"])
        return value is not None and bool(
            re.fullmatch(regex, value, re.IGNORECASE | re.DOTALL)
        )

    df = literal_table(spark, "goods string, operation_type string", rows)
    matched = with_matching_rules(
        df, make_df(spark, "label_rules", *rules), max_inline=max_inline
    )
    expected = [
        (
            *row,
            [
                rule["priority"]
                for rule in rules
                if matches(rule, dict(zip(df.columns, row)))
            ],
        )
        for row in rows
    ]
    assert_same_rows(matched.withColumn("matches", F.col("matches.priority")), expected)


def test_rule_priority_takes_precedence_over_specificity(spark):
    rules = [
        ("a", 1, "goods", "%red%", "colour"),
        ("a", 2, "goods", "%red gear%", "part"),
        ("b", 1, "goods", "%gear", "end"),
    ]
    df = literal_table(
        spark,
        "goods string, operation_type string",
        [("RED GEAR", None), ("gear ", None)],
    )
    rules_df = literal_table(
        spark,
        "rule_set string, priority int, field string, pattern string, label string",
        rules,
    )
    labelled = with_labels(
        df, rules_df, {"first": "a", "second": "b", "third": "unknown"}
    )
    assert_same_rows(
        labelled.drop("operation_type"),
        [("RED GEAR", "colour", "end", None), ("gear ", None, None, None)],
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_nearest_match_agrees_with_brute_force(spark, max_distance):
    texts = generate_texts(7, 300, "AÁÉ😀", 10)
    entries = generate_texts(8, 80, "AÁÉ😀", 10)
    matches = join_nearest_match(
        make_single_column_df(spark, "text string", [*texts, None]),
        "text",
        make_single_column_df(spark, "entry string", [*entries, None]),
        "entry",
        max_distance,
    )
    nearest = {
        text: min((edit_distance(text, entry), entry) for entry in entries)
        for text in texts
    }
    assert_same_rows(
        matches,
        [
            (text, entry, distance)
            for text, (distance, entry) in nearest.items()
            if distance <= max_distance
        ],
    )


def test_texts_share_a_link_iff_edit_distance_is_one(spark):
    texts = generate_texts(9, 150, "AÑB", 5)
    links = {text: set() for text in texts}
    for text, link in build_single_edit_links(
        make_single_column_df(spark, "text string", texts), "text"
    ).collect():
        links[text].add(link)
    for left, right in combinations(texts, 2):
        assert bool(links[left] & links[right]) == (edit_distance(left, right) == 1)


def test_connected_components_on_long_chain_large_star_and_small_groups(spark):
    chain = [(node + step, f"chain {node}") for node in range(120) for step in (0, 1)]
    star = [(node, "hub") for node in range(1000, 1300)]
    others = [
        (2000, "pair"),
        (2001, "pair"),
        (2001, "pair"),
        (3000, "alone"),
        (3001, None),
        (3002, None),
    ]
    actual = connected_components(
        literal_table(spark, "id bigint, tie string", chain + star + others),
        "id",
        "tie",
    )
    groups = (
        actual.groupBy("component")
        .agg(F.sort_array(F.collect_list("id")))
        .drop("component")
    )
    assert_same_rows(
        groups, [(list(range(121)),), (list(range(1000, 1300)),), ([2000, 2001],)]
    )


def test_finds_frequent_values_in_high_cardinality_column(spark):
    counts = Counter(
        {
            "common": 9000,
            "just enough": 5000,
            "too rare": 4400,
            **{str(n): 1 for n in range(81_600)},
        }
    )
    df = make_single_column_df(
        spark, "value string", [*counts.elements(), None]
    ).repartition(5)
    actual = {
        value: (estimate, total)
        for value, estimate, total in find_frequent_values(df, "value", 0.05).collect()
    }
    assert actual.keys() == {"common", "just enough"}
    for value, (estimate, total) in actual.items():
        assert total == 100_000
        assert counts[value] <= estimate <= counts[value] + 500
    assert find_frequent_values(df.limit(0), "value", 0.05).isEmpty()
