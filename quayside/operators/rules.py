"""Row labelling with prioritized pattern rules.

A rule is a row ``(rule_set, priority, field, pattern, label)``. Its pattern is a case-insensitive
LIKE pattern matched against the field's entire value: ``%`` matches any sequence of characters,
``_`` matches one, and there is no escape character. Within a set, the lowest priority value wins.

Evaluating hundreds of patterns per row is slow, so rules are indexed by the pattern's longest
literal substring (the ``needle`` column). Only rules whose literal occurs in the value are evaluated.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quayside.functions.text import ColumnOrName
from quayside.operators.joins import lookup
from quayside.operators.substrings import substring_join

RULE_FIELDS = ("goods", "operation_type")
# Up to this many rules are inlined in the query plan; larger rule tables are joined.
MAX_INLINE_RULES = 5_000

_INDEX_TYPE = "map<string, array<struct<rule_set: string, priority: int, label: string, like: string>>>"


def with_matching_rules(
    df: DataFrame,
    rules: DataFrame,
    fields: Sequence[str] = RULE_FIELDS,
    max_inline: int = MAX_INLINE_RULES,
) -> DataFrame:
    """Add a ``matches`` column with every rule that matches the row, sorted by rule set and priority.

    Rules on columns outside ``fields`` are ignored, and null values never match. A rule table
    of at most ``max_inline`` rows is applied without a shuffle.
    """
    indexed_rules = _index_rules(rules.filter(F.col("field").isin(*fields)))
    inline_rules = indexed_rules.limit(max_inline + 1).collect()
    if len(inline_rules) > max_inline:
        return _match_by_join(df, indexed_rules, fields)
    field_matches = (
        _match_inline(F.lower(name), [row for row in inline_rules if row.field == name])
        for name in fields
    )
    return df.withColumn(
        "matches", F.sort_array(F.flatten(F.array_compact(F.array(*field_matches))))
    )


def first_matching_rule(matches: ColumnOrName, rule_set: Column | str) -> Column:
    """Return the first rule in ``matches`` that belongs to ``rule_set``, or null if there is none."""
    return F.get(F.filter(matches, lambda rule: rule["rule_set"] == rule_set), 0)


def with_labels(
    df: DataFrame, rules: DataFrame, rule_sets: Mapping[str, str]
) -> DataFrame:
    """For each ``column: rule set`` entry, add the label of the set's first matching rule, or null."""
    matched = with_matching_rules(
        df, rules.filter(F.col("rule_set").isin(*rule_sets.values()))
    )
    labels = {
        name: first_matching_rule("matches", rule_set)["label"]
        for name, rule_set in rule_sets.items()
    }
    return matched.withColumns(labels).drop("matches")


def _index_rules(rules: DataFrame) -> DataFrame:
    """Return ``(field, needle, rule)`` rows. ``rule.like`` is null when a substring match is sufficient."""
    pattern = F.lower("pattern")
    literals = F.transform(
        F.split(pattern, "[%_]"),
        lambda literal: F.struct(F.length(literal), literal.alias("text")),
    )
    like_pattern = F.when(
        ~pattern.rlike(r"\A%+[^%_]*%+\z"),
        F.replace(pattern, F.lit("\\"), F.lit("\\\\")),
    )
    return rules.select(
        "field",
        F.array_max(literals)["text"].alias("needle"),
        F.struct("rule_set", "priority", "label", like_pattern.alias("like")).alias(
            "rule"
        ),
    )


def _verify_match(value: Column, rule: Column) -> Column:
    return rule["like"].isNull() | F.like(value, rule["like"])


def _match_inline(value: Column, rules: Sequence[Row]) -> Column:
    """Return the rules that match ``value``, using a single regex scan for all their literals."""
    rules_by_literal = defaultdict(list)
    for row in rules:
        rules_by_literal[row.needle].append(row.rule.asDict())
    # The regex captures only the longest literal at each position, so include the rules for its prefixes too.
    candidates = {
        literal: [
            rule
            for end in range(len(literal) + 1)
            for rule in rules_by_literal.get(literal[:end], ())
        ]
        for literal in rules_by_literal
    }
    index = F.from_json(F.lit(json.dumps(candidates)), _INDEX_TYPE)
    if not candidates:
        return F.flatten(F.map_values(index))
    found_literals = F.array_distinct(
        F.regexp_extract_all(value, F.lit(_build_substring_regex(rules_by_literal)), 1)
    )
    rules_to_verify = F.array_distinct(
        F.flatten(
            F.transform(found_literals, lambda literal: F.element_at(index, literal))
        )
    )
    return F.filter(rules_to_verify, lambda rule: _verify_match(value, rule))


def _build_substring_regex(literals: Iterable[str]) -> str:
    """Build a regex that captures the longest literal at each position, grouping alternatives by first character."""
    suffixes_by_prefix = defaultdict(list)
    for literal in sorted(literals, key=len, reverse=True):
        suffixes_by_prefix[re.escape(literal[:1])].append(re.escape(literal[1:]))
    return (
        "(?=("
        + "|".join(
            f"{prefix}(?:{'|'.join(suffixes)})"
            for prefix, suffixes in suffixes_by_prefix.items()
        )
        + "))"
    )


def _match_by_join(
    df: DataFrame, indexed_rules: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Match each distinct combination of field values once, then join the results back to ``df``."""
    join_key = F.struct(*(F.lower(name).alias(name) for name in fields))
    field_map = F.create_map(
        *(part for name in fields for part in (F.lit(name), F.col(f"subject.{name}")))
    )
    values = (
        df.select(join_key.alias("subject"))
        .distinct()
        .select("*", F.explode(field_map).alias("tested", "value"))
    )
    matches = (
        substring_join(values, "value", indexed_rules, "needle")
        .filter(
            (F.col("field") == F.col("tested"))
            & _verify_match(F.col("value"), F.col("rule"))
        )
        .groupBy("subject")
        .agg(F.sort_array(F.collect_set("rule")).alias("matches"))
    )
    return lookup(df, matches, {"subject": join_key}).withColumn(
        "matches", F.coalesce("matches", F.array())
    )
