"""A substring ("text contains pattern") join built from equi-joins, for inputs of any size.

An n-gram index counts each n-gram's occurrences in the texts and in the literal patterns, and each pattern is
anchored on its rarest n-gram. References with a common prefix are therefore found by their serial numbers, and a
pattern with an n-gram that occurs in no text is dropped immediately. Most such patterns are pruned before
indexing, by testing their last n-gram against a Bloom filter of the texts' n-grams.

Wherever a text contains an anchor, candidate substrings are extracted using the offsets and lengths of that
anchor's patterns, then joined to the patterns. A text is never compared with a pattern it does not contain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import ColumnOrName, as_column
from quayside.operators.joins import lookup
from quayside.operators.prefilter import bloom_prefilter
from quayside.operators.skew import find_hot_keys_from_counts
from quayside.workspace import stage_table

# Each pattern uses the first n-gram size that does not exceed its length.
NGRAM_SIZES = (8, 4, 2, 1, 0)


def substring_join(
    texts: DataFrame, text_col: ColumnOrName, patterns: DataFrame, pattern_col: str
) -> DataFrame:
    """Join ``texts`` to the literal ``patterns`` they contain, returning one row per occurrence.

    Both inputs are scanned several times, so pass materialized tables.
    """
    ngrams = explode_ngrams(
        texts,
        text_col,
        patterns.agg(F.collect_set(_choose_ngram_size(pattern_col))).first()[0],
    )
    patterns = stage_table(
        bloom_prefilter(
            patterns,
            F.right(pattern_col, _choose_ngram_size(pattern_col)),
            ngrams,
            "_gram",
        ),
        "needles",
    )
    anchors = stage_table(find_rarest_ngrams(ngrams, patterns, pattern_col), "anchors")
    anchor_count = anchors.count()
    # A short pattern may have no rare n-gram. Find these hot keys from the index counts so the joins can be salted.
    hot_ngrams = find_hot_keys_from_counts(anchors, ["_gram"], "in_texts")
    hot_patterns = (
        find_hot_keys_from_counts(anchors, [pattern_col], "in_texts")
        if hot_ngrams
        else hot_ngrams
    )

    spans = anchors.select(
        "_gram", "_offset", F.length(pattern_col).alias("_length")
    ).distinct()
    filtered_ngrams = bloom_prefilter(ngrams, "_gram", anchors, "_gram", anchor_count)
    anchor_matches = lookup(
        filtered_ngrams, spans, ["_gram"], "inner", salt="rows", hot=hot_ngrams
    ).filter("_start > _offset")
    substrings = anchor_matches.withColumn(
        pattern_col, F.substr("_text", F.col("_start") - F.col("_offset"), "_length")
    )
    candidates = substrings.filter(F.length(pattern_col) == F.col("_length")).drop(
        "_text", "_gram", "_start", "_length"
    )
    # When an anchor has many spans, most candidates match no pattern. Prefilter to avoid shuffling their full rows.
    join_key = F.struct(pattern_col, "_offset")
    filtered_candidates = bloom_prefilter(
        candidates, join_key, anchors, join_key, anchor_count
    )
    anchored_patterns = lookup(
        patterns, anchors.select(pattern_col, "_offset"), [pattern_col], "inner"
    )
    return lookup(
        filtered_candidates,
        anchored_patterns,
        [pattern_col, "_offset"],
        "inner",
        salt="rows",
        hot=hot_patterns,
    ).drop("_offset")


def explode_ngrams(
    texts: DataFrame, text_col: ColumnOrName, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return one row per n-gram of the given sizes, adding ``_text``, ``_gram`` and its 1-based ``_start``."""
    text_length = F.length("_text")
    ngram_size = F.col("_width")
    # An empty pattern matches once, at position 1.
    starts = F.sequence(
        F.lit(1), F.when(ngram_size == 0, 1).otherwise(text_length - ngram_size + 1)
    )
    return (
        texts.withColumn("_text", as_column(text_col))
        .withColumn("_width", F.explode(F.lit(list(ngram_sizes)).cast("array<int>")))
        .filter(text_length >= ngram_size)
        .withColumn("_start", F.explode(starts))
        .withColumn("_gram", F.substr("_text", "_start", "_width"))
        .drop("_width")
    )


def find_rarest_ngrams(
    ngrams: DataFrame, patterns: DataFrame, pattern_col: str
) -> DataFrame:
    """Return the anchor of each pattern that may match: its rarest ``_gram``, ``_offset`` and ``in_texts`` count.

    Candidate n-grams overlap by half, so a few per pattern are enough to cover every character.
    """
    ngram_size = _choose_ngram_size(pattern_col)
    last_offset = F.length(pattern_col) - ngram_size
    offsets = F.array_union(
        F.sequence(
            F.lit(0), last_offset, F.greatest(F.shiftright(ngram_size, 1), F.lit(1))
        ),
        F.array(last_offset),
    )
    candidates = patterns.select(pattern_col, F.explode(offsets).alias("_offset"))
    candidates = candidates.withColumn(
        "_gram", F.substr(pattern_col, F.col("_offset") + 1, ngram_size)
    )

    occurrences = ngrams.select("_gram", F.lit(True).alias("in_text")).union(
        candidates.select("_gram", F.lit(False))
    )
    index = occurrences.groupBy("_gram").agg(
        F.count_if("in_text").alias("in_texts"), F.count("*").alias("frequency")
    )
    shared_ngrams = index.filter("in_texts > 0 AND frequency > in_texts")
    candidate_counts = lookup(candidates, shared_ngrams, ["_gram"], salt="rows")
    # An n-gram that occurs in no text has a null frequency, so it sorts first and its pattern is dropped.
    rarest = candidate_counts.groupBy(pattern_col).agg(
        F.min(F.struct("frequency", "_offset", "_gram", "in_texts")).alias("anchor")
    )
    return (
        rarest.select(pattern_col, "anchor.*")
        .filter(F.isnotnull("frequency"))
        .drop("frequency")
    )


def _choose_ngram_size(pattern_col: str) -> Column:
    return F.coalesce(
        *(F.when(F.length(pattern_col) >= size, size) for size in NGRAM_SIZES)
    )
