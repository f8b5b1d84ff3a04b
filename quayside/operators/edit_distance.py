"""Fuzzy string matching by edit distance, with exact results and no all-pairs comparison."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup


def join_nearest_match(
    texts: DataFrame,
    text_col: str,
    vocabulary: DataFrame,
    entry_col: str,
    max_distance: int,
) -> DataFrame:
    """Inner join each distinct text to its nearest vocabulary entry within ``max_distance`` edits.

    Ties on ``distance`` go to the entry that sorts first. If an entry is split into ``max_distance + 1``
    segments, any matching text contains one of them unchanged, near its original position. Candidates
    are found by joining on those segments, as in Pass-Join (Li, Deng, Wang and Feng, VLDB 2012).
    """
    num_segments = max_distance + 1
    exploded = vocabulary.select(
        "*",
        F.length(entry_col).alias("size"),
        F.explode(F.lit(list(range(num_segments)))).alias("part"),
    )
    segments = exploded.withColumn(
        "segment", _extract_segment(F.col(entry_col), F.lit(0), num_segments)
    )
    probes = (
        texts.select("*", F.inline(_build_probes(max_distance)))
        .withColumn("size", F.length(text_col) - F.col("growth"))
        .filter(F.col("size") >= 0)
    )
    join_keys = {
        "size": "size",
        "part": "part",
        "segment": _extract_segment(F.col(text_col), F.col("shift"), num_segments),
    }
    return (
        lookup(probes, segments, join_keys, "inner")
        .withColumn("distance", F.levenshtein(text_col, entry_col, max_distance))
        .filter(F.col("distance") >= 0)
        .groupBy(*texts.columns)
        .agg(
            F.min_by(
                F.struct(*vocabulary.columns, "distance"),
                F.struct("distance", entry_col),
            ).alias("nearest")
        )
        .select(*texts.columns, "nearest.*")
    )


def build_single_edit_links(texts: DataFrame, text_col: str) -> DataFrame:
    """Return ``(text_col, link)`` rows where distinct texts share a link if and only if their edit distance is 1.

    A link is the prefix and suffix around a wildcard gap that spans zero or one characters.
    """
    gap, width = F.col("gap"), F.col("width")
    link = F.struct(
        F.left(text_col, gap).alias("before"),
        F.substr(text_col, gap + width + 1).alias("after"),
    )
    return (
        texts.select(
            text_col, F.explode(F.sequence(F.lit(0), F.length(text_col))).alias("gap")
        )
        .withColumn("width", F.explode(F.lit([0, 1])))
        .filter(gap + width <= F.length(text_col))
        .select(text_col, link.alias("link"))
    )


def _extract_segment(text: Column, shift: Column, num_segments: int) -> Column:
    """Extract the substring at the position of segment ``part`` in an entry of length ``size``, offset by ``shift``."""
    start, end = (
        F.floor(F.col("size") * (F.col("part") + step) / num_segments).cast("int")
        for step in (0, 1)
    )
    return F.when(start + shift >= 0, F.substr(text, start + shift + 1, end - start))


def _build_probes(max_distance: int) -> Column:
    """Build the ``(growth, part, shift)`` combinations to probe, where ``growth`` is text length minus entry length.

    At least one unchanged segment has at most ``part`` edits before it and ``max_distance - part``
    after it, which bounds its shift relative to either end of the string.
    """
    offsets = range(-max_distance, max_distance + 1)
    probes = (
        f"named_struct('growth', {growth}, 'part', {part}, 'shift', {shift})"
        for growth, part, shift in product(offsets, range(max_distance + 1), offsets)
        if abs(shift) <= part and abs(growth - shift) <= max_distance - part
    )
    return F.expr(f"array({', '.join(probes)})")
