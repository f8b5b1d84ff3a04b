"""Point-in-time filtering of crawled URLs against a blocklist, using only DataFrame operations.

The blocklist is a change log of entries ``(pattern, action, category, dated_at, expires_at)``. A pattern is a
domain, which also matches its subdomains, optionally followed by a path, which matches everything below it. The
action is ``block``, ``allow`` (an exception to a broader block) or ``remove``. An entry is valid from its
date until the pattern's next entry, or until it expires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.columns import unique_column_name
from quayside.operators.columns import quoted, require_columns
from quayside.operators.joins import lookup
from quayside.operators.ordering import (
    WindowFunction,
    Lead,
    apply_group_windows,
    apply_global_windows,
)
from quayside.operators.prefilter import bloom_prefilter
from quayside.sources.files import unescape_name
from quayside.workspace import stage_table

# In ascending order of precedence, which breaks ties between entries with the same pattern and date.
ACTIONS = ["remove", "allow", "block"]
# Groups 1 and 2 capture the host and path. Unlike ``parse_url``, this also accepts patterns and malformed URLs.
URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::[0-9]*)?(/[^?#\s]*|)"
# The ASCII, ideographic, full-width and half-width dots, which all separate the labels of a host.
LABEL_SEPARATOR_PATTERN = "[.。．｡]"


class LastNonNull(WindowFunction):
    """The last non-null ``value`` up to and including the current row (forward fill)."""

    def summary(self, position):
        return F.max_by(self.value, F.when(F.isnotnull(self.value), position))

    def carry(self, summary, slice_window):
        return F.last(summary, ignorenulls=True).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def result(self, rows, carried):
        running_window = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.coalesce(
            F.last(self.value, ignorenulls=True).over(running_window), carried
        )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert blocklist entries to ``(pattern, action, category, valid_from, valid_to)`` intervals.

    ``valid_to`` is exclusive, and null for an open-ended interval. Patterns are normalised, and a
    pattern's intervals never overlap. An undated entry is treated as having always been valid.
    Entries without a host or a known action are ignored, and duplicates count once.
    The ``category`` and ``expires_at`` columns are optional.
    """
    require_columns(entries, ["pattern", "action", "dated_at"], "the list")
    optional_cols = {
        name: F.col(name) if name in entries.columns else F.lit(None)
        for name in ("category", "expires_at")
    }
    labels, segments = _parse_url(F.col("pattern"))
    normalized = entries.select(
        _build_pattern(labels, segments).alias("pattern"),
        F.coalesce(
            F.col("dated_at").try_cast("timestamp"),
            F.lit("0001-01-02").cast("timestamp"),
        ).alias("valid_from"),
        F.array_position(F.lit(ACTIONS), F.lower(F.trim("action")))
        .cast("int")
        .alias("strength"),
        optional_cols["expires_at"].try_cast("timestamp").alias("expires_at"),
        optional_cols["category"].cast("string").alias("category"),
    ).filter((F.col("strength") > 0) & F.col("pattern").rlike("^[^/]"))

    highest_precedence = F.max(
        F.struct(
            "strength",
            F.isnull("expires_at").alias("lasting"),
            "expires_at",
            "category",
        )
    )
    changes = normalized.groupBy("pattern", "valid_from").agg(
        highest_precedence.alias("entry")
    )
    intervals = apply_group_windows(
        changes, ["pattern"], ["valid_from"], superseded_at=Lead("valid_from")
    ).select(
        "pattern",
        F.element_at(F.lit(ACTIONS), F.col("entry.strength")).alias("action"),
        "entry.category",
        "valid_from",
        F.least("superseded_at", "entry.expires_at").alias("valid_to"),
    )
    return intervals.filter(
        (F.col("action") != "remove")
        & _is_before(F.col("valid_from"), F.col("valid_to"))
    )


def flag_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add a ``blocked`` flag and the ``listing`` behind it: the most specific matching interval valid at fetch time.

    The most specific pattern has the longest domain, then the longest path. Host matching is case-insensitive.
    Schemes, credentials, ports, queries and fragments are ignored; percent escapes and dot segments are normalised.
    A capture with no matching pattern, no host or no timestamp is not blocked and has a null ``listing``.
    There is no URL length limit. All rows are preserved, including duplicates, and existing ``blocked`` and
    ``listing`` columns are overwritten. An empty blocklist blocks nothing, and empty ``captures`` yields no rows.
    """
    intervals = stage_table(build_validity_intervals(entries), "list-intervals")
    url = F.col(quoted(url_col)).cast("string")
    time = F.col(quoted(time_col)).try_cast("timestamp")
    fetches = captures.select(url.alias("url"), time.alias("time")).dropna()
    # Most fetches share a pattern such as ``com``, so prefilter map-side to avoid joining on a skewed key.
    candidates = bloom_prefilter(
        _explode_candidate_patterns(fetches, intervals), "pattern", intervals, "pattern"
    )

    active_matches = as_of_join(
        candidates, intervals, "pattern", "time", "listing"
    ).filter(F.isnotnull("listing"))
    listing_col = unique_column_name(captures, "listing")
    most_specific = active_matches.groupBy("url", "time").agg(
        F.max_by("listing", F.struct("labels", "segments")).alias(listing_col)
    )
    flagged = lookup(captures, most_specific, {"url": url, "time": time}, salt="rows")
    flagged = flagged.withColumns(
        {
            "blocked": F.col(listing_col)["action"].eqNullSafe("block"),
            "listing": F.col(listing_col),
        }
    )
    return flagged if listing_col == "listing" else flagged.drop(listing_col)


def as_of_join(
    events: DataFrame, intervals: DataFrame, key: str, time: str, name: str
) -> DataFrame:
    """Add a struct column ``name`` with the interval valid for each event's ``key`` and ``time``, or null if none is.

    Events and interval starts are unioned and globally sorted by key and time, and the latest interval
    is forward-filled. The sorted rows are split into even ranges regardless of key boundaries, so hot
    keys, long histories and many events with the same timestamp do not cause task skew.
    """
    interval_starts = intervals.select(
        key,
        F.col("valid_from").alias(time),
        F.struct(*intervals.columns).alias("opening"),
    )
    timeline = events.unionByName(interval_starts, allowMissingColumns=True).withColumn(
        "origin", F.spark_partition_id()
    )
    sort_keys = [key, time, F.isnull("opening"), F.xxhash64("origin", *events.columns)]
    forward_filled = apply_global_windows(
        timeline, sort_keys, latest=LastNonNull("opening")
    )
    is_active = (F.col("latest")[key] == F.col(key)) & _is_before(
        F.col(time), F.col("latest.valid_to")
    )
    active_interval = F.when(is_active, F.col("latest"))
    return forward_filled.filter(F.isnull("opening")).select(
        *events.columns, active_interval.alias(name)
    )


def _explode_candidate_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each fetch into one row per pattern that could match it, up to the blocklist's maximum depth."""
    max_depths = intervals.agg(
        *(F.max(F.size(parts)) for parts in _parse_url(F.col("pattern")))
    ).first()
    host, path = _parse_url(F.col("url"))
    parsed = fetches.withColumns({"host": host, "path": path}).filter(
        F.size("host") > 0
    )
    for depth_col, parts_col, min_depth, max_depth in zip(
        ("labels", "segments"), ("host", "path"), (1, 0), max_depths
    ):
        depth_limit = F.least(F.size(parts_col), F.lit(max_depth or min_depth))
        parsed = parsed.withColumn(
            depth_col, F.explode(F.sequence(F.lit(min_depth), depth_limit))
        )
    pattern = _build_pattern(
        F.slice("host", -F.col("labels"), "labels"), F.slice("path", 1, "segments")
    )
    return parsed.select("url", "time", "labels", "segments", pattern.alias("pattern"))


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Parse a URL into host labels and path segments, as a browser would."""
    normalized_url = F.replace(url, F.lit("\\"), F.lit("/"))
    host, path = (
        _percent_decode(F.regexp_extract(normalized_url, URL_PATTERN, group))
        for group in (1, 2)
    )
    return F.array_remove(
        F.split(F.lower(host), LABEL_SEPARATOR_PATTERN), ""
    ), _resolve_dot_segments(path)


def _percent_decode(part: Column) -> Column:
    """Decode percent escapes. A bare percent sign is preserved, and valid escapes around it are still decoded."""
    decoded = unescape_name(F.regexp_replace(part, "%(?![0-9A-Fa-f]{2})", "%25"))
    return F.when(part.contains("%"), decoded).otherwise(part)


def _resolve_dot_segments(path: Column) -> Column:
    """Split a path into segments, dropping ``.`` and resolving ``..`` without going above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(
            F.concat(acc, F.array(segment))
        )

    segments = F.array_remove(F.array_remove(F.split(path, "/"), ""), ".")
    return F.when(
        path.contains("/.."),
        F.aggregate(segments, F.slice(segments, 1, 0), apply_segment),
    ).otherwise(segments)


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _is_before(time: Column, end: Column) -> Column:
    return F.isnull(end) | (time < end)
