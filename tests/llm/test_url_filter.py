"""Tests for the point-in-time URL blocklist join, using synthetic lists and captures."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from quayside.llm import url_filter
from quayside.llm.url_filter import flag_blocked_captures, build_validity_intervals
from quayside.sources.tables import literal_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

ENTRY_SCHEMA = "pattern string, action string, category string, dated_at timestamp_ntz, expires_at timestamp_ntz"
CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz, expected string"


def day(offset: int | None) -> datetime | None:
    return None if offset is None else datetime(2025, 1, 1) + timedelta(offset)


def make_entry(pattern, action, effective_day, expires=None, category="spam") -> tuple:
    return pattern, action, category, day(effective_day), day(expires)


ENTRIES = [
    make_entry("bad.example", "block", 10),
    make_entry("bad.example", "block", 10),
    make_entry("HTTP://Bad.Example./", " Remove", 20),
    make_entry("bad.example", "block", 30, expires=40),
    make_entry("good.bad.example", "allow", 12, expires=15),
    make_entry("news.example/ads", "block", None),
    make_entry("news.example/ads/policy", "allow", 5),
    make_entry("tied.example", "allow", 1),
    make_entry("tied.example", "block", 1),
    make_entry("tied.example", "remove", 1),
    make_entry("stale.example", "block", 9, expires=3),
    make_entry("typo.example", "blok", 1),
    make_entry("/ads", "block", 1),
    make_entry(None, "block", 1),
    make_entry("none.example", None, 1, category=None),
]


def test_builds_non_overlapping_validity_intervals(spark):
    intervals = build_validity_intervals(literal_table(spark, ENTRY_SCHEMA, ENTRIES))
    day_offset_exprs = (
        "greatest(-1, datediff(valid_from, DATE '2025-01-01'))",
        "datediff(valid_to, DATE '2025-01-01')",
    )
    expected = [
        ("bad.example", "block", 10, 20),
        ("bad.example", "block", 30, 40),
        ("good.bad.example", "allow", 12, 15),
        ("news.example/ads", "block", -1, None),
        ("news.example/ads/policy", "allow", 5, None),
        ("tied.example", "block", 1, None),
    ]
    assert_same_rows(
        intervals.selectExpr("pattern", "action", *day_offset_exprs), expected
    )


def test_captures_match_most_specific_entry_active_at_fetch_time(spark):
    page_url = "https://bad.example/a"
    cases = [
        *((page_url, fetch_day, None) for fetch_day in (9, 20, 29, 40, None)),
        *(
            (page_url, fetch_day, "block bad.example")
            for fetch_day in (10, 10, 19, 30, 39)
        ),
        (" HTTPS://user@WWW.Bad.Example.:8080?x=1#top", 11, "block bad.example"),
        ("http://good.bad.example/", 12, "allow good.bad.example"),
        ("http://good.bad.example/", 15, "block bad.example"),
        ("http://notbad.example/bad.example", 11, None),
        ("http://bad.example@other.example/", 11, None),
        ("m.news.example//%61ds/" + "deep/" * 5000, -999, "block news.example/ads"),
        ("http://news.example/adsense", 11, None),
        ("http://news.example/ads/policy/en", 4, "block news.example/ads"),
        ("http://news.example/ads/policy/en", 5, "allow news.example/ads/policy"),
        ("http://tied.example", 1, "block tied.example"),
        *(
            (url, 11, None)
            for url in (
                None,
                "",
                "not a url %zz",
                "/ads",
                "http://[::1]/ads",
                "stale.example",
            )
        ),
    ]
    captures = literal_table(
        spark,
        CAPTURE_SCHEMA,
        [(url, day(fetch_day), expected) for url, fetch_day, expected in cases],
    )
    captures = with_conflicting_columns(
        captures, "listing", "blocked", "pattern", "time"
    )
    flagged = flag_blocked_captures(
        captures, literal_table(spark, ENTRY_SCHEMA, ENTRIES)
    )
    rows = flagged.selectExpr(
        "expected", "concat(listing.action, ' ', listing.pattern) AS found", "blocked"
    ).collect()
    assert flagged.columns == captures.columns and len(rows) == len(cases)
    assert all(
        row.found == row.expected
        and row.blocked == str(row.expected).startswith("block")
        for row in rows
    )


def test_skewed_host_with_long_history_matches_linear_scan(spark, settings):
    rng = random.Random(0)
    hosts = ["hot.example"] * 10 + [f"site{index}.example" for index in range(10)]
    history = {
        (rng.choice(hosts), rng.randrange(0, 600, 7)): rng.choice(["block", "remove"])
        for _ in range(60)
    }

    def get_latest_action(host: str, fetch_day: int) -> str | None:
        prior_entries = [
            (entry_day, action)
            for (name, entry_day), action in history.items()
            if name == host and entry_day <= fetch_day
        ]
        return max(prior_entries)[1] if prior_entries else None

    fetches = [(rng.choice(hosts), rng.randrange(1200)) for _ in range(2000)]
    captures = [
        (
            f"http://{host}/{fetch_day}",
            day(fetch_day),
            get_latest_action(host, fetch_day),
        )
        for host, fetch_day in fetches
    ]
    entries = literal_table(
        spark,
        ENTRY_SCHEMA,
        [
            make_entry(host, action, entry_day)
            for (host, entry_day), action in history.items()
        ],
    )
    with settings(
        {
            "spark.quayside.minSplitRows": "10",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        flagged = flag_blocked_captures(
            literal_table(spark, CAPTURE_SCHEMA, captures),
            entries.drop("category", "expires_at"),
        )
        assert_same_rows(
            flagged.drop("listing"),
            [(*capture, capture[2] == "block") for capture in captures],
        )
        assert "Python" not in flagged._jdf.queryExecution().executedPlan().toString()


def test_handles_empty_blocklist_and_empty_captures(spark):
    captures = literal_table(
        spark, CAPTURE_SCHEMA, [("http://bad.example", day(11), None)]
    )
    assert [
        row.blocked
        for row in flag_blocked_captures(
            captures, literal_table(spark, ENTRY_SCHEMA)
        ).collect()
    ] == [False]
    assert (
        flag_blocked_captures(
            captures.limit(0), literal_table(spark, ENTRY_SCHEMA, ENTRIES)
        ).collect()
        == []
    )


def test_dot_segments_and_escapes_do_not_bypass_blocklist(spark):
    entries = [
        make_entry("example.com/bad", "block", 0),
        make_entry("evil.com", "block", 0),
    ]
    paths = ("/./bad", "/x/../bad", "/../../bad", "/x/%2E%2e/bad", "/%62ad/%", "\\bad")
    blocked = [
        *(f"example.com{path}" for path in paths),
        "%65vil.com",
        "EVIL。com/x",
        "evil.com\\@example.com",
    ]
    allowed = ["example.com/bad/../ok", "example.com/bad..", "example.com/..bad"]
    captures = literal_table(
        spark,
        CAPTURE_SCHEMA,
        [(f"https://{url}", day(1), url) for url in blocked + allowed],
    )
    flagged = flag_blocked_captures(
        captures, literal_table(spark, ENTRY_SCHEMA, entries)
    )
    assert_same_rows(
        flagged.select("expected", "blocked"),
        [(url, url in blocked) for url in blocked + allowed],
    )


def test_blocked_top_level_domain_does_not_cause_partition_skew(
    spark, settings, monkeypatch
):
    def join_with_skew_check(events, *args, original_join=url_filter.as_of_join):
        for df in (events, joined := original_join(events, *args)):
            assert (
                max(Counter(df.select(F.spark_partition_id()).collect()).values())
                < 20_000 / 2
            )
        return joined

    captures = spark.range(20_000, numPartitions=8).selectExpr(
        "id || '.com' AS url", "DATE '2025-02-01' AS fetched_at"
    )
    monkeypatch.setattr(url_filter, "as_of_join", join_with_skew_check)
    no_broadcast_or_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(no_broadcast_or_aqe_conf):
        flagged = flag_blocked_captures(
            captures,
            literal_table(spark, ENTRY_SCHEMA, [make_entry("com", "block", 0)]),
        )
        assert flagged.filter("blocked").count() == 20_000
