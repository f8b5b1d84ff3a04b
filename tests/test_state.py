"""Tests that the cost of a batch scales with its own size, not with the accumulated state."""

from __future__ import annotations

import random
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from quayside.errors import MissingInputError
from quayside.operators.bitmaps import build_dictionary, count_bitmaps, to_bitmaps
from quayside.plans.publishing import PublishLog
from quayside.plans.volumes import (
    MEMBER_KEY,
    exact_reference_volumes,
    compute_rolling_volumes,
    read_stored_volumes,
)
from quayside.session import STATE_STORE_SETTINGS
from quayside.sources import versions
from quayside.sources.tables import literal_table
from quayside.sources.versions import VersionedTable
from quayside.streaming import operations, paperwork, state
from quayside.streaming.runtime import read_file_stream
from tests.builders import make_df, make_sheet_rows, write_tables
from tests.comparison import assert_same_rows

BATCH_KEYS, TABLE_KEYS = 10_000, 1_000_000


def test_bytes_written_after_restart_scale_with_batch_size_not_table_size(
    spark, tmp_path, output
):
    def ingest_batch(name: str, day: int, key_step: int) -> dict[Path, int]:
        metadata_exprs = (
            f"concat('{name}', id DIV 100000, '.xlsx') AS file_name",
            "'Track and Trace' AS sheet",
        )
        metadata_exprs += (f"TIMESTAMP_NTZ '2026-01-0{day}' AS modified_at",)
        cells_expr = f"array(string(id), '{name}') AS cells"
        body_df = spark.range(0, TABLE_KEYS, key_step).selectExpr(
            *metadata_exprs, "int(id + 2) AS row_no", cells_expr
        )
        headers_df = spark.range(0, TABLE_KEYS, 100_000).selectExpr(
            *metadata_exprs, "1", "array('CONCAT', 'ESTATUS')"
        )
        body_df.union(headers_df).write.parquet(str(tmp_path / "rows"), mode="append")
        stream_df = read_file_stream(spark, str(tmp_path / "rows"), "tracking_rows")
        paperwork.start_tracking_latest(stream_df, output).awaitTermination()
        return {
            file: file.stat().st_size
            for file in Path(output).rglob("*")
            if file.is_file()
        }

    with pytest.raises(MissingInputError):
        paperwork.read_tracking_latest(spark, output)
    initial_sizes = ingest_batch("old", 1, 1)
    updated_sizes = ingest_batch("new", 2, TABLE_KEYS // BATCH_KEYS)
    bytes_written = sum(
        size for file, size in updated_sizes.items() if file not in initial_sizes
    )
    assert 0 < bytes_written < 3 * sum(initial_sizes.values()) * BATCH_KEYS / TABLE_KEYS

    def count_by_status(after_batch: int | None):
        latest_df = paperwork.read_tracking_latest(spark, output, after_batch)
        return latest_df.groupBy(F.get("fields", 1), "seen_count").count()

    assert_same_rows(
        count_by_status(None),
        [("ESTATUS=old", 1, TABLE_KEYS - BATCH_KEYS), ("ESTATUS=new", 2, BATCH_KEYS)],
    )
    assert_same_rows(count_by_status(0), [("ESTATUS=old", 1, TABLE_KEYS)])


def test_change_feed_reads_only_requested_changelogs_in_unconfigured_session(
    spark, tmp_path, output
):
    def ingest_batch(name: str, day: int, *keys: str | None) -> None:
        records = ([key, name, "-"] for key in keys)
        rows = make_sheet_rows(
            f"{name}.xlsx", f"2026-01-0{day}", ["CONCAT", "ESTATUS", "ETA"], *records
        )
        make_df(session, "tracking_rows", *rows).write.parquet(
            landing_dir, mode="append"
        )
        paperwork.start_tracking_latest(
            read_file_stream(session, landing_dir, "tracking_rows"), output
        ).awaitTermination()

    def read_changes(after_batch: int):
        changes_df = paperwork.read_tracking_changes(session, output, after_batch)
        return changes_df.select("batch_id", "row_key", "file_name", "seen_count")

    session = spark.newSession()
    landing_dir = str(tmp_path / "rows")
    session.conf.set("spark.sql.shuffle.partitions", 2)
    for setting in STATE_STORE_SETTINGS:
        session.conf.unset(setting)
    ingest_batch("new", 5, "A", "B", "B")
    ingest_batch("old", 1, "B", "C", None)
    second_batch_changes = [
        (1, "B", "new.xlsx", 3),
        (1, "C", "old.xlsx", 1),
        (1, None, "old.xlsx", 1),
    ]
    assert_same_rows(
        read_changes(-1),
        [(0, "A", "new.xlsx", 1), (0, "B", "new.xlsx", 2), *second_batch_changes],
    )

    for changelog in (
        first_batch_changelogs := list(Path(output).rglob("1.changelog"))
    ):
        changelog.write_bytes(b"deliberately corrupted for the test")
    assert first_batch_changelogs and read_changes(1).isEmpty()
    assert_same_rows(read_changes(0), second_batch_changes)
    with patch.object(state, "list_names", return_value=["1"]), pytest.raises(
        MissingInputError, match="batch 0"
    ):
        read_changes(-1)


def test_monthly_shipment_counts_update_incrementally_and_merge_into_spans(
    spark, settings, tmp_path, output
):
    def ingest_batch(*rows: tuple) -> None:
        for processed_file in landing_dir.glob("*.parquet"):
            processed_file.write_bytes(b"deliberately corrupted for the test")
        records = (
            dict(zip(("operation_id", "pay_date", "reference"), row), duty=1)
            for row in rows
        )
        make_df(spark, "operations", *records).write.parquet(
            str(landing_dir), mode="append"
        )
        stream_df = read_file_stream(spark, str(landing_dir), "operations")
        operations.start_period_reports(
            stream_df, output, PublishLog(spark, str(tmp_path / "log"))
        ).awaitTermination()

    landing_dir = tmp_path / "landing"
    with settings({"spark.sql.shuffle.partitions": "2"}):
        ingest_batch(
            (9, "2026-01-05", "a"),
            (1 << 40, "2026-01-05", "b"),
            (7, "2026-03-01", None),
        )
        ingest_batch(
            (-3, "2026-01-06", "a"),
            (0, "2026-01-06", "c"),
            (2, "2026-02-01", "b"),
            (3, "2026-02-01", "d"),
        )
    monthly_df = operations.read_period_reports(spark, output).select(
        "period", "operation_count", "reference_count"
    )
    assert_same_rows(
        monthly_df, [("2026-01", 4, 3), ("2026-02", 2, 2), ("2026-03", 1, 0)]
    )
    assert_same_rows(
        operations.read_span_totals(spark, output),
        [("2026-01", 6, 4, 6), ("2026-03", 1, 0, 1)],
    )


def test_directory_listing_count_does_not_grow_with_batch_id(spark, output):
    def commit_and_get_listed_dirs(batch_id: int) -> list[str]:
        VersionedTable(spark, output).commit(
            df.filter("id < 2"), batch_id - 1, "period"
        )
        with patch.object(
            versions, "list_names", wraps=versions.list_names
        ) as list_names_spy:
            VersionedTable(spark, output).commit(
                df.filter("id > 0"), batch_id, "period"
            )
            assert VersionedTable(spark, output, batch_id + 1).periods() == {
                "0": batch_id - 1,
                "1": batch_id,
                "2": batch_id,
            }
        return [Path(call.args[1]).name for call in list_names_spy.call_args_list]

    df = spark.range(3).selectExpr("id", "string(id) AS period")
    assert (commit_and_get_listed_dirs(5), commit_and_get_listed_dirs(500)) == (
        ["version=5"],
        ["version=500"],
    )


def test_merged_bitmap_counts_match_count_distinct(spark):
    df = spark.range(200_000).selectExpr(
        "id % 7 AS month", "nullif(hash(id) % 60000, 0) AS value"
    )
    dictionary_df = build_dictionary(df, "value", ["month"])
    assert (
        len(
            set(
                dictionary_df.agg(
                    F.count("*"), F.max("value_id"), F.count_distinct("value_id")
                ).first()
            )
        )
        == 1
    )
    bitmaps_df = to_bitmaps(
        df.join(dictionary_df, "value", "left"), ["month"], "value_id"
    )
    span = F.expr("month DIV 2").alias("span")
    expected_df = df.groupBy(span).agg(F.count_distinct("value"))
    assert_same_rows(
        count_bitmaps(bitmaps_df.select("*", span), ["span"], "n"), expected_df
    )


def test_read_stored_volumes_supports_non_adjacent_months(spark, tmp_path, output):
    shipments = [("01", "a"), ("02", "b"), ("03", "a"), ("03", "c")]
    rows = [
        {"pay_date": f"2026-{month}-01", "reference": reference, "client": " ACME"}
        for month, reference in shipments
    ]
    exact_reference_volumes(
        spark, write_tables(tmp_path / "data", operations=rows), output=output
    )
    expected = [("client", "ACME", 2), ("family", "SIN FAMILIA", 2)]
    assert_same_rows(
        read_stored_volumes(spark, output, ["2026-01", "2026-03"]), expected
    )


@pytest.mark.parametrize("months", [1, 3])
def test_rolling_counts_match_set_unions_across_gaps_years_and_id_ranges(spark, months):
    def format_period(month: int) -> str:
        return f"{2025 + month // 12}-{month % 12 + 1:02d}"

    def count_distinct_ids(start: int, end: int) -> int:
        return len(
            set().union(
                *(ids for month, ids in ids_by_month.items() if start <= month <= end)
            )
            - {None}
        )

    def build_expected_row(month: int) -> tuple:
        new_count = count_distinct_ids(0, month) - count_distinct_ids(0, month - 1)
        trailing_count = count_distinct_ids(month + 1 - months, month)
        return (
            format_period(month),
            count_distinct_ids(month, month),
            new_count,
            trailing_count,
            count_distinct_ids(month - month % 12, month),
        )

    rng = random.Random(0)
    ids_by_month = {
        month: rng.sample(range(1, 200_000, 9_000), 6)
        for month in (8, 9, 10, 12, 13, 17, 19, 30)
    } | {11: [None]}
    rows = [
        ("client", "ACME", format_period(month), shipment_id)
        for month, ids in ids_by_month.items()
        for shipment_id in ids
    ]
    facts_df = literal_table(
        spark, "dimension string, member string, period string, id long", rows
    )
    bitmaps_df = to_bitmaps(facts_df, ["period", *MEMBER_KEY], "id")
    assert_same_rows(
        compute_rolling_volumes(bitmaps_df, months).drop(*MEMBER_KEY),
        map(build_expected_row, ids_by_month),
    )
