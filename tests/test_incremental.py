"""Tests that incremental updates minimize rewrites, recover from interruptions and are idempotent."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pytest

from quayside.plans import incremental
from quayside.plans.tracking_sheets import values_as_fields, extract_sheet_records
from quayside.sources.tables import literal_table
from quayside.sources.versions import VersionedTable
from tests.builders import (
    make_df,
    make_sheet_rows,
    read_parquet_rows,
    list_subfolders,
    write_tables,
)
from tests.comparison import assert_same_rows


def fail_before_commit_marker():
    return patch("quayside.sources.versions.touch", side_effect=OSError("interrupted"))


def test_refresh_rewrites_only_periods_with_new_rows(spark, output):
    def make_operations(*rows: tuple[int, str]):
        return make_df(
            spark,
            "operations",
            *({"operation_id": row_id, "pay_date": day} for row_id, day in rows),
        )

    table = VersionedTable(spark, output)
    incremental.refresh_periods(
        table, make_operations((1, "2026-01-05"), (2, "2026-02-05"))
    )
    late_df = make_operations(
        (1, "2026-01-05"), (3, "2026-02-06"), (4, "2026-03-01"), (5, None)
    )
    with fail_before_commit_marker(), pytest.raises(OSError):
        incremental.refresh_periods(table, late_df)
    assert table.latest_periods().count() == 2

    assert incremental.refresh_periods(table, late_df) == ["2026-02", "2026-03"]
    assert incremental.refresh_periods(table, late_df) == []
    assert table.periods() == {"2026-01": 0, "2026-02": 1, "2026-03": 1}
    assert_same_rows(
        table.latest_periods().select("operation_id"), [(1,), (2,), (3,), (4,)]
    )


def test_upsert_applies_newer_records_and_new_columns_but_ignores_stale_records(
    spark, output
):
    def make_records(*rows: dict):
        return extract_sheet_records(make_df(spark, "tracking_rows", *rows))

    table = VersionedTable(spark, output)
    incremental.upsert_records(
        table,
        make_records(
            *make_sheet_rows(
                "b.xlsx", "2025-06-01", ["CONCAT", "ETA"], ["k1", "b"], ["k2", "b"]
            )
        ),
    )
    updates_df = make_records(
        *make_sheet_rows(
            "a.xlsx",
            "2024-06-01",
            ["CONCAT", "ETA", "X"],
            ["k1", "a"],
            [None, "a", "keyless"],
        ),
        *make_sheet_rows("c.xlsx", "2026-06-01", ["CONCAT", "NUEVA"], ["k2", "c"]),
    )
    with fail_before_commit_marker(), pytest.raises(OSError):
        incremental.upsert_records(table, updates_df)
    assert incremental.read_consolidated_records(table).count() == 2

    assert [incremental.upsert_records(table, updates_df) for _ in range(2)] == [2, 0]
    assert table.versions() == [0, 1]
    assert_same_rows(
        incremental.read_consolidated_records(table).select(values_as_fields()),
        [
            (["CONCAT=k1", "ETA=b"],),
            (["CONCAT=k2", "NUEVA=c"],),
            (["ETA=a", "X=keyless"],),
        ],
    )


def test_upsert_reads_only_affected_buckets_and_writes_only_changed_records(
    spark, output
):
    def upsert_file(file_name: str, day: str, keys: range) -> int:
        rows = make_sheet_rows(
            file_name, day, ["CONCAT", "ETA"], *([f"k{key}", day] for key in keys)
        )
        return incremental.upsert_records(
            table, extract_sheet_records(make_df(spark, "tracking_rows", *rows))
        )

    table = VersionedTable(spark, output)
    upsert_file("a.xlsx", "2026-01-01", range(40))
    upsert_file("b.xlsx", "2026-01-02", range(1))
    (affected_bucket,) = list_subfolders(f"{output}/version=1")
    # Corrupt the other buckets so that reading any of them would fail.
    for file in Path(output, "version=0").glob("*/*.parquet"):
        if file.parent.name != affected_bucket:
            file.write_bytes(b"damaged for the test")
    assert upsert_file("c.xlsx", "2026-01-03", range(1)) == 1
    assert (
        list_subfolders(f"{output}/version=2")
        == [affected_bucket]
        != list_subfolders(f"{output}/version=0")
    )
    initial_count, *upsert_counts = (
        len(read_parquet_rows(f"{output}/version={version}/{affected_bucket}"))
        for version in range(3)
    )
    assert initial_count > 1 and upsert_counts == [1, 1]


def test_eighth_upsert_compacts_earlier_versions_and_drops_superseded_records(
    spark, output
):
    table = VersionedTable(spark, output)
    for day, keys in enumerate(("abc", "b"), start=1):
        rows = make_sheet_rows(
            f"{day}.xlsx",
            f"2026-01-0{day}",
            ["CONCAT", "ETA"],
            *([key, "x"] for key in keys),
        )
        incremental.upsert_records(
            table, extract_sheet_records(make_df(spark, "tracking_rows", *rows))
        )
    empty_df = table.read_values("bucket", [1], []).drop("version")
    for version in range(2, 7):
        table.commit(empty_df, version, "bucket")
    rows = make_sheet_rows(
        "8.xlsx", "2026-01-08", ["CONCAT", "ETA"], ["c", "x"], ["d", "x"]
    )
    incremental.upsert_records(
        table, extract_sheet_records(make_df(spark, "tracking_rows", *rows))
    )

    current_df = incremental.read_consolidated_records(table).select(
        "row_key", "first_version", "version"
    )
    assert_same_rows(current_df, [("A", 0, 0), ("B", 0, 1), ("C", 0, 7), ("D", 7, 7)])
    assert {Path(file).parts[-3] for file in current_df.inputFiles()} == {"version=7"}
    assert table.snapshot().count() == 4


def test_reclassification_is_logged_exactly_once_after_failed_log_commit(spark, output):
    table = VersionedTable(spark, f"{output}/classes")
    change_log = VersionedTable(spark, f"{output}/changes")
    catalog_df = make_df(
        spark,
        "goods_catalog",
        {"description": "GASA", "list_name": "B"},
        {"description": "gasa", "list_name": "A"},
    )
    rules_df = make_df(
        spark,
        "label_rules",
        {
            "rule_set": "new",
            "priority": 4,
            "field": "goods",
            "pattern": "g%",
            "label": "C",
        },
    )
    descriptions_df = literal_table(
        spark,
        "operation_id bigint, goods string, operation_type string",
        [(1, "Gasa", None), (2, "x", None)],
    )
    table.commit(
        incremental.assign_single_class(descriptions_df, catalog_df, rules_df, "old")
    )

    original_commit = VersionedTable.commit

    def fail_on_log_commit(target, *args):
        if target is change_log:
            raise OSError("interrupted")
        return original_commit(target, *args)

    with patch.object(VersionedTable, "commit", fail_on_log_commit), pytest.raises(
        OSError
    ):
        incremental.reclassify(table, change_log, catalog_df, rules_df, "new")
    assert incremental.reclassify(
        table, change_log, catalog_df, rules_df, "new"
    ).isEmpty()
    assert_same_rows(change_log.history(), [(1, "Gasa", "A", "C", 4, 1)])
    assert_same_rows(
        table.snapshot().select("operation_id", "goods_class"),
        [(1, "C"), (2, "SIN CLASIFICACION")],
    )


def test_new_extracts_are_merged_into_existing_tables(spark, tmp_path, output):
    for number in (1, 2):
        extract_dir = write_tables(
            tmp_path / str(number),
            operations=[{"operation_id": number, "pay_date": "2026-01-05"}],
            tracking_rows=make_sheet_rows(
                f"{number}.xlsx", "2026-01-01", ["CONCAT", "ETA"], ["k", "lunes"]
            ),
        )
        period_counts_df = incremental.add_operations(
            spark, extract_dir, output=f"{output}/operations"
        )
        tracking_df = incremental.add_tracking_files(
            spark, extract_dir, output=f"{output}/tracking"
        )
        assert_same_rows(period_counts_df, [("2026-01", number)])
        assert_same_rows(tracking_df.select("file_name"), [(f"{number}.xlsx",)])
