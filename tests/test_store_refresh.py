"""Tests that an incremental store refresh matches a full load and rewrites only changed partitions."""

from __future__ import annotations

import re
from pathlib import Path
from shutil import copytree
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from quayside.errors import MissingColumnsError, MissingInputError, QuaysideError
from quayside.plans import store_refresh
from quayside.plans.billing_load import summarize_load, write_billing_tables
from quayside.plans.billing_load_sql import CHECKED_BILLING_LOAD
from quayside.plans.ledger_sql import EXPENSE_LEDGER
from quayside.plans.monthly_reports import load_report_store
from quayside.plans.store import (
    BILLING_CALENDAR,
    PAID_CALENDAR,
    Store,
    build_month_filter,
)
from quayside.session import MIN_SPLIT_ROWS_SETTING, changed_settings
from quayside.sources.bundles import PublishRun
from quayside.streaming.runtime import read_file_stream
from quayside.streaming.store import start_store_refresh
from tests.builders import make_df, list_subfolders, write_tables
from tests.comparison import assert_equals_sql, assert_same_rows
from tests.shuffles import measure_shuffle_bytes
from tests.test_store import (
    NO_BROADCAST_SETTINGS,
    EXISTING_BILL_COUNT,
    TABLES,
    TEXT_BYTES,
    WIDE_ROWS,
    make_billed_operation,
    make_long_text,
    paid,
    make_wide_sources,
)

SKEW_SPLIT_SETTINGS = {
    MIN_SPLIT_ROWS_SETTING: "50",
    "spark.sql.shuffle.partitions": "2",
}
# C9 is now billed, which releases its rows from quarantine. C3 gains an earlier month and the header for an
# orphaned stamp. One operation becomes unbilled, a payment moves from C4 to C3, and C2 gets a new stamp.
EXTRACT = {
    "operations": [
        make_billed_operation("9", 6, operation_id=6),
        make_billed_operation("3", 2, operation_id=900),
        make_billed_operation(None, 3, operation_id=5, invoice_date=None),
    ],
    "payments": [
        paid("C3", 40) | {"payment_id": EXISTING_BILL_COUNT + 3},
        paid("C8") | {"payment_id": 9000},
    ],
    "invoices": [{"invoice_id": 77, "prefix": "C", "folio": 3}],
    "invoice_stamps": [{"invoice_id": 3, "uuid": "v"}],
    "entry_references": TABLES["entry_references"],
}


def amended(tables: dict, extract: dict) -> dict:
    result = dict(tables)
    for name, key in store_refresh.SOURCE_KEYS.items():
        upserts = extract.get(name, [])
        keyed_rows = (
            {key: row_id} | row for row_id, row in enumerate(tables[name], start=1)
        )
        result[name] = [
            row
            for row in keyed_rows
            if all(row[key] != upsert[key] for upsert in upserts)
        ] + upserts
    return result


def assert_loaded_from(store: Store, data_dir: str) -> None:
    ledger_df = store.ledger(build_month_filter())
    assert_equals_sql(ledger_df, data_dir, EXPENSE_LEDGER)
    assert not re.search(
        r"\bExchange ", ledger_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_equals_sql(summarize_load(store), data_dir, CHECKED_BILLING_LOAD)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("it's refreshed"))
    data_dir, extract_dir = (
        write_tables(tmp_path_factory.mktemp("tables"), **tables)
        for tables in (TABLES, EXTRACT)
    )
    with changed_settings(spark, SKEW_SPLIT_SETTINGS):
        load_report_store(spark, data_dir, output=store_dir, buckets=4)
        store_refresh.refresh_store(spark, extract_dir, output=store_dir)
    return store_dir


def test_refresh_matches_full_load_when_rows_move_between_invoices_partitions_and_quarantine(
    spark, refreshed, tmp_path
):
    assert_loaded_from(
        Store.open(spark, refreshed), write_tables(tmp_path, **amended(TABLES, EXTRACT))
    )


def test_refresh_rewrites_only_changed_partitions(refreshed):
    changed_partitions = ["2026-01", "2026-01-onward", "2026-02-onward", "2026-06"]
    assert list_subfolders(f"{refreshed}/revision=2/payments") == [
        f"shelf={partition}" for partition in changed_partitions
    ]
    assert list_subfolders(f"{refreshed}/revision=2/paid_operations") == [
        f"period=2026-0{month}" for month in (2, 3, 6)
    ]


def test_refresh_updates_calendars_and_paid_operations(spark, refreshed):
    store = Store.open(spark, refreshed)
    for calendar, march_count in ((PAID_CALENDAR, 3), (BILLING_CALENDAR, 2)):
        expected_counts = {
            "2026-01": 121,
            "2026-02": 1,
            "2026-03": march_count,
            "2026-05": 1,
            "2026-06": 1,
        }
        assert_same_rows(
            store.plain(calendar).select("period", "row_count"), expected_counts.items()
        )
    goods_df = store.paid_operations(
        build_month_filter(["2026-02", "2026-05", "2026-06"])
    ).select("operation_id", "goods")
    assert_same_rows(goods_df, [(900, "VACUNA"), (4, "VACUNA"), (6, None)])


def test_stream_refreshes_relocated_store_and_deduplicates_resent_rows(
    spark, settings, refreshed, tmp_path, output
):
    store_dir = str(copytree(refreshed, tmp_path / "moved"))
    older_payment, latest_payment = (
        paid("C1", day) | {"payment_id": 9001, "recorded_at": f"2026-07-0{day}"}
        for day in (1, 2)
    )
    late_rows = {
        "operations": EXTRACT["operations"][:1],
        "payments": [latest_payment, older_payment, *EXTRACT["payments"]],
    }
    for name, rows in late_rows.items():
        make_df(spark, name, *rows).write.parquet(str(tmp_path / name))
    streams = (
        read_file_stream(spark, str(tmp_path / name), name) for name in late_rows
    )
    with settings(SKEW_SPLIT_SETTINGS):
        start_store_refresh(
            *streams, store_dir, output, make_df(spark, "entry_references")
        ).awaitTermination()

    store = Store.open(spark, store_dir)
    expected_tables = amended(amended(TABLES, EXTRACT), {"payments": [latest_payment]})
    assert_loaded_from(store, write_tables(tmp_path / "raw", **expected_tables))
    input_revisions = {
        Path(file).parts[-5:-3] for file in store.table("paid_operations").inputFiles()
    }
    assert input_revisions == {
        ("moved", f"revision={revision}") for revision in (1, 2, 3)
    }


def test_failed_or_superseded_refresh_publishes_nothing(spark, refreshed, tmp_path):
    store_dir = copytree(refreshed, tmp_path / "store")

    def run_refresh(**extract) -> None:
        store_refresh.apply_extract(spark, extract, str(store_dir))

    with pytest.raises(MissingInputError, match="none of"):
        run_refresh()
    with pytest.raises(MissingInputError, match="entry_references"):
        run_refresh(operations=make_df(spark, "operations"))
    with pytest.raises(
        MissingColumnsError, match="payments lacks required columns: total"
    ):
        run_refresh(payments=make_df(spark, "payments").drop("total"))
    assert list_subfolders(store_dir) == ["_runs", "revision=1", "revision=2"]

    concurrent_publish = patch.object(
        store_refresh, "_refresh_billing", lambda *_: (store_dir / "revision=9").mkdir()
    )
    with concurrent_publish, patch.object(
        store_refresh, "_refresh_paid"
    ), pytest.raises(QuaysideError, match="meanwhile"):
        run_refresh(payments=make_df(spark, "payments"))
    assert list_subfolders(store_dir) == [
        "_runs",
        "revision=1",
        "revision=2",
        "revision=9",
    ]


def test_missing_partition_from_earlier_revision_raises_error(
    spark, refreshed, tmp_path
):
    copytree(f"{refreshed}/revision=2", tmp_path / "revision=2")
    with pytest.raises(
        MissingInputError,
        match="borrowed folder not found at .*revision=1/payments/shelf=2026-03",
    ):
        Store.open(spark, str(tmp_path)).table("payments")


def test_refresh_does_not_shuffle_unrelated_entry_references(
    spark, settings, refreshed, tmp_path
):
    store_dir = str(copytree(refreshed, tmp_path / "store"))
    unrelated_df = spark.range(WIDE_ROWS).select(
        F.concat(F.lit("X"), "id"), F.lit("1"), make_long_text("id")
    )
    references_df = make_df(
        spark, "entry_references", {"reference": "LT7", "goods": "SUERO"}
    ).union(unrelated_df)
    extract = {
        "operations": make_df(
            spark, "operations", make_billed_operation("7", 7, operation_id=901)
        ),
        "entry_references": references_df,
    }
    with settings(SKEW_SPLIT_SETTINGS | NO_BROADCAST_SETTINGS):
        store, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: store_refresh.apply_extract(spark, extract, store_dir)
        )
    assert shuffle_bytes < WIDE_ROWS * TEXT_BYTES / 4
    goods_df = store.paid_operations(build_month_filter(["2026-07"])).select(
        "operation_id", "goods"
    )
    assert_same_rows(goods_df, [(901, "SUERO")])


def test_late_payment_shuffles_existing_rows_in_its_partition_once(
    spark, settings, output
):
    run = PublishRun(spark, output)
    extract = {
        "payments": make_df(spark, "payments", paid("C7", 5) | {"payment_id": 9000})
    }
    write_billing_tables(make_wide_sources(spark), run.staging)
    run.publish()
    with settings(SKEW_SPLIT_SETTINGS | NO_BROADCAST_SETTINGS):
        store, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: store_refresh.apply_extract(spark, extract, output)
        )
    assert shuffle_bytes < 1.5 * WIDE_ROWS * TEXT_BYTES
    assert store.table("payments").agg(F.count("*"), F.sum("total")).first() == (
        WIDE_ROWS + 1,
        WIDE_ROWS + 5,
    )
