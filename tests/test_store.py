"""Tests for the typed store: load reconciliation, partition pruning by month and atomic bundle publishing."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path
from shutil import copytree
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from quayside.errors import (
    MissingColumnsError,
    MissingInputError,
    LoadReconciliationError,
)
from quayside.operators.filters import ClientScope
from quayside.plans import billing_load, monthly_reports
from quayside.plans.layout import LAYOUT_COLUMNS
from quayside.plans.ledger_sql import EXPENSE_LEDGER
from quayside.plans.publishing import build_month_calendar
from quayside.plans.store import Store, build_month_filter
from quayside.session import MIN_SPLIT_ROWS_SETTING, changed_settings
from quayside.sources.bundles import read_bundles
from quayside.sources.warehouse import read_table_layout
from tests.builders import make_df, read_parquet_rows, list_subfolders, write_tables
from tests.comparison import assert_equals_sql, assert_same_rows
from tests.shuffles import measure_shuffle_bytes

EXISTING_BILL_COUNT = 3000
# Number of wide rows and text size per row. The text is incompressible, so shuffle bytes show how often full rows are shuffled.
WIDE_ROWS, TEXT_BYTES = 2000, 2048
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_billed_operation(folio: str | None, month: int, **overrides) -> dict:
    dates = {
        "invoice_date": f"9/{month}/2026",
        "partner_pay_date": f"2026-{month:02d}-02",
    }
    invoice = {"invoice_series": "C", "invoice_folio": folio, "fee_total": 10}
    return {
        "branch": "CORRESPONSALIAS",
        "client": "ACME",
        "reference": f"LT{folio}",
        **dates,
        **invoice,
        **overrides,
    }


def paid(invoice: str | None, total: int = 1) -> dict:
    return {"invoice_key": invoice, "vendor": "V", "concept": "FLETE", "total": total}


def make_long_text(seed_column: str):
    return F.concat(
        *(
            F.sha2(F.concat_ws(" ", seed_column, F.lit(part)), 512)
            for part in range(TEXT_BYTES // 128)
        )
    )


def make_wide_sources(spark) -> dict:
    """Build sources with one operation and one long-text payment for each of WIDE_ROWS March invoices."""
    ids_df = spark.range(1, WIDE_ROWS + 1, numPartitions=2)
    operations_df = ids_df.crossJoin(
        F.broadcast(make_df(spark, "operations", make_billed_operation("1", 3)))
    )
    payments_df = ids_df.crossJoin(F.broadcast(make_df(spark, "payments", paid("C1"))))
    folio = F.col("id").cast("string")
    row_id = F.col("id")
    payment_columns = {
        "payment_id": row_id,
        "invoice_key": F.concat(F.lit("C"), folio),
        "uuid": make_long_text("id"),
    }
    return {name: make_df(spark, name) for name in billing_load.AMOUNT_COLUMNS} | {
        "operations": operations_df.withColumns(
            {"operation_id": row_id, "invoice_folio": folio}
        ).drop("id"),
        "payments": payments_df.withColumns(payment_columns).drop("id"),
    }


# C1 is a skewed key with many payments and stamps, C2 spans January and March, C3 is in May, and C4 has many operations.
TABLES = {
    "operations": [
        make_billed_operation("1", 3),
        make_billed_operation("2", 1),
        make_billed_operation("2", 3, client="OTRO"),
        make_billed_operation("3", 5),
        make_billed_operation(None, 3),
        make_billed_operation("9", 3, invoice_date="PENDIENTE"),
        *[make_billed_operation("4", 1)] * 120,
    ],
    "payments": [
        *[paid("C1")] * EXISTING_BILL_COUNT,
        *map(paid, (" c2", "C3", "C4", "C4")),
        paid("C9", 7),
        paid(" ", 5),
    ],
    "invoices": [{"prefix": "c", "folio": folio} for folio in (1, 1, 2, 4, 9)] + [{}],
    "invoice_stamps": [{"invoice_id": 1, "uuid": f"u{index}"} for index in range(70)]
    + [{"invoice_id": invoice_id, "uuid": "u"} for invoice_id in (3, 3, 4, 5, 77)],
    "entry_references": [{"reference": "LT3", "goods": "VACUNA"}],
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> tuple[str, str]:
    """Return the paths of the raw tables and of a store loaded from them, with invoices over 50 rows split for skew."""
    store_dir = tmp_path_factory.mktemp("it's loaded")
    data_dir = write_tables(tmp_path_factory.mktemp("raw"), **TABLES)
    with changed_settings(spark, {MIN_SPLIT_ROWS_SETTING: "50"}):
        monthly_reports.load_report_store(
            spark, data_dir, output=str(store_dir), buckets=8
        )
    return data_dir, str(store_dir)


def test_stored_ledger_matches_sql_avoids_shuffle_and_splits_skewed_invoice(
    spark, loaded
):
    data_dir, store_dir = loaded
    ledger_df = Store.open(spark, store_dir).ledger(build_month_filter())
    assert_equals_sql(ledger_df, data_dir, EXPENSE_LEDGER)
    plan = ledger_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and not re.search(r"\bExchange ", plan)
    rows_per_partition = Counter(
        ledger_df.filter("reference = 'LT1' AND kind = 'expense'")
        .select(F.spark_partition_id())
        .collect()
    )
    assert max(rows_per_partition.values()) < EXISTING_BILL_COUNT / 3


def test_unmatched_rows_are_quarantined_unchanged_and_totals_reconcile(spark, loaded):
    store = Store.open(spark, loaded[1])
    rejected_df = store.plain("quarantine/payments").select(
        "reason", "invoice_key", "total"
    )
    assert_same_rows(rejected_df, [("no_operation", "C9", 7), ("no_key", " ", 5)])
    unbilled_df = store.plain("quarantine/operations").select("reason", "invoice_date")
    assert_same_rows(unbilled_df, [("not_billed", "PENDIENTE")])
    expected_totals = [
        ("operations", 126, 1260, 125, 1250, 1, 10),
        ("payments", 3006, 3016, 3004, 3004, 2, 12),
        ("invoices", 6, 0, 4, 0, 2, 0),
        ("invoice_stamps", 75, 0, 73, 0, 2, 0),
    ]
    assert_same_rows(store.plain("figures"), expected_totals)


def test_calendar_filter_prunes_partitions_of_other_months(
    spark, loaded, tmp_path, output
):
    data_dir = loaded[0]
    store_dir = copytree(loaded[1], tmp_path / "moved")
    files = store_dir.glob("revision=1/*/*=*/*.parquet")
    other_month_files = [
        file for file in files if not re.search("2026-03|onward", file.parent.name)
    ]
    assert {file.parents[1].name for file in other_month_files} >= {
        "operations",
        "payments",
        "invoices",
        "paid_operations",
    }
    for file in other_month_files:
        file.write_bytes(b"deliberately corrupted for the test")

    ledger_df = Store.open(spark, str(store_dir)).ledger(
        build_month_filter(publish_on=date(2026, 4, 1))
    )
    assert_equals_sql(
        ledger_df, data_dir, f"FROM ({EXPENSE_LEDGER}) WHERE period = '2026-03'"
    )
    assert (
        "dynamicpruningexpression(period"
        in ledger_df._jdf.queryExecution().executedPlan().toString()
    )
    totals_df = monthly_reports.publish_monthly_reports(
        spark, str(store_dir), spans=["2026-03"], output=output
    )
    assert_same_rows(
        totals_df.filter("report = 'layout'").select("period", "row_count"),
        [("2026-03", 4)],
    )


def test_republish_replaces_only_requested_bundles_and_none_on_failure(
    spark, loaded, output
):
    def publish(*periods: str, **options) -> None:
        monthly_reports.publish_monthly_reports(
            spark, loaded[1], periods=periods, output=output, **options
        )

    def reject_ledger(report: str, df) -> None:
        if report == "ledger":
            raise ValueError("made-up objection")

    publish("2026-03", "2026-05", "2026-06")
    publish("2026-03", scope=ClientScope(["OTRO"]))
    with pytest.raises(ValueError, match="objection"):
        publish("2026-05", scope=ClientScope(["NADIE"]), review=reject_ledger)

    totals_df = monthly_reports.read_published_totals(spark, output).filter(
        "report IN ('layout', 'ledger')"
    )
    expected = [("2026-03", "layout", 2, 1, 0, 0), ("2026-03", "ledger", 2, 3, 0, 21)]
    assert_same_rows(
        totals_df,
        [
            *expected,
            ("2026-05", "layout", 1, 1, 1, 0),
            ("2026-05", "ledger", 1, 2, 0, 11),
        ],
    )
    assert len(list_subfolders(f"{output}/period=2026-06/revision=1")) == 7
    june_df = read_bundles(spark, output, ["layout"], ["2026-06"])["layout"]
    assert june_df.isEmpty() and set(june_df.columns) == {*LAYOUT_COLUMNS, "revision"}


def test_reconciliation_failure_reports_source_and_preserves_previous_revision(
    spark, loaded, tmp_path, monkeypatch
):
    def drop_one_payment(name: str, df, original_in_cells=billing_load._in_cells):
        return original_in_cells(
            name, df.filter("invoice <> 'C3'") if name == "payments" else df
        )

    data_dir = loaded[0]
    store_dir = copytree(loaded[1], tmp_path / "store")
    monkeypatch.setattr(billing_load, "_in_cells", drop_one_payment)
    with pytest.raises(LoadReconciliationError, match="payments") as exc_info:
        billing_load.checked_billing_load(spark, data_dir, output=str(store_dir))
    assert exc_info.value.gaps == {"payments": (1, Decimal(1))}
    assert list_subfolders(store_dir) == ["_runs", "revision=1"]


def test_load_scans_source_once_and_accepts_empty_sources(spark, output):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    payments_df = make_df(spark, "payments", paid("C1"), paid(None))
    sources = {name: make_df(spark, name) for name in billing_load.AMOUNT_COLUMNS}
    billing_load.write_billing_tables(
        sources | {"payments": payments_df.mapInArrow(count_rows, payments_df.schema)},
        output,
    )
    assert rows_scanned.value == 2
    assert sorted(
        row["rows_set_aside"] for row in read_parquet_rows(f"{output}/figures")
    ) == [0, 0, 0, 2]
    assert Store(spark, output).ledger(build_month_filter()).isEmpty()


def test_missing_columns_and_store_raise_descriptive_errors(spark, tmp_path, output):
    with pytest.raises(
        MissingColumnsError, match="invoices lacks required columns: folio"
    ):
        billing_load.checked_billing_load(
            spark, write_tables(tmp_path / "raw", ["invoices.folio"]), output=output
        )
    assert not Path(output).exists()
    with pytest.raises(MissingInputError, match="a store has not been published"):
        monthly_reports.publish_monthly_reports(spark, output)


def test_bucket_count_scales_with_load_size(spark, output):
    sources = {
        name: make_df(spark, name, TABLES[name][0])
        for name in billing_load.AMOUNT_COLUMNS
    }
    payments_df = (
        spark.range(1_000_000)
        .toDF("payment_id")
        .crossJoin(sources["payments"].drop("payment_id"))
    )
    billing_load.write_billing_tables(sources | {"payments": payments_df}, output)
    assert read_table_layout(spark, f"{output}/payments").buckets >= 3
    assert (
        Store(spark, output)
        .ledger(build_month_filter())
        .filter("kind = 'expense'")
        .count()
        == 1_000_000
    )
    assert all(
        row_count / billing_load.choose_bucket_count(spark, row_count) < 500_000
        for row_count in (10**7, 10**8, 10**10)
    )


def test_load_shuffles_full_payment_rows_once_and_writes_one_file_per_bucket(
    spark, settings, output
):
    sources = make_wide_sources(spark)
    with settings(NO_BROADCAST_SETTINGS):
        _, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: billing_load.write_billing_tables(sources, output, buckets=3)
        )
    assert shuffle_bytes < 1.5 * WIDE_ROWS * TEXT_BYTES
    for partition_prefix in ("payments/shelf", "operations/period"):
        assert (
            len(list(Path(output).glob(f"{partition_prefix}=2026-03/*.parquet"))) == 3
        )
    assert (
        Store(spark, output)
        .ledger(build_month_filter())
        .filter("kind = 'expense'")
        .count()
        == WIDE_ROWS
    )


def test_load_does_not_stage_file_sources(spark, loaded, output):
    with patch.object(
        billing_load, "stage_table", wraps=billing_load.stage_table
    ) as stage_table_spy:
        totals_df = monthly_reports.load_report_store(spark, loaded[0], output=output)
    assert (
        not {call.args[1] for call in stage_table_spy.call_args_list}
        & billing_load.AMOUNT_COLUMNS.keys()
    )
    assert_same_rows(
        totals_df, map(tuple, Store.open(spark, loaded[1]).plain("figures").collect())
    )


def test_month_calendar_scans_input_once_and_includes_empty_months(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_row(day):
        rows_scanned.add(1)
        return day

    days_df = spark.createDataFrame(
        [(date(2026, 1, 5),), (date(2026, 1, 9),), (date(2026, 3, 1),), (None,)],
        "day date",
    )
    instrumented_df = days_df.select(
        F.udf(count_row, "date").asNondeterministic()("day").alias("day")
    )
    months = (
        build_month_calendar(instrumented_df, "day")
        .select("period", "row_count")
        .collect()
    )
    assert sorted(map(tuple, months)) == [
        ("2026-01", 2),
        ("2026-02", 0),
        ("2026-03", 1),
    ]
    assert rows_scanned.value == 4
