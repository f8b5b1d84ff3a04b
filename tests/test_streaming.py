"""Tests for streaming jobs across restarts, including replay of the last batch after a simulated crash."""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from quayside.plans.publishing import SENT, LogEntry, PublishLog
from quayside.sources import versions
from quayside.streaming import balances, operations, paperwork, payments, runtime
from quayside.streaming.runtime import read_file_stream
from tests.builders import make_arrow_table, make_df, make_sheet_rows, read_parquet_rows
from tests.comparison import assert_same_rows


@pytest.fixture
def feed(spark, settings, tmp_path, output):
    """Write input rows and run a job. With ``crash``, fail between the batch write and checkpoint, then restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, handler):
        def process_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise OSError("died before saving progress")

        return original_foreach_batch(writer, process_then_fail)

    def write_and_run(start_query, crash: bool = False, **tables: list[dict]) -> None:
        for name, rows in tables.items():
            folder = tmp_path / name
            folder.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows),
                folder / f"{len(list(folder.iterdir()))}.parquet",
            )

        def run_query() -> None:
            streams = (
                read_file_stream(spark, str(tmp_path / name), name) for name in tables
            )
            start_query(*streams, output=output).awaitTermination()

        if crash:
            failure_patch = patch.object(
                DataStreamWriter, "foreachBatch", failing_foreach_batch
            )
            with failure_patch, pytest.raises(StreamingQueryException, match="died"):
                run_query()
        run_query()

    with settings({"spark.sql.shuffle.partitions": "2"}):
        yield write_and_run


def test_sent_months_stay_closed_unless_forced(spark, feed, tmp_path, output):
    def make_operations(*pay_dates: str) -> list[dict]:
        return [
            {"pay_date": pay_date, "reference": "R", "duty": 10}
            for pay_date in pay_dates
        ]

    log = PublishLog(spark, str(tmp_path / "log"))
    start_query = partial(
        operations.start_period_reports, publish_log=log, forced=["2026-02"]
    )
    feed(start_query, operations=make_operations("2026-01-05", "2026-02-05", None))
    january_files = sorted(Path(output, "report", "period=2026-01").iterdir())
    log.record(LogEntry("2026-01", SENT), LogEntry("2026-02", SENT))
    feed(
        start_query, crash=True, operations=make_operations("2026-01-06", "2026-02-06")
    )
    assert_same_rows(
        operations.read_period_reports(spark, output).drop("funding_tier"),
        [
            ("2026-01", "published", 1, 1, 10),
            ("2026-01", "held", 1, 1, 10),
            ("2026-02", "published", 2, 1, 20),
        ],
    )
    assert sorted(Path(output, "report", "period=2026-01").iterdir()) == january_files


def test_forcing_a_month_publishes_previously_held_rows(spark, feed, tmp_path, output):
    def run_reports(*forced_periods: str, row_count: int = 1) -> list[tuple]:
        start_query = partial(
            operations.start_period_reports, publish_log=log, forced=forced_periods
        )
        if row_count:
            feed(
                start_query,
                operations=[{"pay_date": "2026-01-05", "reference": "R", "duty": 10}]
                * row_count,
            )
        else:
            start_query(
                read_file_stream(spark, str(tmp_path / "operations"), "operations"),
                output,
            ).awaitTermination()
        totals_df = operations.read_period_reports(spark, output).select(
            "state", "operation_count", "taxes"
        )
        return sorted(map(tuple, totals_df.collect()))

    log = PublishLog(spark, str(tmp_path / "log"))
    run_reports()
    log.record(LogEntry("2026-01", SENT))
    assert run_reports() == [("held", 1, 10), ("published", 1, 10)]
    assert run_reports("2026-01") == [("published", 3, 30)]
    assert run_reports() == [("held", 1, 10), ("published", 3, 30)]
    assert run_reports("2026-01", row_count=0) == [("published", 4, 40)]


def test_weekly_volumes_count_distinct_shipments_with_late_data(spark, feed, output):
    def make_operation(recorded_at: str, reference: str | None) -> dict:
        return {
            "pay_date": "2026-03-04",
            "recorded_at": recorded_at,
            "reference": reference,
        }

    feed(
        operations.start_branch_volumes,
        operations=[
            make_operation("2026-03-11 23:59", "a"),
            make_operation("2026-03-11", " "),
        ],
    )
    feed(
        operations.start_branch_volumes,
        crash=True,
        operations=[
            make_operation("2026-03-12", " A"),
            make_operation("2029-01-01", "b"),
        ],
    )
    assert_same_rows(
        operations.read_branch_volumes(spark, output),
        [(date(2026, 3, 2), "CORRESPONSALIAS", 4, 2, 2)],
    )


def test_late_older_workbook_does_not_overwrite_newer_records(spark, feed, output):
    def make_workbook_rows(name: str, modified_at: str) -> list[dict]:
        return make_sheet_rows(
            name,
            modified_at,
            ["CONCAT", "ETA", "X"],
            ["k1", name],
            [None, name, "keyless"],
        )

    feed(
        paperwork.start_tracking_latest,
        tracking_rows=make_workbook_rows("new.xlsx", "2026-02-01"),
    )
    feed(
        paperwork.start_tracking_latest,
        crash=True,
        tracking_rows=make_workbook_rows("old.xlsx", "2026-01-01"),
    )
    assert_same_rows(
        paperwork.read_tracking_latest(spark, output).select(
            "file_name", "row_key", "seen_count"
        ),
        [("new.xlsx", "K1", 2), ("new.xlsx", None, 1), ("old.xlsx", None, 1)],
    )


def test_declaration_is_corrected_when_an_earlier_page_arrives(spark, feed, output):
    def read_declarations():
        return paperwork.read_declaration_intake(spark, output).select(
            "customs_office", "page_count"
        )

    feed(
        paperwork.start_declaration_intake,
        declaration_pages=[
            {"file_name": "a.pdf", "page_no": 2, "text": "240 ADUANA: 9"}
        ],
    )
    assert_same_rows(read_declarations(), [("9", 1)])
    first_page = [{"file_name": "a.pdf", "page_no": 1, "text": "ADUANA:"}]
    feed(paperwork.start_declaration_intake, crash=True, declaration_pages=first_page)
    assert_same_rows(read_declarations(), [("240", 2)])


def test_bills_are_deduplicated_within_and_across_batches(spark, feed, output):
    def make_bills(*rows: tuple[int, str]) -> list[dict]:
        return [
            {"payment_id": row_id, "uuid": uuid, "invoice_key": "c1", "total": row_id}
            for row_id, uuid in rows
        ]

    invoices_df = make_df(
        spark,
        "operations",
        {"invoice_series": "C", "invoice_folio": "1", "client": "acme"},
    )
    start_query = partial(payments.start_expense_totals, operations=invoices_df)
    feed(start_query, payments=make_bills((2, "u"), (1, "U"), (3, "S/D")))
    feed(start_query, crash=True, payments=make_bills((4, " u "), (5, "S/D"), (6, "v")))
    assert_same_rows(
        payments.read_expense_totals(spark, output), [("ACME", "2024-01", 4, 15, 2)]
    )
    duplicates_df = payments.read_duplicate_bills(spark, output)
    assert_same_rows(
        duplicates_df.select("payment_id", "first_payment_id"), [(2, 1), (4, 1)]
    )


def test_payments_match_portal_bills_regardless_of_arrival_order(spark, feed, output):
    def make_payment(row_id: int, recorded_at: str, total: int) -> dict:
        return {
            "payment_id": row_id,
            "recorded_at": recorded_at,
            "invoice_key": "C1",
            "total": total,
        }

    def make_bill(row_id: int, fetched_at: str, amount: str) -> dict:
        return {
            "portal_id": row_id,
            "fetched_at": fetched_at,
            "reference": "mns1",
            "amount": amount,
        }

    operation = {"invoice_series": "C", "invoice_folio": "1", "reference": "MNS1"}
    start_query = partial(
        payments.start_portal_matches,
        operations=make_df(spark, "operations", operation, operation),
    )
    feed(
        start_query,
        payments=[make_payment(1, "2026-01-01", 5)],
        portal_invoices=[make_bill(1, "2026-01-02", "$7")],
    )
    at_window_end = make_bill(2, "2026-04-01", "5")
    outside_window = make_bill(3, "2026-04-01 00:00:01", "5")
    feed(
        start_query,
        crash=True,
        payments=[make_payment(2, "2026-04-01", 7)],
        portal_invoices=[at_window_end, outside_window],
    )
    matches_df = payments.read_portal_matches(spark, output).select(
        "payment_id", "portal_id", "lag_days"
    )
    assert_same_rows(matches_df, [(1, 2, 90), (2, 1, -89)])


def test_very_late_payment_matches_regardless_of_file_batching(spark, tmp_path, output):
    dates_by_id = {1: "2026-03-20", 2: "2026-03-21", 3: "2026-03-15", 4: "2024-01-01"}
    for name in ("payments", "portal_invoices"):
        (tmp_path / name).mkdir()
    for row_id, day in dates_by_id.items():
        payment = {
            "payment_id": row_id,
            "recorded_at": day,
            "invoice_key": "C1",
            "total": row_id,
        }
        pq.write_table(
            make_arrow_table("payments", [payment]),
            tmp_path / "payments" / f"{row_id}.parquet",
        )
    bills = [
        {"fetched_at": day, "reference": "MNS1", "amount": str(row_id)}
        for row_id, day in dates_by_id.items()
    ]
    pq.write_table(
        make_arrow_table("portal_invoices", bills),
        tmp_path / "portal_invoices" / "all.parquet",
    )

    streams = (
        read_file_stream(spark, str(tmp_path / name), name, 1)
        for name in ("payments", "portal_invoices")
    )
    operations_df = make_df(
        spark,
        "operations",
        {"invoice_series": "C", "invoice_folio": "1", "reference": "MNS1"},
    )
    payments.start_portal_matches(*streams, operations_df, output).awaitTermination()
    matches_df = payments.read_portal_matches(spark, output).select(
        "payment_id", "portal_id"
    )
    assert_same_rows(matches_df, [(row_id, row_id) for row_id in dates_by_id])


def test_invoices_age_without_updates_and_stale_changes_are_ignored(
    spark, feed, output
):
    def make_change(
        change_id: int, receivable_id: int, changed_at: str, balance: int | None
    ) -> dict:
        return {
            "change_id": change_id,
            "receivable_id": receivable_id,
            "changed_at": changed_at,
            "balance": balance,
        }

    def read_aging():
        columns = (
            "client",
            "as_of",
            "open_count",
            "not_due",
            "days_31_60",
            "max_days_overdue",
        )
        return balances.read_receivables_aging(spark, output).select(*columns)

    invoices = (
        {
            "client": name,
            "status": "FACTURADA",
            "invoice_date": "1/1/2026",
            "credit_days": 30,
        }
        for name in "abc"
    )
    start_query = partial(
        balances.start_receivables_aging,
        receivables=make_df(spark, "receivables", *invoices),
    )
    first_batch = [
        make_change(1, 1, "2026-01-02", 10),
        make_change(2, 2, "2026-01-03", 0),
        make_change(3, 3, "2026-01-03", 7),
    ]
    feed(start_query, balance_changes=first_batch)
    assert_same_rows(
        read_aging(),
        [("A", date(2026, 1, 3), 1, 10, 0, -28), ("C", date(2026, 1, 3), 1, 7, 0, -28)],
    )
    stale = make_change(4, 1, "2026-01-01", 99)
    reopened = make_change(5, 2, "2026-01-03", -4)
    null_balance = make_change(6, 3, "2026-01-04", None)
    unmatched = make_change(7, 99, "2026-03-03", 5)
    feed(
        start_query,
        crash=True,
        balance_changes=[stale, reopened, null_balance, unmatched],
    )
    assert_same_rows(
        read_aging(),
        [
            ("A", date(2026, 3, 3), 1, 0, 10, 31),
            ("B", date(2026, 3, 3), 1, 0, -4, None),
        ],
    )


def test_append_batch_does_not_rewrite_earlier_batches(spark, output):
    df = spark.range(100)
    runtime.append_batch(output, df, 0)
    for empty_batch_id in range(1, 65):
        Path(output, f"version={empty_batch_id}").mkdir()
        Path(output, "_committed", str(empty_batch_id)).touch()
    with patch.object(
        versions, "list_names", side_effect=AssertionError("a folder was listed")
    ):
        runtime.append_batch(output, df.limit(1), 65)
    assert runtime.read_appended(spark, output).count() == 101
    assert len(read_parquet_rows(f"{output}/version=65")) == 1


def test_upsert_writes_only_batch_keys_and_compacts_every_eighth_batch(spark, output):
    table = runtime.open_layered_table(spark, output, runtime.make_upsert_merge(["id"]))
    for batch_id in range(10):
        table.add(
            spark.range(batch_id, batch_id + 2 if batch_id else 100).selectExpr(
                "id", f"{batch_id} AS batch"
            ),
            batch_id,
        )
    assert [
        len(read_parquet_rows(f"{output}/version={batch_id}"))
        for batch_id in (1, 6, 7, 8)
    ] == [2, 2, 100, 2]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "version=7",
        "version=8",
        "version=9",
    }
    assert_same_rows(
        table.read(), [(key, min(key, 9) if key <= 10 else 0) for key in range(100)]
    )


def test_history_read_prunes_partitions_and_layers_and_preserves_batch_ids(
    spark, output
):
    def store_batch(batch_id: int):
        df = spark.range(0 if batch_id in (0, 4) else 3).selectExpr(
            "id", "concat('2026-0', id + 1) AS period"
        )
        return runtime.keep_batch(output, df, batch_id, "period")

    assert store_batch(0)(["2026-02"]).isEmpty()
    *_, read_history = map(store_batch, range(1, 9))
    february_df = read_history(["2026-02", "2031-01"])
    scanned_partitions = {Path(file).parts[-3:-1] for file in february_df.inputFiles()}
    assert scanned_partitions == {
        ("version=7", "period=2026-02"),
        ("version=8", "period=2026-02"),
    }
    assert_same_rows(
        february_df, [(1, batch_id, "2026-02") for batch_id in (1, 2, 3, 5, 6, 7, 8)]
    )
    replayed_df = store_batch(7)(["2026-02"])
    assert_same_rows(replayed_df, february_df.filter("version < 8"))
