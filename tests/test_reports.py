"""Tests for the monthly reports' output files and option handling."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from quayside import cli
from quayside.errors import FailedPeriodsError, MissingColumnsError
from quayside.operators.filters import ClientScope, DateRange
from quayside.plans import (
    clearance,
    documents,
    kpis,
    layout,
    operation_reports,
    publishing,
    receivables,
)
from quayside.sources.bundles import current_folder, read_bundles
from quayside.sources.tables import literal_table
from tests.builders import make_df, read_parquet_rows, list_subfolders, write_tables
from tests.comparison import assert_same_rows

MARCH = DateRange.of_periods("2026-03")


def make_operation(pay_date: str, **columns) -> dict:
    return {
        "pay_date": pay_date,
        "client": "ACME",
        "branch": "VERACRUZ",
        "reference": "VZ1",
        **columns,
    }


def ids(folder: str) -> list[int]:
    return [row["operation_id"] for row in read_parquet_rows(folder)]


def read_published_ids(spark, output: str) -> list[int]:
    return [
        row.operation_id
        for row in publishing.read_published_bundle(spark, output, "2026-03")[
            "layout"
        ].collect()
    ]


def test_operation_times_writes_sorted_output_when_ordered(spark, tmp_path, output):
    rows = [make_operation("2026-03-02", operation_id=i * 37 % 50) for i in range(50)]
    data_dir = write_tables(tmp_path, operations=rows)
    operation_reports.operation_times_report(
        spark, data_dir, ordered=True, output=output
    )
    assert ids(f"{output}/period=2026-03") == list(range(50))


def test_operation_times_scoped_rerun_overwrites_only_its_partition(
    spark, tmp_path, output
):
    rows = [
        make_operation("2026-02-27"),
        make_operation("2026-03-02", entry_date="27/02/2026"),
        make_operation("2026-03-03", client="OTRO"),
    ]
    data_dir = write_tables(tmp_path, operations=rows)
    operation_reports.operation_times_report(spark, data_dir, output=output)
    rerun = operation_reports.operation_times_report(
        spark,
        data_dir,
        scope=ClientScope(names=["acme"]),
        dates=MARCH,
        as_of=date(2026, 3, 2),
        output=output,
    )
    assert_same_rows(
        rerun.select("operation_id", "entry_to_payment", "relative_day"),
        [(2, 2, "Es hoy")],
    )
    assert (ids(f"{output}/period=2026-02"), ids(f"{output}/period=2026-03")) == (
        [1],
        [2],
    )


@pytest.mark.parametrize(
    "job",
    [
        operation_reports.operation_times_report,
        operation_reports.correspondent_operations_report,
        layout.customs_layout_report,
        layout.container_report,
        clearance.operations_typed_load,
    ],
)
def test_jobs_report_missing_required_columns_and_write_nothing(
    spark, tmp_path, output, job
):
    data_dir = write_tables(
        tmp_path,
        without=["operations.pay_date", "operations.branch", "operations.fee_vat"],
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        job(spark, data_dir, output=output)
    assert sorted(exc_info.value.columns) == ["branch", "pay_date"]
    assert not Path(output).exists()


def test_layout_bundle_is_sorted_and_includes_import_and_export_reports(
    spark, tmp_path, output
):
    import_fields = {"operation_type": "IMPORTACIÓN", "containers": "A,B"}
    rows = [
        make_operation("2026-03-02", **import_fields),
        make_operation("2026-03-03", branch="AIFA"),
        make_operation("2026-03-04", branch=None),
    ]
    layout.customs_layout_report(
        spark, write_tables(tmp_path, operations=rows), output=output
    )
    assert ids(f"{output}/period=2026-03/revision=1/report=layout") == [3, 2, 1]
    assert list(
        read_parquet_rows(f"{output}/period=2026-03/revision=1/report=layout")[0]
    ) == [name for name in layout.LAYOUT_COLUMNS if name != "period"]
    assert ids(f"{output}/period=2026-03/revision=1/report=import") == [1]
    exports = read_bundles(spark, output, ["export"])["export"].drop("revision")
    assert exports.isEmpty() and set(exports.columns) == set(layout.CONTAINER_COLUMNS)


def test_typed_reload_removes_stale_rows_and_quarantines_raw_values(
    spark, tmp_path, output
):
    clearance.operations_typed_load(
        spark,
        write_tables(tmp_path / "a", operations=[make_operation("2026-02-01")]),
        output=output,
    )
    corrected = [
        make_operation("2026-03-01"),
        make_operation("2026-03-01", reference=" ", entry_date="soon"),
    ]
    clearance.operations_typed_load(
        spark, write_tables(tmp_path / "b", operations=corrected), output=output
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/operations").select("operation_id", "period"),
        [(1, "2026-03")],
    )
    (rejected,) = read_parquet_rows(f"{output}/quarantine")
    assert (
        rejected.items()
        >= {
            "reject_reason": "no_reference",
            "raw_reference": " ",
            "entry_date": "soon",
        }.items()
    )


def test_publish_retries_after_failure_and_is_idempotent_unless_forced(spark, output):
    rows = [
        make_operation("2026-03-02", duty=5),
        make_operation("2026-03-30", duty=7, recorded_at="2026-04-02"),
        make_operation("2026-04-01"),
    ]
    run = partial(
        publishing.publish_layout,
        make_df(spark, "operations", *rows),
        make_df(spark, "entry_references"),
        output,
    )

    def fail_delivery(period, tables):
        raise ConnectionError(f"no route for {len(tables)} tables")

    assert run(date(2026, 4, 1), deliver=fail_delivery).status == "pending"
    assert not list(Path(output, "monthly").rglob("*.parquet"))
    assert run(date(2026, 4, 2)).taxes == Decimal(5)
    run(date(2026, 4, 3))
    assert read_published_ids(spark, output) == [1]
    run(date(2026, 4, 3), force=True)
    assert read_published_ids(spark, output) == [1, 2]
    run(date(2026, 4, 4), on_request=True)
    assert ids(f"{output}/requests/2026-04-04/revision=1/layout") == [3]

    log = publishing.PublishLog(spark, f"{output}/log")
    assert log.sent_periods() == {"2026-03"}
    assert_same_rows(
        log.entries().select("run_no", "outcome", "status", "row_count", "error"),
        [
            (1, "failed", "pending", 0, "ConnectionError: no route for 3 tables"),
            (2, "published", "sent", 1, None),
            (3, "skipped", "sent", 0, None),
            (4, "published", "sent", 2, None),
            (5, "published", "request_sent", 1, None),
        ],
    )


def test_incomplete_bundle_is_not_delivered_or_published(spark, output):
    def run(day: int, **options) -> str:
        entry = publishing.publish_layout(
            operations,
            entry_refs,
            output,
            date(2026, 4, day),
            deliver=deliver,
            **options,
        )
        return entry.outcome

    def deliver(period, tables):
        delivered_counts.append(tables["layout"].count())

    rows = [
        make_operation("2026-03-02"),
        make_operation("2026-03-30", recorded_at="2026-04-05"),
    ]
    operations = make_df(spark, "operations", *rows)
    entry_refs = make_df(spark, "entry_references")
    delivered_counts = []
    failing_write = patch.object(
        publishing, "write_tables", side_effect=OSError("disk full")
    )
    with failing_write:
        assert run(1) == "failed"
    assert not delivered_counts and not Path(output, "monthly").exists()
    assert run(2) == "published"
    with failing_write:
        assert run(9, force=True) == "failed"
    assert delivered_counts == [1] and read_published_ids(spark, output) == [1]


def test_publish_job_logs_month_as_pending_and_raises_on_write_failure(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", operations=[make_operation("2026-03-02")]
    )
    (tmp_path / "monthly").write_text("a file where the bundle's folder should go")
    with pytest.raises(FailedPeriodsError, match="2026-03 failed"):
        publishing.publish_monthly_layout(
            spark, data_dir, run_day=date(2026, 4, 1), output=str(tmp_path)
        )
    assert (
        publishing.PublishLog(spark, f"{tmp_path}/log").entries().first().status
        == "pending"
    )


def test_kpi_facts_accept_column_aliases_and_resolve_status_by_precedence(spark):
    exported = literal_table(
        spark,
        "`Fecha de Pago` string, CLIENTE string, ` sucursal` string, Referencia string, FAMILIA string,"
        " ESTATUS string, Verificador int, EntradaCruce int",
        [("02/04/2026", " ACME ", "CIUDAD DE MÉXICO", "AC1", "X", "given", 1, 4)],
    )

    def get_status(report, **options) -> str:
        return kpis.select_kpi_facts(report, **options).first().status

    assert_same_rows(
        kpis.select_kpi_facts(exported).select("client", "span", "delay_party"),
        [("ACME", "2026-03", "CLIENTE")],
    )
    assert get_status(exported) == "given"
    assert get_status(exported.drop("ESTATUS")) == "ON TIME"
    assert (
        get_status(exported.drop("ESTATUS", "Verificador"))
        == get_status(exported, by_target=True)
        == "DELAYED"
    )
    assert (
        get_status(exported.drop("ESTATUS", "Verificador", "EntradaCruce")) == "ON TIME"
    )
    with pytest.raises(MissingColumnsError, match="reference"):
        kpis.select_kpi_facts(exported.drop("Referencia"))


def test_kpi_bundle_covers_selected_months_and_warns_when_empty(
    spark, tmp_path, output, caplog
):
    data_dir = write_tables(
        tmp_path,
        operations=[
            make_operation(day)
            for day in ("2026-01-05", "2026-02-05", "2026-03-05", "2025-03-05")
        ],
    )
    pack = kpis.kpi_pack(spark, data_dir, year=2026, months=[1, 3], output=output)
    assert_same_rows(
        pack.filter("kpi = 'row_count'").select("period", "value"),
        [("2026-01", 1), ("2026-03", 1)],
    )
    tables = list_subfolders(current_folder(spark, output))
    assert len(tables) == 11 and {"port_volumes", "delay_reason_crosstab"} < set(tables)
    assert "hold no operations" not in caplog.text
    assert kpis.kpi_pack(spark, data_dir, year=2020, output=output).isEmpty()
    assert "hold no operations" in caplog.text


def test_kpi_pack_from_exported_report_uses_its_status_and_filters_by_client(
    spark, tmp_path, output
):
    def get_delay_counts(report) -> list[tuple]:
        path = str(tmp_path / str(len(report.columns)))
        report.write.parquet(path)
        pack = kpis.kpi_pack(
            spark,
            str(tmp_path),
            report_path=path,
            scope=ClientScope(["acme"]),
            output=output,
        )
        assert_same_rows(
            pack.filter("kpi = 'client_volume'").select("member", "value"),
            [("ACME", 1)],
        )
        crosstab = read_parquet_rows(
            f"{current_folder(spark, output)}/delay_reason_crosstab"
        )
        return [(row["reason"], row["first_client"]) for row in crosstab]

    exported = literal_table(
        spark,
        "`Fecha de Pago` string, Cliente string, Sucursal string, Referencia string, Familia string,"
        " MotivoRetraso string, ESTATUS string, VERIFICADOR int",
        [
            (
                "02/03/2026",
                client,
                "VERACRUZ",
                f"VZ {client}",
                "X",
                "CLIMA",
                "DELAYED",
                1,
            )
            for client in ("ACME", "B")
        ],
    )
    assert get_delay_counts(exported) == [("CLIMA", 1)]
    assert get_delay_counts(exported.drop("ESTATUS")) == []
    with pytest.raises(MissingColumnsError, match="client"):
        get_delay_counts(exported.drop("ESTATUS", "Cliente"))


def test_client_group_review_filters_by_group_and_rerun_preserves_other_groups(
    spark, tmp_path, output, caplog
):
    completion_dates = {"delivery_date": "5/3/2026", "invoice_date": "6/3/2026"}
    rows = [
        make_operation("2026-03-02", **completion_dates),
        make_operation("2026-03-02", client="ACME SUR", reference="VZ2"),
    ]
    data_dir = write_tables(
        tmp_path,
        operations=[
            *rows,
            make_operation("2026-03-02", client="OTRO", reference="VZ3"),
        ],
    )
    groups = {
        "one": ClientScope(names=["ACME"]),
        "both": ClientScope(patterns=["ACME"]),
    }
    review = kpis.client_group_review(spark, data_dir, groups=groups, output=output)
    selected_kpis = review.filter(
        "kpi = 'port_volume' AND value > 0 OR kpi = 'on_time_pct' AND member = 'ALL'"
    )
    assert_same_rows(
        selected_kpis.select("client_group", "value"),
        [("one", 1), ("one", 100), ("both", 2), ("both", 50)],
    )

    files_before = sorted(Path(output, "both").rglob("*"))
    assert kpis.client_group_review(
        spark, data_dir, groups={"one": groups["one"]}, year=2020, output=output
    ).isEmpty()
    assert (
        "hold no operations" in caplog.text
        and sorted(Path(output, "both").rglob("*")) == files_before
    )
    tables = list_subfolders(current_folder(spark, f"{output}/one"))
    assert len(tables) == 12 and "delay_reason_crosstab" in tables


def test_statement_is_partitioned_by_business_line_sorted_and_omits_missing_display_columns(
    spark, tmp_path, output
):
    def make_invoice(invoice_date, balance, goods="gasa", client="ACME"):
        return {
            "status": "FACTURADA",
            "client": client,
            "invoice_date": invoice_date,
            "balance": balance,
            "goods": goods,
        }

    rows = [
        make_invoice(None, -3),
        make_invoice("2/3/2026", None),
        make_invoice("1/3/2026", 10),
        make_invoice(None, 1, "x"),
        make_invoice(None, 9, client="B"),
    ]
    rule = {
        "rule_set": "business_line",
        "priority": 1,
        "field": "goods",
        "pattern": "gasa",
        "label": "LOC",
    }
    data_dir = write_tables(
        tmp_path, ["receivables.notes"], receivables=rows, label_rules=[rule]
    )
    statement = receivables.account_statement(
        spark, data_dir, clients=["Acme"], as_of=date(2026, 3, 1), output=output
    )
    assert "notes" not in statement.columns
    assert list_subfolders(f"{output}/invoices") == [
        "part=LOC",
        "part=Sin+Ubicaci%25C3%25B3n",
    ]
    invoice_rows = [
        (row["receivable_id"], row["running_balance"], row["alert"])
        for row in read_parquet_rows(f"{output}/invoices/part=LOC")
    ]
    assert invoice_rows == [(3, 10, "overdue"), (2, None, "due_soon"), (1, 7, None)]
    summary = spark.read.parquet(f"{output}/summary").filter(
        F.col("business_line") == "LOC"
    )
    assert_same_rows(summary.select("total_balance", "overdue_pct"), [(7, 143)])


def test_empty_statement_writes_default_summary_row(spark, tmp_path, output):
    assert receivables.account_statement(
        spark, write_tables(tmp_path), output=output
    ).isEmpty()
    (summary,) = read_parquet_rows(f"{output}/summary")
    assert (summary["client"], summary["credit_days"], summary["total_balance"]) == (
        "N/A",
        0,
        0,
    )


def test_worklists_are_written_per_entity_with_separate_unrouted_output(
    spark, tmp_path, output
):
    rows = [
        {"invoice_date": "5/3/2026", "reference": reference, "client": client}
        for reference, client in [("lt2", "A"), ("LT1", "A"), ("MNS1", "B")]
    ]
    entities = {"ALFA": ClientScope(names=["A"])}
    documents.document_worklist(
        spark, write_tables(tmp_path, operations=rows), entities=entities, output=output
    )
    assert [
        row["reference"]
        for row in read_parquet_rows(f"{output}/worklists/ALFA/period=2026-03")
    ] == ["LT1", "LT2"]
    assert [
        row["reference"]
        for row in read_parquet_rows(f"{output}/unrouted/period=2026-03")
    ] == ["MNS1"]


def test_cli_passes_options_and_returns_nonzero_on_error(spark, tmp_path, output):
    export_fields = {"operation_type": "Exportación", "containers": "A"}
    rows = [
        make_operation("2026-03-02", **export_fields),
        make_operation("2026-04-02", **export_fields),
        make_operation("2026-03-02", **export_fields, client="B"),
    ]
    options = [
        "--clients",
        "acme",
        "--dates",
        "2026-03-01",
        "2026-03-31",
        "--save",
        output,
    ]
    assert (
        cli.main(
            [
                "container_report",
                write_tables(tmp_path / "data", operations=rows),
                *options,
            ]
        )
        == 0
    )
    assert ids(output) == [1]
    assert cli.main(["port_volumes", str(tmp_path / "nowhere")]) == 1
