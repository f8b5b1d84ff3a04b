"""The ledger from extraction to delivery. Documents and the corrupt archive are made up for the tests."""

from __future__ import annotations

import csv
import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quayside.errors import FailedPeriodsError, MissingColumnsError, MissingInputError
from quayside.plans import close, documents, ledger, reconciliation
from quayside.sources.sinks import write_report
from tests.builders import (
    make_df,
    read_parquet_rows,
    list_subfolders,
    write_tables,
    make_zip_bytes,
)
from tests.comparison import assert_same_rows
from tests.shuffles import measure_shuffle_bytes


def make_billed_operation(
    folio: int, reference: str | None, invoice_date: str = "5/3/2026"
) -> dict:
    invoice = {
        "invoice_series": "C",
        "invoice_folio": str(folio),
        "invoice_date": invoice_date,
        "fee_total": 50,
    }
    return {
        "branch": "CORRESPONSALIAS",
        "reference": reference,
        "declaration_no": str(folio),
        "client": "BRUNDEX SA",
        **invoice,
    }


LEDGER_TABLES = {
    "operations": [
        make_billed_operation(1, "MNS1"),
        make_billed_operation(2, "LT2"),
        make_billed_operation(3, " ac/3", "5/5/2026"),
        make_billed_operation(4, None, "5/5/2026"),
    ],
    "payments": [
        {
            "invoice_key": "C1",
            "vendor": "Own",
            "concept": "Flete",
            "invoice_no": "F1",
            "total": 100,
        },
        {
            "invoice_key": "c2",
            "vendor": "S/D",
            "concept": 'a, "b"',
            "invoice_no": "F-77",
            "total": 7,
        },
    ],
}
PORTAL_TABLES = {
    "portal_invoices": [
        {
            "reference": "mns1\t",
            "amount": "$ 100.00",
            "pay_date": "1/3/2026",
            "goods": "Gasa",
            "vendor": "Portal",
        },
        {"reference": "MNS1", "amount": "POR CONFIRMAR"},
    ],
    "declaration_pages": [
        {"file_name": "LT2_x.pdf", "page_no": 1, "text": "PAGO: 02/03/2026"}
    ],
    "invoice_archives": [
        {"archive_name": "a.zip", "content": b"cut short"},
        {
            "archive_name": "b.zip",
            "content": make_zip_bytes(
                {"f-77.pdf": "PROVEEDOR: Wrong", "x F-77.pdf": "PROVEEDOR: Fletes"}
            ),
        },
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("ledger"), **LEDGER_TABLES, **PORTAL_TABLES
    )


def test_each_stage_reads_previous_stage_output(spark, data, output, caplog):
    caplog.set_level(logging.INFO, "quayside")
    ledger.expense_ledger(spark, data, output=f"{output}/base")
    assert [
        row["reference"] for row in read_parquet_rows(f"{output}/base/period=2026-03")
    ] == ["LT2", "LT2", "MNS1", "MNS1"]
    reconciliation.unified_ledger(
        spark, data, ledger_path=f"{output}/base", output=f"{output}/unified"
    )
    assert [
        row["amount_text"]
        for row in read_parquet_rows(f"{output}/unified/portal/quarantine")
    ] == ["POR CONFIRMAR"]
    repaired_df = reconciliation.repaired_ledger(
        spark, data, unified_path=f"{output}/unified/ledger", output=output
    )
    assert_same_rows(
        repaired_df.filter("period = '2026-03'").select(
            "reference", "vendor", "paid_on", "goods", "flagged", "repaired"
        ),
        [
            ("MNS1", "Portal", date(2026, 3, 1), "Gasa", False, False),
            ("MNS1", "AGENCIA ADUANAL", date(2026, 3, 1), "Gasa", False, False),
            ("LT2", "Fletes", date(2026, 3, 2), None, True, True),
            ("LT2", "AGENCIA ADUANAL", date(2026, 3, 2), None, True, False),
        ],
    )
    assert "2 incomplete ledger lines flagged, 1 repaired" in caplog.text
    assert [
        row["archive_name"] for row in read_parquet_rows(f"{output}/skipped_archives")
    ] == ["a.zip"]


def test_duplicate_portal_invoices_fan_out_ledger_line_unless_deduplicated(spark, data):
    invoice = {"reference": "MNS1", "amount": "100"}
    portal_df = documents.clean_portal(
        make_df(spark, "portal_invoices", invoice, invoice)
    )
    line_df = ledger.ledger_from_tables(spark, data).filter("payment_id = 1")
    for deduplicate, expected_ids in ((False, [(1,), (2,)]), (True, [(2,)])):
        assert_same_rows(
            reconciliation.overlay_by_amount(line_df, portal_df, deduplicate).select(
                "portal_id"
            ),
            expected_ids,
        )


def test_downstream_stages_raise_when_input_ledger_is_missing(spark, data, output):
    with pytest.raises(MissingInputError, match="expense ledger"):
        reconciliation.unified_ledger(spark, data, ledger_path=f"{output}/absent")
    with pytest.raises(MissingInputError, match="unified ledger"):
        reconciliation.repaired_ledger(spark, data, unified_path=f"{output}/absent")
    with pytest.raises(MissingInputError, match="resume from"):
        close.monthly_expense_close(spark, data, first_stage=close.UNIFY, output=output)


def test_close_resumes_without_source_tables_and_isolates_corrupt_period(
    spark, data, tmp_path, output
):
    initial_run = close.ExpenseClose(spark, data, output).run(
        last_stage=close.DECLARATIONS
    )
    assert initial_run.completed == ["2026-03", "2026-05"]
    Path(output, "1_ledger", "period=2026-05", "part-zz-damaged.parquet").write_bytes(
        b"not a table"
    )

    archives_only_dir = write_tables(
        tmp_path / "archives", invoice_archives=PORTAL_TABLES["invoice_archives"]
    )
    with pytest.raises(FailedPeriodsError) as exc_info:
        close.monthly_expense_close(
            spark, archives_only_dir, first_stage=close.UNIFY, output=output
        )
    assert list(exc_info.value.reasons) == ["2026-05"]
    status_rows = read_parquet_rows(f"{output}/status/last_stage={close.DELIVER}")
    assert [(row["period"], row["completed"]) for row in status_rows] == [
        ("2026-03", True),
        ("2026-05", False),
    ]

    redelivered_df = close.monthly_expense_close(
        spark, archives_only_dir, first_stage=close.DELIVER, output=output
    )
    assert_same_rows(redelivered_df, [("2026-03", 4, 4, 2, 1, 2, 207)])


def test_close_succeeds_without_downloads(spark, tmp_path):
    ledger_only_dir = write_tables(tmp_path, without=PORTAL_TABLES, **LEDGER_TABLES)
    assert_same_rows(
        close.monthly_expense_close(spark, ledger_only_dir, periods=["2026-03"]),
        [("2026-03", 4, 4, 4, 0, 2, 207)],
    )


def test_close_rerun_decodes_only_new_downloads(spark, data, tmp_path, output):
    close.monthly_expense_close(spark, data, periods=["2026-03"], output=output)
    new_archive = {
        "archive_name": "0.zip",
        "content": make_zip_bytes({"LT2.pdf": "PROVEEDOR: Nuevo"}),
    }
    downloads = PORTAL_TABLES | {
        "invoice_archives": [*PORTAL_TABLES["invoice_archives"], new_archive]
    }
    updated_dir = write_tables(tmp_path / "later", **LEDGER_TABLES, **downloads)
    close.ExpenseClose(spark, updated_dir, output).run(
        ["2026-03"], close.DECLARATIONS, close.REPAIR
    )
    assert [
        row["archive_name"]
        for row in read_parquet_rows(f"{output}/decoded/invoice_archives/version=1")
    ] == ["0.zip"]
    assert "version=1" not in list_subfolders(f"{output}/decoded/declaration_pages")
    assert "Nuevo" in {
        row["vendor"]
        for row in read_parquet_rows(f"{output}/5_repaired/period=2026-03")
    }
    assert [
        row["archive_name"] for row in read_parquet_rows(f"{output}/skipped_archives")
    ] == ["a.zip"]


def test_reads_single_shipment_from_split_ledger(spark, data, output):
    ledger.ledger_split_by_reference(spark, data, output=output)
    for reference, operation_id in (("AC/3", 3), (None, 4)):
        assert_same_rows(
            ledger.read_shipment_lines(spark, output, "2026-05", reference).select(
                "operation_id"
            ),
            [(operation_id,)],
        )


def test_export_validates_and_applies_custom_layout(spark, data, output):
    with pytest.raises(
        MissingColumnsError, match="ledger lacks required columns: colour"
    ):
        ledger.ledger_sorted_export(spark, data, layout=["total", "colour"])
    ledger.ledger_sorted_export(
        spark,
        data,
        layout={"concept": "Descripción", "billed_on": "F. factura"},
        output=output,
    )
    (file,) = Path(output, "period=2026-03").glob("*.csv")
    assert list(csv.reader(file.read_text(encoding="utf-8").splitlines()))[:3] == [
        ["line_no", "Descripción", "F. factura"],
        ["1", 'a, "b"', ""],
        ["2", "HONORARIOS DE AGENCIA", "05/03/2026"],
    ]


def test_extract_is_named_by_periods_and_overwritten_on_rerun(spark, data, output):
    for periods in (["2026-05", "2026-01"], ["2026-01", "2026-05"]):
        ledger.scoped_ledger_extract(spark, data, periods=periods, output=output)
    assert list_subfolders(output) == ["ledger_2026_01_2026_05"]
    chosen_month_flags = [
        row["chosen_month"]
        for row in read_parquet_rows(f"{output}/ledger_2026_01_2026_05")
    ]
    assert sorted(chosen_month_flags) == [False] * 4 + [True] * 2


def test_declaration_table_reads_folder_and_skips_write_when_empty(
    spark, tmp_path, output, caplog
):
    folder = tmp_path / "downloads"
    folder.mkdir()
    (folder / "bad.pdf").write_bytes(b"\xff")
    assert documents.declaration_table(
        spark, str(tmp_path), folder=str(folder), output=output
    ).isEmpty()
    assert "no declarations" in caplog.text and list_subfolders(output) == [
        "skipped_files"
    ]
    (folder / "lt9.pdf").write_text("PEDIMENTO:\f12 34")
    declarations_df = documents.declaration_table(
        spark, str(tmp_path), folder=str(folder), output=output
    )
    assert_same_rows(
        declarations_df.select("reference", "declaration_no"), [("LT9", "1234")]
    )


def replicate_lines(spark, data_dir):
    """Return one ledger line plus 20,000 copies, each with a unique reference and UUID."""
    line_df = (
        ledger.ledger_from_tables(spark, data_dir)
        .filter("payment_id = 1")
        .localCheckpoint()
    )
    unique_columns = {
        "reference": F.concat(F.lit("AC"), "id"),
        "uuid": F.sha2(F.col("id").cast("string"), 256),
    }
    return line_df.unionByName(
        spark.range(20_000)
        .crossJoin(F.broadcast(line_df))
        .withColumns(unique_columns)
        .drop("id")
    )


def test_lines_without_matching_portal_invoice_are_not_shuffled(spark, settings, data):
    portal_df = documents.clean_portal(
        make_df(spark, "portal_invoices", {"reference": "MNS1", "amount": "100"})
    )
    lines_df = replicate_lines(spark, data)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows, shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: reconciliation.overlay_by_amount(lines_df, portal_df).collect(),
        )
    assert len(rows) == 20_001 and [row.portal_id for row in rows if row.portal_id] == [
        1
    ]
    assert shuffle_bytes < 200_000


def test_repair_stage_does_not_shuffle_complete_lines(spark, data, output):
    expense_close = close.ExpenseClose(spark, data, output)
    write_report(replicate_lines(spark, data), expense_close.folder(close.UNIFY))
    result, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: expense_close.run(first_stage=close.REPAIR, last_stage=close.REPAIR),
    )
    assert (
        not result.failed
        and spark.read.parquet(expense_close.folder(close.REPAIR)).count() == 20_001
    )
    assert shuffle_bytes < 200_000
