"""Tests for the CSV sheets delivered to clients, parsed as a spreadsheet application would read them."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from quayside.errors import MissingColumnsError
from quayside.operators.filters import DateRange
from quayside.plans.deliveries import (
    client_statement_delivery,
    customs_reports_delivery,
)
from quayside.sources.bundles import MonthlyBundles, current_folder
from quayside.sources.sheets import write_sheets
from quayside.sources.sinks import write_split
from quayside.sources.tables import literal_table
from tests.builders import read_parquet_rows, write_tables
from tests.comparison import assert_same_rows
from tests.shuffles import measure_shuffle_bytes


def read_output_rows(*path_parts: str) -> list[list[str]]:
    lines = []
    for path in sorted(Path(*path_parts).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            lines += csv.reader(file, quoting=csv.QUOTE_NOTNULL)
    return list(
        filter(None, ([cell for cell in line if cell is not None] for line in lines))
    )


def test_statement_replaces_no_data_notice_without_affecting_other_clients(
    spark, tmp_path, output
):
    def run_delivery(name: str, clients: list[str], *invoices: dict):
        data = write_tables(tmp_path / name, receivables=invoices)
        layout = {
            "notes": "Notas",
            "colour": "Color",
            "invoiced_on": "Fecha",
            "balance": "Saldo",
        }
        options = {
            "clients": clients,
            "as_of": date(2026, 3, 9),
            "layout": layout,
            "output": output,
        }
        return client_statement_delivery(spark, data, **options)

    run_delivery("before", ["a", "b"])
    notice = [["N/A", "09/03/2026", "0"], ["MENSAJE"], ["SIN INFORMACIÓN"]]
    assert read_output_rows(output, "client=A", "sheet=MENSAJE") == notice

    invoice = {"client": "A", "status": "FACTURADA"}
    dated_invoice = {
        **invoice,
        "invoice_date": "1/3/2026",
        "credit_days": 8,
        "balance": 1,
        "notes": ' a,"b"\r\nc ',
    }
    lines = run_delivery(
        "after",
        ["a"],
        {**invoice, "balance": 3},
        dated_invoice,
        {**invoice, "client": "B"},
    )
    expected = [
        ["A", "09/03/2026", "8", "4.00", "1.00", "0.00", "25", "0"],
        ["Notas", "Fecha", "Saldo"],
        [' a,"b"\r\nc ', "01/03/2026", "1.00"],
        ["", "", "3.00"],
    ]
    assert_same_rows(
        lines, [("A", "Sin Ubicación", *line) for line in enumerate(expected)]
    )
    assert (
        read_output_rows(output, "client=A", "sheet=Sin+Ubicaci%25C3%25B3n") == expected
    )
    assert (
        read_output_rows(output, "client=A", "sheet=MENSAJE"),
        read_output_rows(output, "client=B", "sheet=MENSAJE"),
    ) == ([], notice)


def test_customs_reports_use_custom_headers_and_rerun_overwrites_only_selected_months(
    spark, tmp_path, output
):
    def read_current_report(period: str, report: str) -> list[list[str]]:
        return read_output_rows(
            current_folder(spark, f"{output}/period={period}"), f"report={report}"
        )

    def fail_on_export_report(
        bundles, names, rows, original_write=MonthlyBundles.add_arranged
    ):
        if "export" in names:
            raise OSError("disk full")
        original_write(bundles, names, rows)

    import_fields = {"operation_type": "Importación", "containers": "A"}
    rows = [
        {"pay_date": "2026-03-02", "branch": "VERACRUZ", **import_fields},
        {"pay_date": "2026-03-03", "branch": None, **import_fields},
        {"pay_date": "2026-02-01"},
    ]
    data = write_tables(tmp_path / "data", operations=rows)
    with pytest.raises(
        MissingColumnsError, match="the export report lacks required columns: colour"
    ):
        customs_reports_delivery(
            spark, data, layouts={"export": ["goods", "colour"]}, output=output
        )
    assert not Path(output).exists()

    layouts = dict.fromkeys(
        ["layout", "import", "export", "times"], {"paid_on": " Pago."}
    )
    customs_reports_delivery(spark, data, layouts=layouts, output=output)
    assert read_current_report("2026-03", "import") == [
        [" Pago."],
        ["03/03/2026"],
        ["02/03/2026"],
    ]
    assert read_current_report("2026-03", "export") == [[" Pago."]]
    assert read_current_report("ALL", "times") == [
        [" Pago."],
        ["01/02/2026"],
        ["02/03/2026"],
        ["03/03/2026"],
    ]

    march = DateRange.of_periods("2026-03")
    empty_data = write_tables(tmp_path / "empty")
    with patch.object(
        MonthlyBundles, "add_arranged", fail_on_export_report
    ), pytest.raises(OSError, match="disk full"):
        customs_reports_delivery(
            spark, empty_data, dates=march, layouts=layouts, output=output
        )
    assert (
        len(read_current_report("2026-03", "layout"))
        == len(read_current_report("2026-03", "import"))
        == 3
    )
    assert (
        customs_reports_delivery(
            spark, empty_data, dates=march, layouts=layouts, output=output
        ).count()
        == 4
    )
    assert read_current_report("2026-03", "layout") == [[" Pago."]]
    assert read_current_report("2026-02", "layout") == [[" Pago."], ["01/02/2026"]]


def test_large_sheet_is_written_by_multiple_tasks_and_preserves_order(
    spark, settings, output
):
    lines = spark.range(500).selectExpr(
        "'A' AS client", "id * 37 % 500 AS place", "array(string(place), '') AS cells"
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stored = write_sheets(lines, output, ["client"], ["place"], width=3)
    assert len(list(Path(output, "client=A").glob("*.csv"))) > 1
    assert_same_rows(
        stored, [("A", line_no, [str(line_no), ""]) for line_no in range(500)]
    )


def test_arbitrary_partition_values_round_trip_and_rerun_skips_other_clients_files(
    spark, tmp_path, output
):
    def make_lines(*clients: str):
        rows = [(client, client, 0, [client]) for client in clients]
        return literal_table(
            spark, "client string, sheet string, place int, cells array<string>", rows
        )

    names = ["Ж" * 300, "Ж" * 299 + "Я", "*" * 80, "../a=b/{c} 100%", ""]
    assert_same_rows(
        write_sheets(make_lines(*names), output, ["client", "sheet"], ["place"], 2),
        make_lines(*names),
    )
    assert_same_rows(
        write_split(make_lines(*names), str(tmp_path / "split"), "client", ["place"]),
        make_lines(*names),
    )
    for file in Path(output).glob("client=*/*/*.csv"):
        file.write_bytes(
            b"deliberately corrupted for the test, so that its checksum fails"
        )
    rerun_lines = make_lines(*names[1:4])
    assert_same_rows(
        write_sheets(rerun_lines, output, ["client", "sheet"], ["place"], 2),
        rerun_lines,
    )
    assert sorted(
        row["client"] for row in read_parquet_rows(f"{output}/_names")
    ) == sorted(names)


def test_line_numbers_follow_read_order_without_shuffling_lines(
    spark, settings, output
):
    cells_expr = (
        "array(string(id DIV 2), concat(sha2(string(id), 256), '\\n')) AS cells"
    )
    lines = spark.range(10_000).selectExpr(
        "string(id % 2) AS client", "id AS place", cells_expr
    )
    small_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "32k",
    }
    with settings(small_partitions_conf):
        stored = write_sheets(lines, output, ["client"], ["place"], width=2)
    rows, shuffle_bytes = measure_shuffle_bytes(spark, stored.collect)
    assert len(rows) == 10_000 and all(row.cells[0] == str(row.line_no) for row in rows)
    assert shuffle_bytes < 10_000
