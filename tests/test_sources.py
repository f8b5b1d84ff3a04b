"""Reading tables, folders and databases, and writing reports. Corrupt files are made up for the tests."""

from __future__ import annotations

import os
import uuid
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quayside import workspace
from quayside.errors import MissingColumnsError, MissingInputError, QuaysideError
from quayside.sources import bundles, downloads, sinks, tables
from quayside.sources.files import escape_name
from quayside.sources.tables import literal_table
from quayside.sources.versions import VersionedTable
from tests.builders import (
    make_arrow_table,
    read_parquet_rows,
    list_subfolders,
    make_workbook_bytes,
    write_tables,
    make_zip_bytes,
)
from tests.comparison import assert_same_rows

INVALID_UTF8 = b"\xff\xfe\x00"


def make_report_df(spark, *rows):
    return literal_table(spark, "period string, n int", rows)


def test_read_table_reports_missing_tables_and_columns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, without=["payments", "invoices.prefix", "invoices.folio"]
    )
    with pytest.raises(MissingInputError, match="payments not found"):
        tables.read_table(spark, data_dir, "payments")
    with pytest.raises(
        MissingColumnsError, match="invoices lacks required columns: prefix, folio"
    ):
        tables.read_table(spark, data_dir, "invoices")
    assert tables.read_table(spark, data_dir, "invoices", ["invoice_id"]).columns == [
        "invoice_id"
    ]


def test_read_table_trims_column_names_and_drops_undeclared_columns(spark, tmp_path):
    stamps = make_arrow_table("invoice_stamps", [{"uuid": "u"}]).rename_columns(
        [" invoice_id", "uuid  "]
    )
    pq.write_table(
        stamps.append_column("extra", [[1]]), tmp_path / "invoice_stamps.parquet"
    )
    assert tables.read_table(
        spark, str(tmp_path), "invoice_stamps"
    ).first().asDict() == {"invoice_id": 1, "uuid": "u"}


def test_read_optional_table_handles_missing_or_empty_folder(spark, tmp_path):
    (tmp_path / "portal_invoices.parquet").mkdir()
    for name in ("portal_invoices", "declaration_pages"):
        df = tables.read_optional_table(spark, str(tmp_path), name)
        assert df.isEmpty() and df.schema == tables.SCHEMAS[name]


def test_write_report_overwrites_only_requested_partitions(spark, output):
    sinks.write_report(
        make_report_df(spark, ("2026-01", 1), ("2026-02", 2), ("2026-03", 3)), output
    )
    january_files = sorted(Path(output, "period=2026-01").iterdir())
    result_df = sinks.write_report(
        make_report_df(spark, ("2026-02", 20)), output, periods=["2026-02", "2026-03"]
    )
    assert_same_rows(result_df, [("2026-02", 20)])
    assert_same_rows(
        sinks.read_report(spark, output, "report"), [("2026-01", 1), ("2026-02", 20)]
    )
    assert sorted(Path(output, "period=2026-01").iterdir()) == january_files


def test_write_report_rejects_malformed_period_before_writing(spark, output):
    with pytest.raises(ValueError, match="unlike 2026-1/.."):
        sinks.write_report(
            make_report_df(spark, ("2026-01", 1)),
            output,
            periods=["2026-01", "2026-1/.."],
        )
    assert not Path(output).exists()


def test_empty_reports_preserve_columns(spark, output):
    sinks.write_report(make_report_df(spark), f"{output}/monthly")
    assert spark.read.parquet(f"{output}/monthly").columns == ["n", "period"]
    assert_same_rows(
        sinks.write_report(make_report_df(spark, ("2026-01", 1)), f"{output}/monthly"),
        [("2026-01", 1)],
    )
    sinks.write_split(make_report_df(spark), f"{output}/split", "period", ["n"])
    assert spark.read.parquet(f"{output}/split").columns == ["period", "n", "part"]


def test_write_report_sorts_across_files_within_partition(spark, settings, output):
    report_df = make_report_df(
        spark,
        *((f"2026-0{n % 2 + 1}", n * 37 % 200) for n in range(200)),
        ("2026-01", None),
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sinks.write_report(report_df, output, sort_by=["n"], nulls_first=True)
    assert len(list(Path(output, "period=2026-01").glob("*.parquet"))) > 1
    assert [row["n"] for row in read_parquet_rows(f"{output}/period=2026-01")] == [
        None,
        *range(0, 200, 2),
    ]


def test_write_bundle_omits_empty_and_stale_optional_tables(spark, output):
    populated_df = make_report_df(spark, ("2026-01", 1))
    empty_df = make_report_df(spark)
    bundles.write_bundle(
        {"main": empty_df, "once": populated_df, "never": empty_df},
        output,
        optional=["once", "never"],
    )
    assert list_subfolders(bundles.current_folder(spark, output)) == ["main", "once"]
    bundles.write_bundle(
        {"main": populated_df, "once": empty_df}, output, optional=["once"]
    )
    assert list_subfolders(bundles.current_folder(spark, output)) == ["main"]


def test_failed_or_superseded_run_leaves_current_bundle_intact(spark, output):
    bundles.write_bundle(
        dict.fromkeys("ab", make_report_df(spark, ("2026-01", 1))), output
    )
    failing_df = spark.range(1).select(
        F.raise_error("interrupted").cast("int").alias("n")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        bundles.write_bundle(
            {"a": make_report_df(spark, ("2026-01", 2)), "b": failing_df}, output
        )
    assert [
        read_parquet_rows(f"{bundles.current_folder(spark, output)}/{name}")[0]["n"]
        for name in "ab"
    ] == [1, 1]

    stale_run = bundles.PublishRun(spark, output)
    bundles.write_bundle({"a": make_report_df(spark)}, output)
    with pytest.raises(QuaysideError, match="has published"):
        stale_run.publish()


def test_versioned_table_exposes_only_committed_versions(spark, output):
    table = VersionedTable(spark, output)
    with pytest.raises(MissingInputError):
        table.snapshot()
    table.commit(make_report_df(spark, ("2026-01", 1), ("2026-02", 2)))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.commit(
            spark.range(1).select(
                F.raise_error("interrupted").cast("string").alias("period")
            )
        )
    assert table.versions() == [0]
    table.commit(make_report_df(spark, ("2026-02", 20)))
    table.commit(make_report_df(spark, ("2026-02", 99)), version=1)
    assert_same_rows(
        table.history(), [("2026-01", 1, 0), ("2026-02", 2, 0), ("2026-02", 20, 1)]
    )
    assert VersionedTable(spark, output, before=1).snapshot().count() == 2


def test_scan_sheets_preserves_cells_and_reports_invalid_files(spark, tmp_path):
    files = {
        "_a+b@c: [1].xlsx": 'banner\r\n\r\n" x ","a,""b""\r\nc",ñ\r\n'.encode(
            "utf-8-sig"
        ),
        "empty 100%.xlsx": b"",
        "garbled.xlsx": INVALID_UTF8,
    }
    for workbook, content in files.items():
        (tmp_path / downloads.sheet_file_name(workbook, "T&T/1")).write_bytes(content)
    rows_df, skipped_df = downloads.scan_sheets(spark, str(tmp_path))
    records = [["banner"], [], [" x ", 'a,"b"\r\nc', "ñ"]]
    assert_same_rows(
        rows_df.drop("modified_at"),
        [("_a+b@c: [1].xlsx", "T&T/1", *record) for record in enumerate(records)],
    )
    assert_same_rows(
        skipped_df.select("file_name"), [("empty 100%.xlsx",), ("garbled.xlsx",)]
    )


def test_scan_workbooks_reads_cell_values_by_position(spark, tmp_path):
    rows_xml = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2" t="inlineStr"><is><t>a_x000D_b</t></is></c></row>'
        '<row><c s="1"><v>46086</v></c><c s="2"><v>46086.5</v></c><c s="3"><v>7</v></c><c t="e"><v>#N/A</v></c>'
        '<c r="AA3" t="str"><f>A1&amp;B1</f><v>joined</v></c></row>'
    )
    path = tmp_path / "mesa 1.xlsx"
    path.write_bytes(
        make_workbook_bytes({"T&amp;T": rows_xml}, ["<r><t>ET</t></r><r><t>A</t></r>"])
    )
    os.utime(path, (0, 86_400))
    (tmp_path / "cut.xlsx").write_bytes(path.read_bytes()[:-40])
    (tmp_path / "empty.xlsx").touch()
    rows_df, skipped_df = downloads.scan_workbooks(spark, str(tmp_path))
    sheet_metadata = ("mesa 1.xlsx", datetime(1970, 1, 2), "T&T")
    cells = ["2026-03-05", "2026-03-05 12:00:00", "7", *[None] * 23, "joined"]
    assert_same_rows(
        rows_df,
        [(*sheet_metadata, 1, [None, "ETA", "a\rb"]), (*sheet_metadata, 2, cells)],
    )
    assert_same_rows(skipped_df.select("file_name"), [("cut.xlsx",), ("empty.xlsx",)])


def test_scan_documents_supports_custom_page_decoder(spark, tmp_path):
    files = {
        "LT1 [2].PDF": b"a\f\fb|c",
        "bad.pdf": INVALID_UTF8,
        "empty.pdf": b"",
        "x.pdf.part": b"a",
    }
    for name, content in files.items():
        (tmp_path / escape_name(name)).write_bytes(content)
    documents_df, skipped_df = downloads.scan_documents(spark, str(tmp_path))
    assert_same_rows(documents_df, [("LT1 [2].PDF", 3, "a\n\nb|c")])
    assert_same_rows(skipped_df.select("file_name"), [("bad.pdf",), ("empty.pdf",)])
    custom_df, _ = downloads.scan_documents(
        spark, str(tmp_path), lambda content: [None, *content.decode().split("|")]
    )
    assert_same_rows(custom_df, [("LT1 [2].PDF", 3, "\na\f\fb\nc")])


def test_scan_archive_members_lists_members_and_reports_corrupt_archives(
    spark, tmp_path
):
    zip_bytes = make_zip_bytes(
        {"dir/": "", "dir/año.PDF": "a\fb", "bad.pdf": INVALID_UTF8, "bill.xml": "<x/>"}
    )
    for name, content in {
        "good.zip": zip_bytes,
        "cut.zip": zip_bytes[:-9],
        "other.ZIP": zip_bytes,
    }.items():
        (tmp_path / name).write_bytes(content)
    members_df, skipped_df = downloads.scan_archive_members(
        downloads.list_archives(spark, str(tmp_path))
    )
    expected = [
        ("dir/", 0, False, None),
        ("dir/año.PDF", 3, True, "a\fb"),
        ("bad.pdf", 3, True, None),
        ("bill.xml", 4, False, None),
    ]
    assert_same_rows(
        members_df,
        [
            ("good.zip", position, *member)
            for position, member in enumerate(expected, start=1)
        ],
    )
    assert_same_rows(skipped_df.select("archive_name"), [("cut.zip",)])


def test_hidden_and_empty_files_are_read_or_reported(spark, tmp_path):
    folder = tmp_path / "new downloads"
    folder.mkdir()
    files = {
        "_x.zip": make_zip_bytes({"a.pdf": "a"}),
        ".cut.zip": b"PK",
        "empty.zip": b"",
        ".x.pdf": b"b",
        "_y.pdf": b"c",
    }
    for name, content in files.items():
        (folder / name).write_bytes(content)
    members_df, skipped_df = downloads.scan_archive_members(
        downloads.list_archives(spark, str(folder))
    )
    assert_same_rows(members_df.select("archive_name", "text"), [("_x.zip", "a")])
    assert_same_rows(skipped_df.select("archive_name"), [(".cut.zip",), ("empty.zip",)])
    assert_same_rows(
        downloads.scan_documents(spark, str(folder)).rows,
        [(".x.pdf", 1, "b"), ("_y.pdf", 1, "c")],
    )


def test_memory_error_propagates_instead_of_skipping_file(spark, tmp_path):
    def raise_memory_error(content: bytes):
        raise MemoryError("made up for the test")

    (tmp_path / "a.pdf").write_bytes(b"a")
    (tmp_path / "a.zip").write_bytes(make_zip_bytes({"a.pdf": "a"}))
    with pytest.raises(PySparkException, match="MemoryError"):
        downloads.scan_documents(spark, str(tmp_path), raise_memory_error)
    with pytest.raises(PySparkException, match="MemoryError"):
        downloads.scan_archive_members(
            downloads.list_archives(spark, str(tmp_path)), raise_memory_error
        )


def test_scratch_space_requires_shared_storage_on_cluster():
    def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
        mock_attrs = {
            "conf.get.return_value": checkpoint_dir,
            "sparkContext.getCheckpointDir.return_value": None,
        }
        return Mock(**mock_attrs, **{"sparkContext.master": master})

    assert workspace.new_shared_path(
        make_mock_session("yarn", "hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/quayside/x-")
    assert Path(workspace.get_shared_root(make_mock_session("local[2]", None))).is_dir()
    with pytest.raises(QuaysideError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(make_mock_session("yarn", None))
