"""Listing trees, packing files into tasks, and following a live folder. Corrupt files are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path
from unittest.mock import patch
from xml.etree import ElementPath

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quayside.plans import document_index
from quayside.sources import downloads, xlsx
from quayside.sources.folder_changes import FolderChangesStreamReader
from quayside.sources.folders import OPENING_COST, list_folder, pack_by_size
from quayside.streaming import workbooks
from tests.builders import (
    read_parquet_rows,
    make_workbook_bytes,
    write_tables,
    make_zip_bytes,
)
from tests.comparison import assert_same_rows


def write_file(path: Path, content: bytes, mtime: int = 0) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (mtime, mtime))


def make_tracking_workbook(**statuses: str) -> bytes:
    rows = [["banner"], ["CONCAT", "ESTATUS"], *statuses.items()]
    cells = (
        "".join(f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in row)
        for row in rows
    )
    return make_workbook_bytes(
        {"Track and Trace": "".join(f"<row>{row}</row>" for row in cells)}
    )


def test_recursive_listing_is_complete_and_distributed_across_tasks(spark, tmp_path):
    paths = [
        "top.zip",
        "_a/.b/c d/e/_deep.zip",
        *(f"{n % 3}/{n % 40}/{n}.zip" for n in range(600)),
    ]
    for path in [*paths, "0/other.txt"]:
        write_file(tmp_path / path, b"")
    (tmp_path / "0" / "circle").symlink_to(tmp_path)
    listing_df = list_folder(spark, str(tmp_path), "*.zip", nested=True)
    assert_same_rows(listing_df.select("content.path"), [(path,) for path in paths])
    rows_per_part_file = Counter(
        spark.read.parquet(*listing_df.inputFiles())
        .select("_metadata.file_path")
        .collect()
    )
    assert max(rows_per_part_file.values()) < len(paths) * 0.7
    assert_same_rows(
        list_folder(spark, str(tmp_path)).select("folder", "stored_name"),
        [("", "top.zip")],
    )


def test_pack_by_size_balances_tasks_with_skewed_file_sizes(spark):
    target_bytes = 20_000_000
    files_df = spark.range(5000).selectExpr(
        "id AS content",
        f"if(id % 1000 = 0, {target_bytes}, id * 7 % 90000) AS file_bytes",
    )
    packed_df = pack_by_size(files_df, bytes_per_task=target_bytes).withColumn(
        "task", F.spark_partition_id()
    )
    cost = F.col("file_bytes") + OPENING_COST
    task_stats = (
        packed_df.groupBy("task")
        .agg(F.sum(cost), F.count("*"), F.max("file_bytes"))
        .collect()
    )
    assert sum(count for _, _, count, _ in task_stats) == 5000
    assert max(total_cost for _, total_cost, _, _ in task_stats) < target_bytes * 1.01
    assert [
        count for _, _, count, max_bytes in task_stats if max_bytes == target_bytes
    ] == [1] * 5


def test_nested_scan_distinguishes_same_named_files_and_reports_missing_files(
    spark, tmp_path
):
    for subfolder in ("north", "south"):
        write_file(
            tmp_path / "in" / subfolder / "mesa.xlsx",
            make_tracking_workbook(k=subfolder),
        )
        write_file(
            tmp_path / "in" / subfolder / "a.zip", make_zip_bytes({"a.pdf": subfolder})
        )
    rows_df, _ = downloads.scan_workbooks(spark, str(tmp_path / "in"), nested=True)
    expected = [
        ("north/mesa.xlsx", ["k", "north"]),
        ("south/mesa.xlsx", ["k", "south"]),
    ]
    assert_same_rows(
        rows_df.filter("row_no = 2").select("file_name", "cells"), expected
    )

    archives_df = downloads.list_archives(spark, str(tmp_path / "in"), nested=True)
    (tmp_path / "in/south/a.zip").rename(tmp_path / "in/south/b.zip")
    members_df, skipped_df = downloads.scan_archive_members(archives_df)
    assert_same_rows(
        members_df.select("archive_name", "text"), [("north/a.zip", "north")]
    )
    assert_same_rows(skipped_df.select("archive_name"), [("south/a.zip",)])


def test_documents_are_indexed_by_longest_matching_identifier(spark, tmp_path, output):
    shipments = [
        ("lt100", "1"),
        ("LT1001", "2"),
        ("LT7", "3"),
        ("LT8", "3"),
        ("S/D", "3"),
    ]
    operations = [
        {"reference": reference, "invoice_series": "C", "invoice_folio": folio}
        for reference, folio in shipments
    ]
    payments = [
        {"invoice_key": "c3", "uuid": "ab-cd-ef-01", "invoice_no": " Fa9 "},
        {"invoice_no": "1001"},
    ]
    data_dir = write_tables(tmp_path / "data", operations=operations, payments=payments)
    member_names = [
        "x_Lt1001.pdf",
        "AB-cd-EF-01 Fa9 LT100.PDF",
        "fa9 S/D.pdf",
        "LT100.xml",
    ]
    write_file(
        tmp_path / "tree/2026/03/_a.zip",
        make_zip_bytes(dict.fromkeys(member_names, "")),
    )
    write_file(tmp_path / "tree/_a.zip", make_zip_bytes({"LT7-LT7.pdf": ""}))
    write_file(tmp_path / "tree/2026/cut.zip", make_zip_bytes({"LT7.pdf": ""})[:-9])

    index_df = document_index.index_archive_tree(
        spark, data_dir, folder=str(tmp_path / "tree"), output=output
    )
    expected = [
        ("2026/03", 1, 3, ["LT1001"], "filed"),
        ("2026/03", 2, 2, ["LT7", "LT8"], "shared"),
        ("2026/03", 3, 0, [], "orphan"),
        ("", 1, 1, ["LT7"], "filed"),
    ]
    assert_same_rows(
        index_df.select("folder", "member_no", "match_count", "shipments", "status"),
        expected,
    )
    documents_df = document_index.read_shipment_documents(spark, output, " lt7").select(
        "folder", "member_no"
    )
    assert_same_rows(documents_df, [("", 1), ("2026/03", 2)])
    assert [
        row["path"]
        for row in read_parquet_rows(f"{output}/revision=1/corrupt_archives")
    ] == ["2026/cut.zip"]
    assert [
        len(read_parquet_rows(f"{output}/revision=1/{name}"))
        for name in ("orphans", "shared")
    ] == [1, 1]


def test_micro_batch_is_deterministic_across_replays_and_partitions(tmp_path):
    def make_reader() -> FolderChangesStreamReader:
        return FolderChangesStreamReader(
            (tmp_path / "in").as_uri(), tmp_path.as_uri(), "*.xlsx", names_per_task=10
        )

    def read_changes(start: dict, end: dict) -> list[tuple]:
        batches = (
            batch
            for partition in make_reader().partitions(start, end)
            for batch in make_reader().read(partition)
        )
        return sorted(
            (row["stored_name"], row["change"])
            for batch in batches
            for row in batch.to_pylist()
        )

    for number in range(50):
        write_file(tmp_path / f"in/{number}.xlsx", b"a", 100)
    first_offset = make_reader().latestOffset()
    assert (
        make_reader().latestOffset() == first_offset
        and len(make_reader().partitions(first_offset, first_offset)) == 5
    )
    write_file(tmp_path / "in/1.xlsx", b"b", 99)
    write_file(tmp_path / "in/2.xlsx", b"ab", 100)
    (tmp_path / "in/3.xlsx").rename(tmp_path / "in/.3.xlsx")
    second_offset = make_reader().latestOffset()
    write_file(tmp_path / "in/later.xlsx", b"")
    expected = [
        (".3.xlsx", "added"),
        ("1.xlsx", "replaced"),
        ("2.xlsx", "replaced"),
        ("3.xlsx", "removed"),
    ]
    assert (
        read_changes(first_offset, second_offset) == expected
        and len(read_changes(make_reader().initialOffset(), first_offset)) == 50
    )


def test_ingestion_reads_each_workbook_version_once_and_restores_superseded_records(
    spark, tmp_path, output
):
    def run_ingestion() -> list[tuple]:
        workbooks.start_workbook_ingestion(
            spark, str(folder), output
        ).awaitTermination()
        current_df = workbooks.read_workbook_folder(spark, output)
        selected_df = current_df.select(
            "row_key", "file_name", F.get("fields", 1), "seen_count", "file_version"
        )
        return sorted(map(tuple, selected_df.collect()))

    folder = tmp_path / "live desk"
    old_content = make_tracking_workbook(a="old", b="old")
    write_file(folder / "_old.xlsx", old_content, 100)
    write_file(folder / ".new.xlsx", make_tracking_workbook(a="new", c="new"), 200)
    write_file(folder / "half saved.xlsx", old_content[:-40], 300)
    write_file(folder / "CONSOLIDADO.xlsx", make_tracking_workbook(a="output"), 900)
    write_file(folder / "copy.XLSX", make_tracking_workbook(a="no workbook"), 900)
    b_old = ("B", "_old.xlsx", "ESTATUS=old", 1, 1)
    assert run_ingestion() == [
        ("A", ".new.xlsx", "ESTATUS=new", 2, 1),
        b_old,
        ("C", ".new.xlsx", "ESTATUS=new", 1, 1),
    ]
    assert_same_rows(
        workbooks.read_unreadable_workbooks(spark, output).select("file_name"),
        [("half saved.xlsx",)],
    )

    # Corrupt the file but keep its size and mtime: re-reading it would lose its records.
    write_file(folder / "_old.xlsx", bytes(len(old_content)), 100)
    write_file(folder / ".new.xlsx", make_tracking_workbook(b="newer"), 400)
    with patch.object(workbooks, "warn_of", side_effect=OSError("died")), pytest.raises(
        StreamingQueryException
    ):
        run_ingestion()
    write_file(folder / "half saved.xlsx", make_tracking_workbook(d="whole"), 50)
    a_old = ("A", "_old.xlsx", "ESTATUS=old", 1, 1)
    d_recovered = ("D", "half saved.xlsx", "ESTATUS=whole", 1, 2)
    assert run_ingestion() == [
        a_old,
        ("B", ".new.xlsx", "ESTATUS=newer", 2, 2),
        d_recovered,
    ]

    (folder / ".new.xlsx").rename(folder / ".new.xlsx.bak")
    assert run_ingestion() == [a_old, b_old, d_recovered]
    assert workbooks.read_unreadable_workbooks(spark, output).isEmpty()


@pytest.mark.parametrize(
    "code", ["mmmm", "MMM", "m", "[$-80A]mmmm;@", "mm/yy", "mmm h:mm", "d", 'yyyy"年"']
)
def test_formats_with_month_day_or_year_are_date_formats(code):
    assert xlsx._is_date_format(code)


@pytest.mark.parametrize(
    "code",
    ["h:mm AM/PM", "mm:ss.0", "[h]:mm:ss", "[mm]", "General", '0 "mm"', r"0\m", "0_m"],
)
def test_time_and_unit_formats_are_not_date_formats(code):
    assert not xlsx._is_date_format(code)


def test_serial_numbers_in_valid_range_convert_to_dates():
    cells = "".join(
        f'<c s="1"><v>{serial}</v></c>'
        for serial in (1, 61, 2958465, 2958465.999999, 2958466, -1)
    )
    (row,) = xlsx.workbook_rows(make_workbook_bytes({"T": f"<row>{cells}</row>"}))
    assert row["cells"] == [
        "1900-01-01",
        "1900-03-01",
        "9999-12-31",
        "9999-12-31 23:59:59",
        "2958466",
        "-1",
    ]


def test_workbook_parsing_avoids_per_cell_xpath_searches():
    cells = '<c r="B1" t="s"><v>0</v></c><c><is><t>a</t><r><t>_x000D_b</t></r></is></c><c r="E1"><v>1.50</v></c>'
    content = make_workbook_bytes(
        {"T": f"<row>{cells}</row>" * 200}, ["<r><t>rich</t></r>"] * 200
    )
    with patch.object(
        ElementPath, "iterfind", wraps=ElementPath.iterfind
    ) as iterfind_spy:
        rows = list(xlsx.workbook_rows(content))
    assert [row["cells"] for row in rows] == [[None, "rich", "a\rb", None, "1.5"]] * 200
    assert iterfind_spy.call_count < 20


def test_pack_by_size_rounds_partition_count_up_to_multiple_of_cores(spark):
    num_cores = spark.sparkContext.defaultParallelism
    files_df = spark.range(20 * (num_cores + 1)).selectExpr(
        "id AS content", "0L AS file_bytes"
    )
    packed_df = pack_by_size(files_df, bytes_per_task=20 * OPENING_COST)
    assert len(set(packed_df.select(F.spark_partition_id()).collect())) == 2 * num_cores
