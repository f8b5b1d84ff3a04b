"""Tests for consolidating tracking workbooks with schema drift."""

from __future__ import annotations

import pytest

from quayside.errors import MissingInputError
from quayside.plans import tracking, tracking_sheets
from quayside.plans.tracking_sheets import OTHER_GOODS_SHEET, PRODUCTIVE_SHEET
from tests.builders import (
    make_df,
    make_sheet_rows,
    read_parquet_rows,
    list_subfolders,
    make_workbook_bytes,
)
from tests.comparison import assert_same_rows

WORKBOOKS = [
    *make_sheet_rows(
        "old.xlsx",
        "2026-01-01",
        ["CONCAT", "Eta", "NOTA"],
        ["k1", "lunes", "frágil"],
        [None, "martes", "sin clave"],
    ),
    *make_sheet_rows(
        "new.xlsx",
        "2026-02-01",
        [" ETA\n", None, "CONCAT"],
        ["jueves", "unnamed", " K1"],
        ["only one value"],
    ),
    *make_sheet_rows(
        "new.xlsx",
        "2026-02-01",
        ["ID", "ETA"],
        ["7", "viernes"],
        name=OTHER_GOODS_SHEET,
    ),
    *make_sheet_rows(
        "CONSOLIDADO.xlsx", "2026-03-01", ["CONCAT", "ETA"], ["k1", "earlier output"]
    ),
]


def test_each_sheet_is_written_with_the_union_of_its_columns(spark, output):
    tracking.consolidate_snapshots(make_df(spark, "tracking_rows", *WORKBOOKS), output)
    rows = read_parquet_rows(f"{output}/revision=1/sheets/{PRODUCTIVE_SHEET}")
    assert list(rows[0]) == [
        "CONCAT",
        "Eta",
        "NOTA",
        "ETA (2)",
        "source_file",
        "source_sheet",
    ]
    assert_same_rows(
        [tuple(row.values())[:-1] for row in rows],
        [
            (" K1", None, None, "jueves", "new.xlsx"),
            (None, "martes", "sin clave", None, "old.xlsx"),
        ],
    )
    assert list_subfolders(f"{output}/revision=1/duplicates") == [PRODUCTIVE_SHEET]
    assert (
        len(read_parquet_rows(f"{output}/revision=1/duplicates/{PRODUCTIVE_SHEET}"))
        == 2
    )
    assert {
        row["key_used"] for row in read_parquet_rows(f"{output}/revision=1/summary")
    } == {"CONCAT", "ID"}
    assert_same_rows(
        spark.read.parquet(f"{output}/sheet_problems"),
        [("old.xlsx", OTHER_GOODS_SHEET, "absent")],
    )


def test_explicit_file_list_sets_precedence(spark, output):
    tracking_df = make_df(spark, "tracking_rows", *WORKBOOKS)
    files = ["new.xlsx", "old.xlsx"]
    latest_df = tracking.consolidate_snapshots(tracking_df, output, files)
    assert latest_df.filter("row_key = 'K1'").first().file_name == "old.xlsx"
    ranks_df = tracking_sheets.rank_files(tracking_df, files).select(
        "file_name", "file_rank"
    )
    assert_same_rows(
        ranks_df, [("new.xlsx", 1), ("old.xlsx", 2), ("CONSOLIDADO.xlsx", None)]
    )


def test_missing_or_excluded_files_raise_missing_input_error(spark, output):
    tracking_df = make_df(spark, "tracking_rows", *WORKBOOKS)
    with pytest.raises(MissingInputError, match="not found: lost.xlsx"):
        tracking.consolidate_snapshots(tracking_df, output, ["old.xlsx", "lost.xlsx"])
    with pytest.raises(MissingInputError, match="no tracking sheet has any records"):
        tracking.consolidate_snapshots(tracking_df, output, ["CONSOLIDADO.xlsx"])
    with pytest.raises(MissingInputError, match="none of the files"):
        tracking_sheets.rank_files(tracking_df, ["CONSOLIDADO.xlsx"])


def test_chooses_first_candidate_key_with_existing_columns_and_a_non_null_value(spark):
    tracking_df = make_df(
        spark,
        "tracking_rows",
        *make_sheet_rows(
            "a.xlsx",
            "2026-01-01",
            ["CONCAT", "PEDIMENTO COMPLETO", "X", "Y"],
            [None, None, "1", "2"],
        ),
        *make_sheet_rows(
            "b.xlsx", "2026-01-01", ["REFERENCE / TRAFICO", "X"], ["LT1", "1"]
        ),
        *make_sheet_rows("c.xlsx", "2026-01-01", ["ID", "X"], ["too sparse to count"]),
        *make_sheet_rows(
            "a.xlsx", "2026-01-01", ["MAWB", "ETA"], ["1", "2"], name=OTHER_GOODS_SHEET
        ),
    )
    records_df = tracking_sheets.extract_sheet_records(tracking_df)
    keys = tracking.choose_keys(
        records_df, tracking_sheets.get_contributing_headers(tracking_df, records_df)
    )
    assert keys == {PRODUCTIVE_SHEET: ["PEDIMENTO COMPLETO", "REFERENCE / TRAFICO"]}


def test_sheets_missing_a_required_column_are_rejected_with_their_headers(spark):
    tracking_df = make_df(
        spark,
        "tracking_rows",
        *make_sheet_rows(
            "a.xlsx",
            "2026-01-01",
            ["sucursal", "sUCURSAL", "MERCANCIA", "MERCANCÍA"],
            ["left", "right", "plain"],
        ),
        *make_sheet_rows("b.xlsx", "2026-01-01", ["ID", None, "ETA"], ["1", "2", "3"]),
    )
    records_df, rejected_df = tracking_sheets.standardize_columns(tracking_df)
    assert_same_rows(
        records_df.select("branch", "goods", "party"), [("right", None, "CLIENTE")]
    )
    assert_same_rows(rejected_df, [("b.xlsx", PRODUCTIVE_SHEET, ["ID", "ETA"])])


def test_workbook_folder_is_consolidated_directly(spark, tmp_path):
    def make_row_xml(*cells: str) -> str:
        return (
            "<row>"
            + "".join(f'<c t="str"><v>{cell}</v></c>' for cell in cells)
            + "</row>"
        )

    sheet_xml = (
        make_row_xml("banner")
        + make_row_xml("ID", "ETA")
        + make_row_xml("7", "lunes")
        + make_row_xml("7", "martes")
    )
    (tmp_path / "mesa.xlsx").write_bytes(
        make_workbook_bytes({PRODUCTIVE_SHEET: sheet_xml})
    )
    latest_df = tracking.tracking_consolidation(
        spark, str(tmp_path), folder=str(tmp_path)
    )
    assert_same_rows(
        latest_df.select("file_name", "row_no", "fields"),
        [("mesa.xlsx", 3, ["ETA=martes", "ID=7"])],
    )


def test_wide_sheets_are_split_into_multiple_tables(spark, monkeypatch, output):
    monkeypatch.setattr(tracking, "COLUMNS_PER_TABLE", 3)
    tracking.consolidate_snapshots(make_df(spark, "tracking_rows", *WORKBOOKS), output)
    first_table, second_table = (
        read_parquet_rows(f"{output}/revision=1/sheets/{PRODUCTIVE_SHEET}{suffix}")
        for suffix in ("", " (2)")
    )
    assert list(first_table[0]) == [
        "CONCAT",
        "Eta",
        "NOTA",
        "source_row",
        "source_file",
        "source_sheet",
    ]
    assert_same_rows(
        [tuple(row.values())[:-1] for row in second_table],
        [("jueves", 2, "new.xlsx"), (None, 3, "old.xlsx")],
    )
    assert len(read_parquet_rows(f"{output}/records")) == 3


def test_ingestion_uses_custom_layout_and_reports_invalid_files_and_sheets(
    spark, tmp_path, output
):
    header_xml = (
        '<row r="3">'
        + "".join(f'<c t="str"><v>{name}</v></c>' for name in "ABCDE")
        + "</row>"
    )
    cells = (
        "<c><v>10.100000000000001</v></c>",
        "<c><v>1.2E2</v></c>",
        '<c t="b"><v>0</v></c>',
        "<c><f>A1</f></c>",
    )
    valid_xml = f'{header_xml}<row r="6">{"".join(cells)}<c s="1"><v>59</v></c></row>'
    # The malformed sheet and the lock file are synthetic test data.
    files = {
        "_mesa.xlsx": make_workbook_bytes(
            {"Uno": valid_xml, "Dos": f"{valid_xml}<row><c>"}
        ),
        "bare.xlsx": make_workbook_bytes({"Uno": ""}),
        "~$mesa.xlsx": b"locked",
        "CONSOLIDADO.xlsx": b"never decoded",
        "mesa.XLSX": make_workbook_bytes({"Uno": valid_xml}),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    layout = {"sheets": ["Uno", "Dos"], "header_row": 2}
    records_df = tracking_sheets.ingest_workbook_folder(
        spark, str(tmp_path), **layout, output=output
    )
    expected_fields = ["A=10.100000000000001", "B=120", "C=FALSE", "E=1900-02-28"]
    assert_same_rows(
        records_df.drop("modified_at"), [("_mesa.xlsx", "Uno", 5, expected_fields)]
    )
    assert [
        row["file_name"] for row in read_parquet_rows(f"{output}/skipped_files")
    ] == ["~$mesa.xlsx"]
    assert_same_rows(
        spark.read.parquet(f"{output}/sheet_problems"),
        [
            ("_mesa.xlsx", "Dos", "malformed"),
            ("bare.xlsx", "Uno", "headerless"),
            ("bare.xlsx", "Dos", "absent"),
        ],
    )
