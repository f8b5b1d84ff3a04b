"""Read folders of workbooks, exported sheets, downloaded documents and ZIP archives into DataFrames.

Malformed files do not fail a scan: each scan returns the rows it could read and the files it skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources import decoders, xlsx
from quayside.sources.decoders import Decoder, PageDecoder
from quayside.sources.files import escape_name, unescape_name
from quayside.sources.folders import (
    list_folder,
    pack_by_size,
    relative_path,
    scan_folder,
)
from quayside.sources.tables import SCHEMAS
from quayside.workspace import stage_table

SHEET_SEPARATOR = "@"
ROW_SCHEMA = "row_no int, cells array<string>"
MEMBER_SCHEMA = (
    "member_no int, member_name string, size_bytes bigint, is_pdf boolean, text string"
)


class ScanResult(NamedTuple):
    """The ``rows`` of the readable files, and the ``skipped`` files with the ``error`` of each."""

    rows: DataFrame
    skipped: DataFrame


def scan_workbooks(
    spark: SparkSession,
    folder: str,
    decoder: Decoder = xlsx.workbook_rows,
    wanted: Column | None = None,
    nested: bool = False,
) -> ScanResult:
    """Read every sheet of a folder's ``.xlsx`` files into the ``tracking_rows`` schema.

    ``wanted`` is a filter on ``file_name``, which is the relative path for ``nested`` files. Skipped entries
    have ``sheet`` set when only that sheet is malformed.
    """
    files = list_folder(spark, folder, "*.xlsx", nested).withColumn(
        "file_name", relative_path("stored_name")
    )
    return decode_workbooks(files if wanted is None else files.filter(wanted), decoder)


def decode_workbooks(
    files: DataFrame, decoder: Decoder = xlsx.workbook_rows
) -> ScanResult:
    """Decode workbooks like ``scan_workbooks``, from a materialized file listing with a ``file_name`` column."""
    workbooks = pack_by_size(files).select("file_name", "modified_at", "content")
    decoded = decoders.decode_files(workbooks, decoder, f"sheet string, {ROW_SCHEMA}")
    rows, skipped = _split_errors(decoded, "file_name", "sheet")
    return _drop_skipped_sheets(
        rows.join(skipped.filter(F.isnull("sheet")), "file_name", "anti"), skipped
    )


def sheet_file_name(workbook: str, sheet: str) -> str:
    """Return the file name that ``scan_sheets`` expects for an exported sheet."""
    return f"{escape_name(workbook)}{SHEET_SEPARATOR}{escape_name(sheet)}.csv"


def scan_sheets(spark: SparkSession, folder: str) -> ScanResult:
    """Read sheets exported as ``<workbook>@<sheet>.csv`` into the ``tracking_rows`` schema."""
    files = scan_folder(spark, folder, f"*{SHEET_SEPARATOR}*.csv")
    workbook, sheet = (
        unescape_name(
            F.regexp_extract("stored_name", rf"(.*){SHEET_SEPARATOR}(.*)\.csv", group)
        )
        for group in (1, 2)
    )
    lineage = [workbook.alias("file_name"), sheet.alias("sheet")]
    sheets = files.select(*lineage, "modified_at", "content")
    decoded = decoders.decode_files(sheets, decoders.csv_records, ROW_SCHEMA)
    return _drop_skipped_sheets(*_split_errors(decoded, "file_name", "sheet"))


def scan_documents(
    spark: SparkSession,
    folder: str,
    page_decoder: PageDecoder = decoders.text_pages,
    nested: bool = False,
) -> ScanResult:
    """Read each non-empty ``.pdf`` file in a folder as ``(file_name, page_count, text)``, recursively if ``nested``.

    ``page_decoder`` extracts the text of each page from a file's bytes; pass one backed by a PDF library
    for binary documents.
    """
    files = scan_folder(spark, folder, "*.[pP][dD][fF]", nested)
    documents = files.select(unescape_name("stored_name").alias("file_name"), "content")
    decoder = partial(decoders.whole_document, page_decoder)
    return _split_errors(
        decoders.decode_files(documents, decoder, "page_count int, text string"),
        "file_name",
    )


def list_archives(spark: SparkSession, folder: str, nested: bool = False) -> DataFrame:
    """List ZIP files as ``(archive_name, content)`` for other scans. ``nested`` archives are named by relative path."""
    name = relative_path(unescape_name("stored_name"))
    return scan_folder(spark, folder, "*.zip", nested).select(
        name.alias("archive_name"), "content"
    )


def scan_archive_members(
    archives: DataFrame,
    page_decoder: PageDecoder = decoders.plain_text,
    extract: Callable[[DataFrame], DataFrame] = lambda members: members,
) -> ScanResult:
    """Return one row per member of each completed ``.zip`` download. Nested archives are not opened.

    ``extract`` can replace each row's ``text`` with the fields needed from it, before the rows are staged.
    """
    zips = archives.filter(F.col("archive_name").endswith(".zip")).select(
        "archive_name", "content"
    )
    decoder = partial(decoders.zip_members, page_decoder)
    return _split_errors(
        extract(decoders.decode_files(zips, decoder, MEMBER_SCHEMA, seeking=True)),
        "archive_name",
    )


def scan_archive_tree(spark: SparkSession, root: str) -> ScanResult:
    """List the members of every ``.zip`` file under ``root``, with the archive's ``folder`` and name but no text.

    Only each archive's central directory is read. Skipped archives are identified by ``path``.
    """
    names = (
        "folder",
        unescape_name("stored_name").alias("archive_name"),
        relative_path("stored_name").alias("path"),
    )
    zips = scan_folder(spark, root, "*.zip", nested=True).select(*names, "content")
    members = decoders.decode_files(
        zips, partial(decoders.zip_members, None), MEMBER_SCHEMA, seeking=True
    )
    return _split_errors(members.drop("text"), "path")


def _split_errors(decoded: DataFrame, *file_columns: str) -> ScanResult:
    decoded = stage_table(decoded, "decoded-files")
    failed = F.isnotnull("error")
    return ScanResult(
        decoded.filter(~failed).drop("error"),
        decoded.filter(failed).select(*file_columns, "error"),
    )


def _drop_skipped_sheets(rows: DataFrame, skipped: DataFrame) -> ScanResult:
    """Drop the rows of skipped sheets. Rows are emitted as they are decoded, so a failure can leave partial output."""
    return ScanResult(
        rows.join(skipped, ["file_name", "sheet"], "anti").select(
            *SCHEMAS["tracking_rows"].names
        ),
        skipped,
    )
