"""Parse raw spreadsheet rows into records, handling sheet layouts that differ between teams.

Each record stores its values in a map keyed by column name. A single schema can therefore absorb
any column drift, and file headers do not need to be known when the job is planned.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import MissingInputError
from quayside.functions.text import all_of, empty_to_null, collapse_whitespace
from quayside.operators.columns import union_by_name, with_pushdown_barrier
from quayside.operators.joins import lookup
from quayside.operators.ordering import RowNumber, apply_group_windows
from quayside.session import run_concurrently
from quayside.sources.downloads import scan_sheets, scan_workbooks
from quayside.sources.sinks import write_findings
from quayside.sources.tables import read_table
from quayside.workspace import materialize, new_shared_path, stage_table

PRODUCTIVE_SHEET, OTHER_GOODS_SHEET = SHEETS = ("Track and Trace", "T&T No Productivo")
WORKBOOK_SUFFIX = ".xlsx"
EARLIER_OUTPUT_MARK = "CONSOLIDADO"
# Row 0 is a banner. Rows with fewer than MIN_VALUES values are treated as stray notes or formulas.
HEADER_ROW, MIN_VALUES = 1, 2

SHEET_ID = ("file_name", "sheet")
RECORD_ID = (*SHEET_ID, "row_no")
# Known header synonyms for each standard column, in order of preference.
STANDARD_COLUMNS = {
    "branch": ["Sucursal", "SUCURSAL"],
    "goods": [
        "Mercancía",
        "Mercancia",
        "MERCANCIA",
        "DESCRIPCIÓN_PRODUCTO",
        "Descripcion_Producto",
        "DESCRIPCION_PRODUCTO",
    ],
    "reason": ["MOTIVO DE RETRASO COMPLETO", "MOTIVO_RETRASO", "MotivoRetraso"],
    "party": ["IMPUTABLE A"],
}
STANDARD_DEFAULTS = {"party": "CLIENTE"}


@dataclass(frozen=True)
class SheetSpec:
    """The names of the sheets to read from a workbook and the zero-based index of their header row."""

    names: Sequence[str] = SHEETS
    header_row: int = HEADER_ROW


DEFAULT_SHEET_SPEC = SheetSpec()


def skip_reason(files: Sequence[str] = ()) -> Column:
    """Return the reason a file is skipped, or null. If ``files`` is given, unlisted files are skipped."""
    name = F.col("file_name")
    reason = F.when(~name.endswith(WORKBOOK_SUFFIX), "not_workbook")
    reason = reason.when(name.contains(EARLIER_OUTPUT_MARK), "earlier_output")
    return reason.when(~name.isin(*files), "not_listed") if files else reason


def file_precedence(files: Sequence[str] = ()) -> Column:
    """Return a file's precedence (highest wins): its position in ``files`` if given, else its modification time."""
    return (
        F.array_position(F.lit(list(files)), F.col("file_name"))
        if files
        else F.col("modified_at")
    )


def require_files(rows: DataFrame, files: Sequence[str]) -> None:
    """Raise ``MissingInputError`` listing any of ``files`` that are missing from ``rows``."""
    if not files:
        return
    found = rows.filter(F.col("file_name").isin(*files)).select("file_name").distinct()
    if missing := set(files) - {row.file_name for row in found.collect()}:
        raise MissingInputError(
            f"tracking files not found: {', '.join(sorted(missing))}"
        )


def rank_files(rows: DataFrame, files: Sequence[str] = ()) -> DataFrame:
    """Return one row per file with its skip reason, its ``file_rank`` if included, and its missing sheets."""
    missing_sheets = (
        F.when(~F.bool_or(F.col("sheet") == sheet), sheet) for sheet in sorted(SHEETS)
    )
    file_stats = rows.groupBy("file_name").agg(
        F.max("modified_at").alias("modified_at"),
        skip_reason(files).alias("skip_reason"),
        F.array_compact(F.array(*missing_sheets)).alias("absent_sheets"),
        F.count("*").alias("row_count"),
    )
    ranked = apply_group_windows(
        file_stats,
        ["skip_reason"],
        [file_precedence(files), "file_name"],
        file_rank=RowNumber(),
    )
    is_included = F.isnull("skip_reason")
    require_files(ranked, files)
    if ranked.filter(is_included).isEmpty():
        raise MissingInputError("none of the files is a tracking workbook")
    rank = F.when(is_included, F.col("file_rank")).alias("file_rank")
    return ranked.select(
        "file_name", "modified_at", "skip_reason", rank, "absent_sheets", "row_count"
    )


def extract_sheet_headers(
    rows: DataFrame, files: Sequence[str] = (), form: SheetSpec = DEFAULT_SHEET_SPEC
) -> DataFrame:
    """Return each sheet's cleaned column ``names`` by position, with null for unnamed and duplicate columns."""
    headers = _filter_tracked_sheets(rows, files, form).filter(
        F.col("row_no") == form.header_row
    )
    return _with_column_names(headers, F.col("cells")).select(
        *SHEET_ID, "modified_at", "names"
    )


def extract_sheet_records(
    rows: DataFrame,
    files: Sequence[str] = (),
    min_values: int = MIN_VALUES,
    headers: DataFrame | None = None,
    form: SheetSpec = DEFAULT_SHEET_SPEC,
) -> DataFrame:
    """Return the data rows of the tracking sheets, with their non-empty ``values`` keyed by column name.

    ``headers`` may be a subset of the ``extract_sheet_headers`` result; extra columns are carried into the records.
    """
    headers = extract_sheet_headers(rows, files, form) if headers is None else headers
    tracked = _filter_tracked_sheets(rows, files, form).select(
        *RECORD_ID, "modified_at", "cells"
    )
    data_rows = tracked.filter(F.col("row_no") > form.header_row)
    return _to_records(
        lookup(data_rows, headers.drop("modified_at"), SHEET_ID, "inner", salt="rows"),
        min_values,
    )


def extract_streaming_records(
    rows: DataFrame, form: SheetSpec = DEFAULT_SHEET_SPEC
) -> DataFrame:
    """Streaming version of ``extract_sheet_records``. Each sheet must arrive within a single micro-batch.

    Joining a stream to its own headers would keep all its rows in state. Instead, a single task attaches
    the header to every row of a sheet, which the workbook format limits to about a million rows.
    """

    def attach_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if len(header := batch["names"].drop_null()):
                for part in chain(buffered, batches):
                    yield part.drop_columns("names").append_column(
                        "names", header.take(pa.repeat(0, len(part)))
                    )

    tracked = _filter_tracked_sheets(rows, (), form).filter(
        F.col("row_no") >= form.header_row
    )
    header_cells = F.when(F.col("row_no") == form.header_row, F.col("cells"))
    sheet_rows = _with_column_names(tracked, header_cells).select(
        *RECORD_ID, "modified_at", "cells", "names"
    )
    rows_with_header = sheet_rows.groupBy(*SHEET_ID).applyInArrow(
        attach_header, sheet_rows.schema
    )
    return _to_records(
        rows_with_header.filter(F.col("row_no") > form.header_row), MIN_VALUES
    )


def value_of(name: str | Column) -> Column:
    """Return a record's value for the given column name, or null if it is missing."""
    return F.try_element_at("values", F.lit(name))


def values_as_fields() -> Column:
    """Return a record's values as a sorted array of ``NAME=value`` strings, since maps cannot be compared."""
    fields = F.transform(
        F.map_entries("values"),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    return F.sort_array(fields).alias("fields")


def get_contributing_headers(
    rows: DataFrame, records: DataFrame, files: Sequence[str] = ()
) -> DataFrame:
    """Return the headers of the sheets that have at least one record."""
    return extract_sheet_headers(rows, files).join(
        records.select(*SHEET_ID).distinct(), list(SHEET_ID), "left_semi"
    )


def find_sheet_problems(
    rows: DataFrame,
    records: DataFrame,
    files: Sequence[str] = (),
    form: SheetSpec = DEFAULT_SHEET_SPEC,
    malformed: DataFrame | None = None,
) -> DataFrame:
    """Find sheets without records and classify them as ``malformed``, ``absent``, ``headerless`` or ``no_records``."""
    sheet_rows = rows.select(*RECORD_ID, F.lit(False).alias("is_malformed"))
    if malformed is not None:
        sheet_rows = union_by_name(
            [sheet_rows, malformed.select(*SHEET_ID, F.lit(True).alias("is_malformed"))]
        )
    workbooks = (
        sheet_rows.filter(skip_reason(files).isNull()).select("file_name").distinct()
    )
    combined = union_by_name(
        [
            workbooks.withColumn("sheet", F.explode(F.lit(list(form.names)))),
            _filter_tracked_sheets(sheet_rows, files, form),
            records.select(*SHEET_ID, F.col("row_no").alias("record_no")),
        ]
    )
    problem = (
        F.when(F.bool_or("is_malformed"), "malformed")
        .when(F.count("row_no") == 0, "absent")
        .when(F.count_if(F.col("row_no") == form.header_row) == 0, "headerless")
        .when(F.count("record_no") == 0, "no_records")
    )
    return (
        combined.groupBy(*SHEET_ID)
        .agg(problem.alias("problem"))
        .filter(F.isnotnull("problem"))
    )


def merge_sheet_columns(headers: DataFrame, files: Sequence[str] = ()) -> DataFrame:
    """Number each sheet's columns in first-seen order, with their first file, last file and file count."""
    occurrences = headers.select(
        "*", F.posexplode("names").alias("position", "column_name")
    )
    sort_key = F.struct(file_precedence(files), "file_name", "position")
    columns = (
        occurrences.filter(F.isnotnull("column_name"))
        .groupBy("sheet", "column_name")
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            F.count("*").alias("file_count"),
        )
    )
    return apply_group_windows(
        columns, ["sheet"], ["first"], column_no=RowNumber()
    ).select(
        "sheet",
        "column_name",
        F.col("column_no").cast("int"),
        F.col("first.file_name").alias("first_file"),
        F.col("last.file_name").alias("last_file"),
        "file_count",
    )


def standardize_columns(
    rows: DataFrame,
    synonyms: Mapping[str, Sequence[str]] = STANDARD_COLUMNS,
    required: Sequence[str] = ("branch",),
    defaults: Mapping[str, str] = STANDARD_DEFAULTS,
) -> tuple[DataFrame, DataFrame]:
    """Return the records with standard column names, and the sheets rejected for missing a required column.

    Columns are resolved once per sheet. A default applies only when the sheet has no matching column.
    """
    resolved = extract_sheet_headers(rows).withColumns(
        {name: _resolve_header(aliases) for name, aliases in synonyms.items()}
    )
    has_required = all_of(map(F.isnotnull, required))
    records = extract_sheet_records(rows, headers=resolved.filter(has_required))
    values = {
        name: F.when(F.isnull(name), defaults.get(name)).otherwise(
            value_of(F.col(name))
        )
        for name in synonyms
    }
    rejected = resolved.filter(~has_required).select(
        *SHEET_ID, F.array_compact("names").alias("columns")
    )
    return records.withColumns(values).select(*RECORD_ID, *synonyms), rejected


def read_tracking_rows(
    spark: SparkSession, data_dir: str, folder: str | None, output: str
) -> DataFrame:
    """Read raw rows from the workbooks in ``folder``, reporting unreadable files, or else from ``tracking_rows``."""
    if not folder:
        return read_table(spark, data_dir, "tracking_rows")
    rows, skipped = scan_workbooks(spark, folder)
    write_findings(skipped, f"{output}/skipped_files", "unreadable tracking files")
    return rows


def ingest_workbook_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    sheets: Sequence[str] = SHEETS,
    header_row: int = HEADER_ROW,
    nested: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Read records from the ``.xlsx`` workbooks in a folder, reporting unreadable files and sheets without records.

    ``header_row`` is zero-based. Earlier outputs are skipped before decoding. Set ``nested`` to include subfolders.
    """
    output = output or new_shared_path(spark, "tracking-workbooks")
    spec = SheetSpec(sheets, header_row)
    rows, skipped = scan_workbooks(
        spark, data_dir, wanted=skip_reason().isNull(), nested=nested
    )
    records = stage_table(extract_sheet_records(rows, form=spec), "tracking-records")
    problems = find_sheet_problems(
        rows, records, form=spec, malformed=skipped.filter(F.isnotnull("sheet"))
    )
    unreadable = skipped.filter(F.isnull("sheet")).drop("sheet")
    run_concurrently(
        partial(
            write_findings,
            unreadable,
            f"{output}/skipped_files",
            "unreadable tracking files",
        ),
        partial(
            write_findings,
            problems,
            f"{output}/sheet_problems",
            "sheets without records",
        ),
    )
    return records.select(*RECORD_ID, "modified_at", values_as_fields())


def ingest_sheet_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Read records from a folder of exported sheets, reporting unreadable files."""
    rows, skipped = scan_sheets(spark, folder)
    write_findings(skipped, f"{output}/skipped_files", "unreadable tracking files")
    return extract_sheet_records(rows).select(*RECORD_ID, values_as_fields())


def _filter_tracked_sheets(
    rows: DataFrame, files: Sequence[str], form: SheetSpec
) -> DataFrame:
    return rows.filter(skip_reason(files).isNull() & F.col("sheet").isin(*form.names))


def _with_column_names(rows: DataFrame, header_cells: Column) -> DataFrame:
    cleaned = F.transform(
        header_cells, lambda cell: empty_to_null(collapse_whitespace(cell))
    )
    deduplicated = F.transform(
        "names",
        lambda name, index: F.when(F.array_position("names", name) == index + 1, name),
    )
    return with_pushdown_barrier(
        rows.withColumn("names", cleaned), "names", deduplicated
    )


def _to_records(rows_with_header: DataFrame, min_values: int) -> DataFrame:
    entries = F.filter(
        F.arrays_zip("names", "cells"),
        lambda cell: cell["names"].isNotNull() & (cell["cells"] != ""),
    )
    records = with_pushdown_barrier(
        rows_with_header, "values", F.map_from_entries(entries)
    )
    return records.filter(F.size("values") >= min_values).drop("names", "cells")


def _resolve_header(synonyms: Sequence[str]) -> Column:
    """Return the header in ``names`` for the first synonym that matches.

    For each synonym, prefer an exact match and fall back to the rightmost case-insensitive match.
    """

    def match_header(synonym: str) -> Column:
        matches = F.filter("names", lambda name: F.lower(name) == synonym.lower())
        return F.when(F.array_contains("names", synonym), synonym).otherwise(
            F.try_element_at(matches, F.lit(-1))
        )

    return F.coalesce(*map(match_header, synonyms))


def snapshot_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    files: Sequence[str] = (),
) -> DataFrame:
    """Report which tracking files are included and their order of precedence."""
    return rank_files(
        read_tracking_rows(
            spark, data_dir, folder, new_shared_path(spark, "tracking-manifest")
        ),
        files,
    )


def tracking_sheet_records(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return all tracking records with their lineage, reporting sheets without records."""
    rows = read_table(spark, data_dir, "tracking_rows")
    records = stage_table(extract_sheet_records(rows), "tracking-records")
    output = output or new_shared_path(spark, "tracking-records")
    write_findings(
        find_sheet_problems(rows, records),
        f"{output}/sheet_problems",
        "sheets without records",
    )
    return records.select(*RECORD_ID, "modified_at", values_as_fields())


def tracking_sheet_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List workbooks their owners need to fix because a sheet is missing, has no header or has no records."""
    rows = read_table(spark, data_dir, "tracking_rows")
    return find_sheet_problems(rows, extract_sheet_records(rows))


def tracking_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per tracking sheet: when each column was present and how often it was populated."""
    rows = read_table(spark, data_dir, "tracking_rows")
    populated = extract_sheet_records(rows).select(
        *SHEET_ID, F.explode(F.map_keys("values")).alias("column_name")
    )
    counts_per_file = materialize(populated.groupBy(*SHEET_ID, "column_name").count())
    value_counts = counts_per_file.groupBy("sheet", "column_name").agg(
        F.sum("count").alias("value_count")
    )
    columns = merge_sheet_columns(get_contributing_headers(rows, counts_per_file))
    return columns.join(value_counts, ["sheet", "column_name"], "left").fillna(
        0, ["value_count"]
    )


def tracking_standard_columns(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return each record's branch, goods and delay fields under standard column names."""
    records, rejected = standardize_columns(
        read_table(spark, data_dir, "tracking_rows")
    )
    output = output or new_shared_path(spark, "tracking-standard")
    write_findings(
        rejected, f"{output}/rejected_sheets", "sheets without a branch column"
    )
    return records
