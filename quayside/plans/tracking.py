"""Consolidate tracking snapshots into the latest version of each shipment and its change history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import MissingInputError
from quayside.functions.dates import calendar_days, parse_date
from quayside.functions.keys import composite_key, stripped_key
from quayside.functions.text import all_of, normalize_text
from quayside.operators.columns import deduplicate_column_names
from quayside.operators.components import connected_components
from quayside.operators.dedup import build_duplicate_report, keep_latest
from quayside.operators.filters import filter_not_null
from quayside.operators.joins import lookup
from quayside.operators.ordering import Lead, Lag, RowNumber, apply_group_windows
from quayside.plans import tracking_sheets as sheets
from quayside.plans.clearance import with_dates
from quayside.plans.tracking_sheets import (
    OTHER_GOODS_SHEET,
    PRODUCTIVE_SHEET,
    RECORD_ID,
    values_as_fields,
    value_of,
)
from quayside.session import run_concurrently
from quayside.sources.bundles import write_bundle
from quayside.sources.files import escape_name
from quayside.sources.sinks import write_findings, write_table
from quayside.sources.tables import read_table, read_tables
from quayside.workspace import materialize, new_shared_path, stage_table

Key = Sequence[str]

DECLARATION = "PEDIMENTO COMPLETO"
REFERENCE = "REFERENCE / TRAFICO"
ETA = "ETA"
STATUS = "ESTATUS"
# Candidate shipment keys for each sheet, in order of preference.
KEY_CANDIDATES = {
    PRODUCTIVE_SHEET: [
        ["CONCAT"],
        ["ID"],
        [DECLARATION, REFERENCE],
        ["MAWB", "DOC. DE TRANSPORTE", ETA],
    ],
    OTHER_GOODS_SHEET: [
        ["CONCAT"],
        ["ID"],
        [DECLARATION, REFERENCE],
        ["MAWB", "HAWB / BL", ETA],
    ],
}
# Used by jobs that never see all files at once and therefore cannot infer a key.
FIXED_KEYS = {PRODUCTIVE_SHEET: ["CONCAT"], OTHER_GOODS_SHEET: [DECLARATION, REFERENCE]}

SHIPMENT_ID = ("sheet", "row_key")
RECORD_ORDER = ("modified_at", "file_name", "row_no")
LINEAGE_COLUMNS = {"file_name": "source_file", "sheet": "source_sheet"}
# Wider sheets are split into several tables to keep Spark's query planning and writes efficient.
COLUMNS_PER_TABLE = 1000


def choose_keys(
    records: DataFrame,
    headers: DataFrame,
    candidates: Mapping[str, Sequence[Key]] = KEY_CANDIDATES,
) -> dict[str, Key]:
    """Select each sheet's first candidate key whose columns all exist, in any file, with at least one populated.

    The key is chosen once for the whole sheet. Sheets without a usable candidate are omitted.
    """
    key_columns = F.lit(
        sorted({name for keys in candidates.values() for key in keys for name in key})
    )
    present = headers.select(
        "sheet", F.explode(F.array_intersect("names", key_columns)), F.lit("seen")
    )
    populated = records.select(
        "sheet",
        F.explode(F.array_intersect(F.map_keys("values"), key_columns)),
        F.lit("filled"),
    )
    # Safe to collect: at most two rows per sheet and candidate column.
    column_flags = set(map(tuple, present.union(populated).distinct().collect()))

    def is_usable_key(sheet: str, key: Key) -> bool:
        all_present = all((sheet, name, "seen") in column_flags for name in key)
        return all_present and any(
            (sheet, name, "filled") in column_flags for name in key
        )

    chosen = {
        sheet: next(filter(partial(is_usable_key, sheet), keys), None)
        for sheet, keys in candidates.items()
    }
    return {sheet: key for sheet, key in chosen.items() if key}


def with_row_key(records: DataFrame, keys: Mapping[str, Key]) -> DataFrame:
    """Add the ``row_key`` that identifies a record's shipment; null if its key columns are empty."""
    key_by_sheet = {
        sheet: composite_key(*map(value_of, key)) for sheet, key in keys.items()
    }
    return records.withColumn("row_key", _lookup_by_sheet(key_by_sheet))


def summarize_consolidation(
    counted: DataFrame, headers: DataFrame, keys: Mapping[str, Key]
) -> DataFrame:
    """Return the key used and the file, record, duplicate and column counts for each sheet.

    ``counted`` holds the number of ``copies`` per ``SHIPMENT_ID``; null-key records may span any number of rows.
    """
    copies = F.col("copies")
    has_key = F.isnotnull("row_key")
    counts = counted.groupBy("sheet").agg(
        F.sum(copies).alias("rows_read"),
        F.sum(F.when(has_key, 1).otherwise(copies)).alias("rows_kept"),
        F.sum(F.when(has_key, 0).otherwise(copies)).alias("keyless_rows"),
        F.sum(F.when(has_key & (copies > 1), copies).otherwise(0)).alias(
            "duplicate_rows"
        ),
    )
    header_stats = (
        headers.select("sheet", F.posexplode("names").alias("position", "name"))
        .groupBy("sheet")
        .agg(
            F.count_if(F.col("position") == 0).alias("file_count"),
            F.count_distinct("name").alias("column_count"),
        )
    )
    key_used = F.coalesce(
        _lookup_by_sheet(
            {sheet: F.lit(" + ".join(key)) for sheet, key in keys.items()}
        ),
        F.lit("N/A"),
    )
    return counts.join(header_stats, "sheet").select(
        "sheet",
        key_used.alias("key_used"),
        "file_count",
        *counts.columns[1:],
        "column_count",
    )


def to_wide_tables(records: DataFrame, names: Sequence[str]) -> list[DataFrame]:
    """Flatten records into wide tables with one column per name, followed by the source file and sheet.

    Each table holds up to ``COLUMNS_PER_TABLE`` names. If there are several, ``source_row`` is added as a join key.
    """
    lineage = (
        LINEAGE_COLUMNS
        if len(names) <= COLUMNS_PER_TABLE
        else {"row_no": "source_row", **LINEAGE_COLUMNS}
    )
    aliases = zip(names, deduplicate_column_names(names, taken=lineage.values()))
    batches = map(dict, batched(aliases, COLUMNS_PER_TABLE))
    return [
        records.select(*map(value_of, batch), *lineage).toDF(
            *batch.values(), *lineage.values()
        )
        for batch in batches
    ]


def consolidate_snapshots(
    rows: DataFrame, output: str, files: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to the latest record per shipment, and write each sheet, its duplicates and a summary.

    Later files take precedence, by modification time or by position in ``files`` if given. Records
    are replaced whole, so a value that was cleared is not backfilled from an older file.
    The deduplicated records are also written to ``records``, with their values in a map column.
    """
    sheets.require_files(rows, files)
    records = stage_table(sheets.extract_sheet_records(rows, files), "tracking-records")
    headers = materialize(sheets.get_contributing_headers(rows, records, files))
    problems = sheets.find_sheet_problems(rows, records, files)
    sheet_columns, keys, _ = run_concurrently(
        partial(_get_sheet_columns, headers, files),
        partial(choose_keys, records, headers),
        partial(
            write_findings,
            problems,
            f"{output}/sheet_problems",
            "sheets without records",
        ),
    )
    if not sheet_columns:
        raise MissingInputError("no tracking sheet has any records")

    keyed = with_row_key(records, keys)
    order = [sheets.file_precedence(files), "file_name", "row_no"]
    latest = write_table(
        keep_latest(keyed, SHIPMENT_ID, order, copies=F.count("*")), f"{output}/records"
    )
    duplicate_keys = latest.filter(F.col("copies") > 1).select(*SHIPMENT_ID)
    duplicates = stage_table(
        lookup(keyed, duplicate_keys, SHIPMENT_ID, "left_semi", salt="rows"),
        "tracking-duplicates",
    )

    def split_by_sheet(folder: str, table: DataFrame) -> dict[str, DataFrame]:
        return {
            f"{folder}/{escape_name(sheet if part_no == 1 else f'{sheet} ({part_no})')}": part
            for sheet, names in sheet_columns.items()
            for part_no, part in enumerate(
                to_wide_tables(table.filter(F.col("sheet") == sheet), names), start=1
            )
        }

    duplicate_tables = split_by_sheet("duplicates", duplicates)
    tables = {
        "summary": summarize_consolidation(latest, headers, keys),
        **duplicate_tables,
        **split_by_sheet("sheets", latest),
    }
    write_bundle(tables, output, optional=duplicate_tables)
    return latest.drop("copies")


def change_history(keyed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a version for each file that changed a shipment's status or ETA."""
    state = F.struct(
        stripped_key(value_of(STATUS)).alias("status"),
        stripped_key(value_of(ETA)).alias("eta"),
    )
    shipment_states = keyed.filter(F.isnotnull("row_key")).select(
        *SHIPMENT_ID, *RECORD_ORDER, state.alias("state")
    )
    latest_per_file = keep_latest(
        shipment_states, [*SHIPMENT_ID, "file_name"], ["row_no"]
    )
    file_order = ["modified_at", "file_name"]
    with_previous = apply_group_windows(
        latest_per_file, SHIPMENT_ID, file_order, before=Lag("state")
    )
    changes = with_previous.filter(~F.equal_null("state", "before")).drop("before")
    versions = apply_group_windows(
        changes,
        SHIPMENT_ID,
        file_order,
        version_no=RowNumber(),
        valid_to=Lead("modified_at"),
    )
    return versions.select(
        *SHIPMENT_ID,
        F.col("version_no").cast("int"),
        "state.*",
        "file_name",
        F.col("modified_at").alias("valid_from"),
        "valid_to",
    )


def resolve_shipment_identities(
    records: DataFrame, candidates: Mapping[str, Sequence[Key]] = KEY_CANDIDATES
) -> DataFrame:
    """Return one row per shipment, grouping records that match on any fully populated candidate key."""

    def build_match_key(sheet: str, key_no: int, key: Key) -> Column:
        parts = [stripped_key(value_of(name)) for name in key]
        is_complete = (F.col("sheet") == sheet) & all_of(map(F.isnotnull, parts))
        return F.when(
            is_complete,
            F.struct(
                "sheet", F.lit(key_no).alias("key_no"), F.array(*parts).alias("parts")
            ),
        )

    match_keys = F.array(
        *(
            build_match_key(sheet, *indexed_key)
            for sheet, keys in candidates.items()
            for indexed_key in enumerate(keys)
        )
    )
    nodes = materialize(
        records.select(
            F.struct(*RECORD_ORDER, "sheet").alias("record"), match_keys.alias("links")
        )
    )
    components = connected_components(
        nodes.select("record", F.explode("links").alias("link")), "record", "link"
    )
    groups = (
        nodes.join(components, "record", "left")
        .groupBy(F.coalesce("component", "record"))
        .agg(
            F.min("record").alias("first"),
            F.max("record").alias("last"),
            F.count("*").alias("record_count"),
            F.count_distinct("record.file_name").alias("file_count"),
        )
    )
    return groups.select(
        *(f"last.{name}" for name in RECORD_ID),
        F.col("first.file_name").alias("first_file"),
        F.col("first.row_no").alias("first_row_no"),
        "record_count",
        "file_count",
    )


def _lookup_by_sheet(value_by_sheet: Mapping[str, Column]) -> Column:
    cases = (
        F.when(F.col("sheet") == sheet, value)
        for sheet, value in value_by_sheet.items()
    )
    return F.coalesce(*cases, F.lit(None).cast("string"))


def _get_sheet_columns(
    headers: DataFrame, files: Sequence[str]
) -> dict[str, list[str]]:
    """Return the ordered column names that define each sheet's output schema."""
    columns = sheets.merge_sheet_columns(headers, files).select(
        "sheet", "column_no", "column_name"
    )
    sheet_columns: dict[str, list[str]] = {}
    for sheet, _, name in sorted(columns.collect()):
        sheet_columns.setdefault(sheet, []).append(name)
    return sheet_columns


def _read_keyed_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, dict[str, Key]]:
    rows = read_table(spark, data_dir, "tracking_rows")
    records = stage_table(sheets.extract_sheet_records(rows), "tracking-records")
    headers = sheets.get_contributing_headers(rows, records)
    keys = choose_keys(records, headers)
    return with_row_key(records, keys), headers, keys


def tracking_consolidation(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    files: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Merge all tracking workbooks, or the listed ones, into the latest version of each shipment.

    Reads the ``.xlsx`` files in ``folder`` if given, otherwise the ``tracking_rows`` table.
    """
    output = output or new_shared_path(spark, "tracking")
    latest = consolidate_snapshots(
        sheets.read_tracking_rows(spark, data_dir, folder, output), output, files
    )
    return latest.select(*RECORD_ID, "modified_at", "row_key", values_as_fields())


def tracking_consolidation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sheet's deduplication key and its counts of input, retained and duplicate rows."""
    keyed, headers, keys = _read_keyed_records(spark, data_dir)
    return summarize_consolidation(
        keyed.groupBy(*SHIPMENT_ID).agg(F.count("*").alias("copies")), headers, keys
    )


def tracking_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each duplicated shipment, flagging the one that is kept."""
    keyed, _, _ = _read_keyed_records(spark, data_dir)
    report = build_duplicate_report(keyed, SHIPMENT_ID, RECORD_ORDER)
    return report.select(
        *RECORD_ID, "row_key", "copies", "copy_no", "kept", values_as_fields()
    )


def tracking_change_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each shipment's status and ETA history, with a validity interval for each version."""
    keyed, _, _ = _read_keyed_records(spark, data_dir)
    output = output or new_shared_path(spark, "tracking-history")
    return write_table(change_history(keyed), f"{output}/change_history")


def tracking_eta_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shipment's number of distinct ETAs and the days from its first ETA to its actual arrival."""
    rows, operations = read_tables(spark, data_dir, "tracking_rows", "operations")
    etas = sheets.extract_sheet_records(rows).select(
        stripped_key(value_of(REFERENCE)).alias("reference"),
        parse_date(value_of(ETA)).alias("eta"),
        F.struct("modified_at", *RECORD_ID).alias("made"),
    )
    eta_summary = (
        filter_not_null(etas, "reference", "eta")
        .groupBy("reference")
        .agg(
            F.min_by("eta", "made").alias("first_eta"),
            F.max_by("eta", "made").alias("last_eta"),
            F.count_distinct("eta").alias("eta_count"),
        )
    )
    entries = with_dates(operations, "entered_on")
    arrivals = entries.groupBy(normalize_text("reference").alias("reference")).agg(
        F.min("entered_on").alias("entered_on")
    )
    joined = eta_summary.join(arrivals, "reference", "left")
    return joined.withColumn("slip_days", calendar_days("first_eta", "entered_on"))


def tracking_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve shipment identities across files, even when they populate different key columns."""
    return resolve_shipment_identities(
        sheets.extract_sheet_records(read_table(spark, data_dir, "tracking_rows"))
    )
