"""Client-facing sheets: ordered CSV output with a variable number of cells per line.

Each sheet is a directory whose part files, sorted by name, hold its lines in order. Most sheets have one
file; very large ones are written by several tasks. Missing cells are written as unquoted empty fields.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import format_date
from quayside.functions.text import null_to_empty
from quayside.operators.columns import Layout, quoted, union_by_name
from quayside.operators.joins import lookup
from quayside.operators.ordering import sort_report
from quayside.sources.files import exists, encode_partition_value
from quayside.sources.sinks import CSV
from quayside.workspace import materialize, stage_table

SHEET_WRITE_OPTIONS = CSV | {"header": "false"}
# Without these options, Spark reads empty cells as null, making them indistinguishable from missing cells.
SHEET_READ_OPTIONS = SHEET_WRITE_OPTIONS | {"nullValue": "\0absent\0", "emptyValue": ""}
NAMES = "_names"
# Up to this many owner partitions are read back by explicit path. Above it, all partitions are read and filtered.
SMALL_OWNER_COUNT_THRESHOLD = 10_000


def default_headers(columns: Iterable[str]) -> dict[str, str]:
    """Map each column name to an uppercase header with underscores replaced by spaces."""
    return {name: name.upper().replace("_", " ") for name in columns}


def resolve_headers(layout: Layout) -> dict[str, str]:
    """Return a layout's column-to-header mapping, using ``default_headers`` for a plain list of columns."""
    return dict(layout) if isinstance(layout, Mapping) else default_headers(layout)


def to_cells(df: DataFrame, columns: Iterable[str]) -> Column:
    """Build a ``cells`` string array from the columns, with day-first dates and nulls as empty strings."""
    dtypes = dict(df.dtypes)
    values = (
        format_date(quoted(name)) if dtypes[name] == "date" else F.col(quoted(name))
        for name in columns
    )
    return F.array(*(null_to_empty(value.cast("string")) for value in values)).alias(
        "cells"
    )


def prepare_lines_for_write(
    lines_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], width: int
) -> DataFrame:
    """Sort lines in ascending order, nulls first, and expand ``cells`` (at most ``width``) into one column each."""
    cell_exprs = (f"get(cells, {i}) AS cell_{i}" for i in range(width))
    return sort_report(
        stage_table(lines_df, "sheet-lines"), [*keys, *order_by], nulls_first=True
    ).selectExpr(*keys, *cell_exprs)


def with_line_positions(scan_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``cells`` of each line in a sheet scan, with its source ``file`` and position (``place``).

    Cells may contain line breaks, so Spark does not split the files. Positions within a file are thus consecutive.
    """
    cell_cols = [name for name in scan_df.columns if name not in keys]
    file_name = scan_df.metadataColumn("_metadata")["file_name"]
    position = F.monotonically_increasing_id()
    non_empty_df = scan_df.filter(F.coalesce(*cell_cols).isNotNull())
    return non_empty_df.select(
        *keys,
        file_name.alias("file"),
        position.alias("place"),
        F.array_compact(F.array(*cell_cols)).alias("cells"),
    )


def number_lines(lines_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys``, a zero-based ``line_no`` and ``cells`` for the output of ``with_line_positions``.

    Line numbers are derived from per-file offsets, which avoids sorting the lines themselves.
    """
    staged_df = stage_table(lines_df, "lines-read")
    file_key = F.struct(*keys, "file")
    file_stats_df = staged_df.groupBy(*keys, "file").agg(
        F.count("*").alias("lines"), F.max("place").alias("last")
    )
    # A sheet has one file per write task, so this window stays small.
    last_line_no = F.sum("lines").over(Window.partitionBy(*keys).orderBy("file")) - 1
    offsets_df = stage_table(
        file_stats_df.select(
            file_key.alias("_source"), (last_line_no - F.col("last")).alias("_shift")
        ),
        "files-read",
    )
    joined_df = lookup(staged_df, offsets_df, {"_source": file_key}, "inner")
    return joined_df.select(
        *keys, (F.col("place") + F.col("_shift")).alias("line_no"), "cells"
    )


def write_sheets(
    lines_df: DataFrame,
    path: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    width: int,
) -> DataFrame:
    """Overwrite the sheets of the owners in ``lines_df``, then read them back through ``number_lines``.

    ``keys`` identifies a sheet, with the owner column first. Key values are unrestricted: long ones are
    shortened in directory names, and the ``_names`` index maps directories to the original values.
    An owner's sheets that are missing from the input are truncated.
    """
    spark, keys, folder_cols = (
        lines_df.sparkSession,
        list(keys),
        [f"{name}_folder" for name in keys],
    )
    encoded_keys = {name: encode_partition_value(name) for name in keys}
    current_df = stage_table(
        lines_df.select(*keys)
        .distinct()
        .withColumns(dict(zip(folder_cols, encoded_keys.values()))),
        "sheets",
    )
    index_path = f"{path}/{NAMES}"
    existing_df = (
        materialize(spark.read.schema(current_df.schema).parquet(index_path))
        if exists(spark, index_path)
        else current_df.limit(0)
    )
    current_df.join(existing_df, keys, "anti").write.parquet(index_path, mode="append")

    stale_df = (
        existing_df.join(current_df, keys[0], "semi")
        .join(current_df, keys, "anti")
        .select(*keys)
    )
    output_df = prepare_lines_for_write(
        union_by_name([lines_df, stale_df]).withColumns(encoded_keys),
        keys,
        order_by,
        width,
    )
    output_df.write.save(
        path,
        mode="overwrite",
        partitionBy=keys,
        partitionOverwriteMode="dynamic",
        **SHEET_WRITE_OPTIONS,
    )

    owners = [
        owner
        for (owner,) in current_df.select(folder_cols[0])
        .distinct()
        .take(SMALL_OWNER_COUNT_THRESHOLD + 1)
    ]
    read_paths = (
        [f"{path}/{keys[0]}={quote(owner, safe='+')}" for owner in owners]
        if 0 < len(owners) <= SMALL_OWNER_COUNT_THRESHOLD
        else path
    )
    stored_df = with_line_positions(
        spark.read.load(
            read_paths, schema=output_df.schema, basePath=path, **SHEET_READ_OPTIONS
        ),
        keys,
    )
    decoded_df = lookup(
        stored_df.withColumnsRenamed(dict(zip(keys, folder_cols))),
        current_df,
        folder_cols,
        "inner",
    )
    return number_lines(decoded_df, keys)
