"""Builders for small raw test tables. Each row specifies only the columns relevant to its test."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, StructField, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.sources.tables import SCHEMAS, literal_table, table_path

# Dates, timestamps and decimals may be given as strings.
PARSERS_BY_TYPE = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}
DEFAULT_TIME = "2024-01-01"


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. Ids default to 1-based row numbers, timestamps to ``DEFAULT_TIME``, the rest to null."""
    schema = SCHEMAS[name]

    def resolve_value(field: StructField, row: Mapping, row_no: int):
        is_id = field is schema[0] and field.name.endswith("_id")
        default = (
            row_no
            if is_id
            else DEFAULT_TIME if isinstance(field.dataType, TimestampNTZType) else None
        )
        value = row.get(field.name, default)
        parser = PARSERS_BY_TYPE.get(type(field.dataType))
        return parser(str(value)) if parser and value is not None else value

    rows = list(rows)
    assert all(
        set(row) <= set(schema.names) for row in rows
    ), f"unknown column for {name}"
    records = [
        {field.name: resolve_value(field, row, row_no) for field in schema}
        for row_no, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(
    folder: Path, without: Iterable[str] = (), **rows: Iterable[Mapping]
) -> str:
    """Write the given rows to a data folder. ``without`` lists tables or ``table.column`` names to omit."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS.keys() - set(without):
        table = make_arrow_table(name, rows.get(name, ()))
        selected_columns = [
            column for column in table.column_names if f"{name}.{column}" not in without
        ]
        pq.write_table(table.select(selected_columns), table_path(str(folder), name))
    return str(folder)


def make_sheet_rows(
    file_name: str, modified_at: str, *rows: list, name: str = "Track and Trace"
) -> list[dict]:
    """Build the raw rows of a sheet: a banner row followed by the given header and data rows."""
    metadata = {"file_name": file_name, "modified_at": modified_at, "sheet": name}
    return [
        metadata | {"row_no": row_no, "cells": cells}
        for row_no, cells in enumerate([["banner"], *rows])
    ]


def make_zip_bytes(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_workbook_bytes(
    sheets: Mapping[str, str], shared_strings: Iterable[str] = ()
) -> bytes:
    """Build an ``.xlsx`` file from each sheet's row XML. Cell styles 1 and 2 are date formats; style 3 is not."""
    namespaces = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="urn:relationships"'
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    rels_xml = "".join(
        f'<Relationship Id="r{i}" Target="worksheets/{i}.xml"/>'
        for i in range(len(sheets))
    )
    format_codes = {164: "dd/mm/yyyy", 165: "[Red]0 &quot;d&quot;"}
    formats_xml = "".join(
        f'<numFmt numFmtId="{fmt_id}" formatCode="{code}"/>'
        for fmt_id, code in format_codes.items()
    )
    cell_styles_xml = "".join(
        f'<xf numFmtId="{fmt_id}"/>' for fmt_id in (0, 14, *format_codes)
    )
    styles_xml = f"<numFmts>{formats_xml}</numFmts><cellXfs>{cell_styles_xml}</cellXfs>"
    strings_xml = "".join(f"<si>{text}</si>" for text in shared_strings)
    return make_zip_bytes(
        {
            "xl/workbook.xml": f"<workbook {namespaces}><sheets>{sheets_xml}</sheets></workbook>",
            "xl/_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
            "xl/styles.xml": f"<styleSheet {namespaces}>{styles_xml}</styleSheet>",
            "xl/sharedStrings.xml": f"<sst {namespaces}>{strings_xml}</sst>",
            **{
                f"xl/worksheets/{i}.xml": f"<worksheet {namespaces}><sheetData>{rows}</sheetData></worksheet>"
                for i, rows in enumerate(sheets.values())
            },
        }
    )


def evaluate(
    spark: SparkSession, expression: Column, schema: str, inputs: Iterable
) -> list:
    """Evaluate the expression for each input. Inputs are tuples when the schema has multiple columns."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in literal_table(spark, schema, rows).select(expression).collect()
    ]


def read_parquet_rows(folder: str | Path) -> list[dict]:
    """Read the rows of all Parquet files in a folder, in file name order."""
    return [
        row
        for file in sorted(Path(folder).glob("*.parquet"))
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def list_subfolders(folder: str | Path) -> list[str]:
    return sorted(path.name for path in Path(folder).iterdir() if path.is_dir())
