"""Helpers for running the jobs' DuckDB reference queries and comparing results as multisets of rows."""

from __future__ import annotations

import io
import zipfile
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.sources.tables import SCHEMAS, table_path

MEMBER_SCHEMA = pa.schema(
    {
        "archive_name": pa.string(),
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "size_bytes": pa.int64(),
        "is_pdf": pa.bool_(),
        "text": pa.string(),
    }
)
SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view per table, plus ``archive_members`` extracted in pure Python."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    archives = connection.execute(
        "SELECT archive_name, content FROM invoice_archives"
    ).fetchall()
    members = [
        member
        for name, content in archives
        if name.endswith(".zip")
        for member in _read_archive_members(name, content)
    ]
    connection.register("archive_members", pa.Table.from_pylist(members, MEMBER_SCHEMA))
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    return database(data_dir).execute(sql).fetchall()


def assert_equals_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame and the query have the same column names, types and rows, ignoring row order."""
    cursor = database(data_dir).execute(sql)
    expected_dtypes = [
        (name, SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in cursor.description
    ]
    expected_rows = cursor.fetchall()
    assert actual_df.dtypes == expected_dtypes
    assert_same_rows(actual_df, expected_rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that both sides have the same rows, ignoring order. Each may be a DataFrame or a list of tuples."""
    left = _to_multiset(actual)
    right = _to_multiset(expected)
    unexpected, missing = (
        sorted(rows, key=repr)[:3] for rows in (left - right, right - left)
    )
    assert not (
        unexpected or missing
    ), f"unexpected rows {unexpected}, absent rows {missing}"


def _to_multiset(rows) -> Counter:
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def _to_hashable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def _read_archive_members(archive_name: str, content: bytes):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return
    for i, member in enumerate(archive.infolist()):
        is_pdf = member.filename[-4:].upper() == ".PDF"
        try:
            text = archive.read(member).decode() if is_pdf else None
        except (UnicodeDecodeError, zipfile.BadZipFile, zlib.error):
            text = None
        yield dict(
            zip(
                MEMBER_SCHEMA.names,
                (archive_name, i + 1, member.filename, member.file_size, is_pdf, text),
            )
        )
