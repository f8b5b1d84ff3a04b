"""Partitioned Parquet tables, optionally bucketed and sorted for shuffle-free joins.

Spark tracks bucketing only in its catalog, which may not outlive the session. The layout metadata is therefore
saved next to the data files and used to register an external table on open. Tables are immutable.
An update creates a new table that references the unchanged partition directories in place.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import threading
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.columns import quoted
from quayside.session import get_shuffle_partitions
from quayside.sources.files import (
    list_names,
    qualify_path,
    read_bytes,
    require_path,
    write_bytes,
)

LAYOUT_METADATA_FILE = "_layout.json"

_registration_lock = threading.Lock()


@dataclass(frozen=True)
class TableLayout:
    """A table's partition column and optional bucketing spec. Each bucket is sorted by ``bucket_by``."""

    partition_by: str
    bucket_by: Sequence[str] = ()
    buckets: int = 0


def save_table(
    df: DataFrame,
    path: str,
    layout: TableLayout,
    watch: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    borrowed: Mapping[str, str] | None = None,
    in_buckets: bool = False,
) -> None:
    """Write a new table. ``watch`` is a hook for observing the rows after the final shuffle.

    ``borrowed`` maps additional partition values to the relative paths of directories with the same layout.
    Set ``in_buckets`` to skip the shuffle when ``df`` is already bucketed, with one task per bucket.
    """
    spark = df.sparkSession
    table_name = f"quayside_{uuid.uuid4().hex}"
    if layout.bucket_by:
        bucket_id = F.pmod(F.hash(*layout.bucket_by), layout.buckets)
        bucketed_df = (
            df
            if in_buckets
            else df.repartition(
                get_shuffle_partitions(spark), layout.partition_by, bucket_id
            )
        )
        writer = (
            watch(bucketed_df)
            .write.bucketBy(layout.buckets, *layout.bucket_by)
            .sortBy(*layout.bucket_by)
        )
        writer.saveAsTable(
            table_name,
            "parquet",
            partitionBy=layout.partition_by,
            path=qualify_path(spark, path),
        )
        # The table is external, so dropping it removes the catalog entry but keeps the data files.
        spark.sql(f"DROP TABLE {table_name}")
    else:
        watch(df.hint("rebalance", layout.partition_by)).write.parquet(
            path, partitionBy=layout.partition_by
        )
    schema_ddl = ", ".join(f"{quoted(column)} {dtype}" for column, dtype in df.dtypes)
    metadata = {
        "id": table_name,
        "columns": schema_ddl,
        "borrowed": dict(borrowed or {}),
        **asdict(layout),
    }
    write_bytes(spark, f"{path}/{LAYOUT_METADATA_FILE}", json.dumps(metadata).encode())


def replace_table_partitions(
    source_path: str,
    values: Collection[str],
    rows: DataFrame,
    path: str,
    source_relpath: str,
) -> None:
    """Write a new version of the table at ``source_path``, replacing the partitions in ``values`` with ``rows``.

    ``source_relpath`` is the source's path relative to the new table's final location, so both can be moved together.
    """
    spark = rows.sparkSession
    partitions = get_partition_paths(spark, source_path).items()
    borrowed = {
        value: posixpath.normpath(f"{source_relpath}/{directory}")
        for value, directory in partitions
        if value not in values
    }
    save_table(rows, path, read_table_layout(spark, source_path), borrowed=borrowed)


def get_partition_paths(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each partition value to its directory relative to the table, including those borrowed from other tables."""
    metadata = _read_layout_metadata(spark, path)
    prefix = f"{metadata['partition_by']}="
    owned_partitions = {
        name.removeprefix(prefix): name
        for name in list_names(spark, path)
        if name.startswith(prefix)
    }
    return metadata["borrowed"] | owned_partitions


def read_table_layout(spark: SparkSession, path: str) -> TableLayout:
    """Return the layout that a table was saved with."""
    metadata = _read_layout_metadata(spark, path)
    return TableLayout(
        metadata["partition_by"], metadata["bucket_by"], metadata["buckets"]
    )


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Register and return a table written by ``save_table``, even if it has been moved. No data files are read."""
    metadata = _read_layout_metadata(spark, path)
    location = qualify_path(spark, path)
    table_name = (
        "quayside_"
        + hashlib.sha256(f"{metadata['id']} {location}".encode()).hexdigest()[:32]
    )
    bucket_key = ", ".join(metadata["bucket_by"])
    bucket_clause = (
        f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {metadata['buckets']} BUCKETS"
        if bucket_key
        else ""
    )

    def build_partition_clause(value: str, directory: str) -> str:
        # Fail if the directory has expired, since Spark would silently read it as an empty partition.
        partition_path = require_path(
            spark, qualify_path(spark, f"{location}/{directory}"), "borrowed folder"
        )
        return f"PARTITION ({metadata['partition_by']} = {_sql_string_literal(value)}) LOCATION {_sql_string_literal(partition_path)}"

    with _registration_lock:
        if not spark.catalog.tableExists(table_name):
            partition_clauses = " ".join(
                build_partition_clause(value, directory)
                for value, directory in metadata["borrowed"].items()
            )
            spark.sql(
                f"CREATE TABLE {table_name} ({metadata['columns']}) USING parquet"
                f" PARTITIONED BY ({metadata['partition_by']}) {bucket_clause} LOCATION {_sql_string_literal(location)}"
            )
            spark.catalog.recoverPartitions(table_name)
            if partition_clauses:
                spark.sql(f"ALTER TABLE {table_name} ADD {partition_clauses}")
    return spark.table(table_name)


def _read_layout_metadata(spark: SparkSession, path: str) -> dict:
    content = read_bytes(
        spark, require_path(spark, f"{path}/{LAYOUT_METADATA_FILE}", "stored table")
    )
    return {"borrowed": {}} | json.loads(content)


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
