"""Streaming source for files that are added, replaced or removed in a directory.

Spark's file source processes each name only once and skips names that start with ``_`` or ``.``.
Modification times cannot serve as offsets either, because a copied file keeps its original timestamp.
Here an offset identifies a persisted snapshot of the directory listing, and a micro-batch is the diff
between two snapshots, so replays are deterministic.

Polling scans names, sizes and modification times sequentially and never reads file contents. Tasks diff
the snapshots, each handling one range of file name hashes.
"""

from __future__ import annotations

import hashlib
import math
import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from itertools import batched, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from quayside.sources.files import as_uri, make_folder, require_path
from quayside.sources.folders import file_locator
from quayside.sources.storage import FileEntry, StorageRoot

# Pickle this module by value so that neither the query planner nor the executors need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ADDED = "added"
REPLACED = "replaced"
REMOVED = "removed"
NAMES_PER_TASK = 200_000
NAMES_PER_ROW_GROUP = 10_000
SNAPSHOT_SCHEMA = pa.schema(
    {"lot": pa.int64(), "name": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)
CHANGE_SCHEMA = pa.schema(
    {
        "stored_name": pa.string(),
        "change": pa.string(),
        "file_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)


def watch_folder(
    spark: SparkSession,
    folder: str,
    listings: str,
    glob: str = "*",
    names_per_task: int = NAMES_PER_TASK,
) -> DataFrame:
    """Stream ``(stored_name, change, file_bytes, modified_at, content)`` for files matching ``glob``.

    A file is ``replaced`` when its size or modification time changes. ``listings`` is the snapshot directory,
    which must be kept with the query's checkpoint. ``content`` is a file locator to pass to a decoder.
    """
    uri = as_uri(spark, require_path(spark, folder, "folder"))
    make_folder(spark, listings)
    spark.dataSource.register(FolderChangesDataSource)
    options = {
        "folder": uri,
        "listings": as_uri(spark, listings),
        "glob": glob,
        "names_per_task": names_per_task,
    }
    changes_df = (
        spark.readStream.format(FolderChangesDataSource.name())
        .options(**options)
        .load()
    )
    return changes_df.withColumn("content", file_locator(uri, "stored_name"))


class FolderChangesDataSource(DataSource):
    """The data source behind ``watch_folder``."""

    @classmethod
    def name(cls) -> str:
        return "folder_changes"

    def schema(self) -> str:
        return "stored_name string, change string, file_bytes bigint, modified_at timestamp_ntz"

    def streamReader(self, schema) -> FolderChangesStreamReader:
        options = self.options
        return FolderChangesStreamReader(
            options["folder"],
            options["listings"],
            options["glob"],
            int(options["names_per_task"]),
        )


class FolderChangesStreamReader(DataSourceStreamReader):
    """Stream reader whose offsets hold the file count (``files``) and the ``digest`` that identifies a snapshot."""

    def __init__(self, folder: str, listings: str, glob: str, names_per_task: int):
        self._folder = folder
        self._listings = listings
        self._glob = glob
        self._names_per_task = names_per_task

    def initialOffset(self) -> dict:
        return _compute_offset(())

    def latestOffset(self) -> dict:
        """Return the current offset. If it has no snapshot yet, list the directory again and persist one."""
        snapshot_root = StorageRoot(self._listings)
        offset = _compute_offset(self._files())
        if snapshot_root.storage.get_file_info(
            _listing_path(snapshot_root, offset)
        ).is_file:
            return offset
        temp_path = f"{snapshot_root.path}/{uuid.uuid4().hex}.draft"
        with pq.ParquetWriter(
            temp_path, SNAPSHOT_SCHEMA, filesystem=snapshot_root.storage
        ) as writer:
            offset = _compute_offset(_write_and_yield_entries(self._files(), writer))
        snapshot_root.storage.move(temp_path, _listing_path(snapshot_root, offset))
        return offset

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        num_partitions = max(
            1, math.ceil(max(start["files"], end["files"]) / self._names_per_task)
        )
        hash_bounds = ((i << 32) // num_partitions for i in range(num_partitions + 1))
        return [
            InputPartition((start, end, low, high))
            for low, high in pairwise(hash_bounds)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        start, end, low, high = partition.value
        before, after = (self._versions(offset, low, high) for offset in (start, end))
        changes = [
            (name, REMOVED, *version)
            for name, version in before.items()
            if name not in after
        ]
        for name, version in after.items():
            if version != before.get(name):
                changes.append((name, REPLACED if name in before else ADDED, *version))
        for rows in batched(changes, NAMES_PER_ROW_GROUP):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=CHANGE_SCHEMA)

    def _files(self) -> Iterator[FileEntry]:
        entries = StorageRoot(self._folder).entries()
        return (
            entry
            for entry in entries
            if not entry.is_folder and fnmatchcase(entry.name, self._glob)
        )

    def _versions(
        self, offset: dict, low: int, high: int
    ) -> dict[str, tuple[int, int]]:
        if not offset["files"]:
            return {}
        snapshot_root = StorageRoot(self._listings)
        hash_filters = [("lot", ">=", low), ("lot", "<", high)]
        snapshot = pq.read_table(
            _listing_path(snapshot_root, offset),
            filesystem=snapshot_root.storage,
            filters=hash_filters,
        ).to_pydict()
        return dict(zip(snapshot["name"], zip(snapshot["size"], snapshot["modified"])))


def _compute_offset(files: Iterable[FileEntry]) -> dict:
    """Compute the offset of a listing. Entry hashes are summed, so the digest is order-independent."""
    count = hash_sum = 0
    for entry in files:
        serialized = f"{entry.size} {entry.modified} {entry.name}".encode()
        count = count + 1
        hash_sum = hash_sum + int.from_bytes(
            hashlib.blake2b(serialized, digest_size=16).digest()
        )
    return {"files": count, "digest": f"{hash_sum % (1 << 128):032x}"}


def _write_and_yield_entries(
    files: Iterable[FileEntry], writer: pq.ParquetWriter
) -> Iterator[FileEntry]:
    """Yield the entries while writing them in hash-sorted chunks, so that tasks can skip most row groups."""
    for chunk in batched(files, NAMES_PER_TASK):
        rows = sorted(
            (zlib.crc32(entry.name.encode()), entry.name, entry.size, entry.modified)
            for entry in chunk
        )
        writer.write_batch(
            pa.record_batch(list(map(list, zip(*rows))), schema=SNAPSHOT_SCHEMA),
            NAMES_PER_ROW_GROUP,
        )
        yield from chunk


def _listing_path(snapshot_root: StorageRoot, offset: dict) -> str:
    return f"{snapshot_root.path}/{offset['digest']}.parquet"
