"""Versioned Parquet tables with atomic, idempotent commits.

Incremental jobs must not overwrite the files they are reading or expose partial writes when interrupted.
Each change is therefore written to a new ``version=<n>`` directory and becomes visible only once its commit
marker exists. The job decides what a version holds: a full snapshot, appended rows, or whole periods or buckets.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.errors import MissingInputError
from quayside.functions.text import ColumnOrName
from quayside.session import get_shuffle_partitions
from quayside.sources.files import (
    find_any_data_file,
    exists,
    list_names,
    read_bytes,
    require_path,
    touch,
    write_bytes,
)

# Merges existing and new rows, each tagged with its ``version``, into the rows the table should contain.
MergeFunction = Callable[[DataFrame], DataFrame]
NEWEST_FOLDERS = "_newest.json"
COLUMNS = "_columns.json"
LAYERS_PER_MERGE = 8


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer versioned table. Set ``before`` to time travel to the state preceding that version."""

    spark: SparkSession
    path: str
    before: int | None = None

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return [
            version
            for version in self._committed()
            if self.before is None or version < self.before
        ]

    def latest(self) -> int | None:
        """Return the latest committed version, if any. Skips the directory listing if ``before - 1`` is committed."""
        if self.before is not None and self._is_committed(self.before - 1):
            return self.before - 1
        return max(self.versions(), default=None)

    def next_version(self) -> int:
        """Return the highest committed version plus one, or 0 for a new table."""
        return max(self._committed(), default=-1) + 1

    def commit(
        self, df: DataFrame, version: int | None = None, by: str | None = None
    ) -> None:
        """Commit ``df`` as the given version (by default, the next), optionally partitioned on the ``by`` column.

        Committing an already committed version is a no-op.
        """
        version = self.next_version() if version is None else version
        if self._is_committed(version):
            return
        version_dir = self._folder(version)
        writer = df.hint("rebalance", by).write.partitionBy(by) if by else df.write
        writer.option("partitionOverwriteMode", "static").parquet(
            version_dir, mode="overwrite"
        )
        if by:
            written_partitions = (
                name.removeprefix(f"{by}=")
                for name in list_names(self.spark, version_dir)
                if "=" in name
            )
            manifest = replace(self, before=version).newest_folders() | dict.fromkeys(
                written_partitions, version
            )
            write_bytes(
                self.spark,
                f"{version_dir}/{NEWEST_FOLDERS}",
                json.dumps(manifest).encode(),
            )
            write_bytes(
                self.spark, f"{version_dir}/{COLUMNS}", df.schema.json().encode()
            )
        touch(self.spark, f"{self.path}/_committed/{version}")

    def snapshot(self) -> DataFrame:
        """Read the latest version."""
        return self.read_versions(
            [] if (latest := self.latest()) is None else [latest]
        ).drop("version")

    def read_versions(self, versions: Iterable[int]) -> DataFrame:
        """Read the given versions, including the ``version`` column."""
        return self._read(map(self._folder, versions))

    def history(self, like: DataFrame | None = None) -> DataFrame:
        """Read all versions with a ``version`` column. Pass a schema template as ``like`` to allow an empty history."""
        return self._read(map(self._folder, self.versions()), like)

    def periods(self) -> dict[str, int]:
        """Map each period to its latest version, for tables partitioned by period."""
        return self.newest_folders()

    def latest_periods(self) -> DataFrame:
        """Read the latest version of each period, for tables whose versions hold whole periods."""
        return self.read_parts("period", self.periods()).drop("version")

    def newest_folders(self) -> dict[str, int]:
        """Map each partition value to its latest version. Manifests are cumulative, so only the latest is read."""
        return (
            {}
            if (latest := self.latest()) is None
            else self._note(latest, NEWEST_FOLDERS)
        )

    def read_parts(
        self,
        partition_col: str,
        versions: Mapping[str, int],
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read each partition from the version given in ``versions``, without opening any other directory."""
        return self._read(
            (
                f"{self._folder(version)}/{partition_col}={value}"
                for value, version in versions.items()
            ),
            like,
        )

    def read_values(
        self,
        partition_col: str,
        versions: Sequence[int],
        values: Iterable | None = None,
    ) -> DataFrame:
        """Read the given versions, optionally pruned to the partitions in ``values``. No other directory is listed."""
        if not versions:
            raise MissingInputError(f"nothing has been stored at {self.path}")
        schema = StructType.fromJson(self._note(max(versions), COLUMNS))
        template_df = self.spark.range(0).select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        if values is None:
            return self._read(map(self._folder, versions), template_df)
        requested_values = set(map(str, values))
        partition_paths = (
            f"{self._folder(version)}/{partition_col}={value}"
            for version in versions
            for value, latest_version in self._note(version, NEWEST_FOLDERS).items()
            if latest_version == version and value in requested_values
        )
        return self._read(partition_paths, template_df)

    def _note(self, version: int, name: str) -> dict:
        return json.loads(read_bytes(self.spark, f"{self._folder(version)}/{name}"))

    def _is_committed(self, version: int) -> bool:
        return exists(self.spark, f"{self.path}/_committed/{version}")

    def _committed(self) -> list[int]:
        return sorted(
            int(name)
            for name in list_names(self.spark, f"{self.path}/_committed")
            if name.isdigit()
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _read(self, paths: Iterable[str], like: DataFrame | None = None) -> DataFrame:
        paths = list(paths)
        if like is None and not paths:
            raise MissingInputError(f"nothing has been stored at {self.path}")
        schema = None if like is None else like.withColumn("version", F.lit(0)).schema
        stored_df = (
            self.spark.read.load(paths, "parquet", schema, basePath=self.path)
            if paths
            else like.limit(0)
        )
        return stored_df.withColumn(
            "version", F.col("version").cast("int") if paths else F.lit(0)
        )


@dataclass(frozen=True)
class BucketedTable:
    """A table hash-partitioned into buckets by key. Updates read and rewrite only the affected buckets.

    The bucket count is fixed on first use to that session's number of shuffle partitions.
    """

    store: VersionedTable
    key: Sequence[ColumnOrName]

    def bucket(self) -> Column:
        """Return an expression for each row's bucket ID."""
        spark = self.store.spark
        metadata_dir = f"{self.store.path}/_buckets"
        if not find_any_data_file(spark, metadata_dir):
            touch(spark, f"{metadata_dir}/{get_shuffle_partitions(spark)}")
        return F.pmod(
            F.xxhash64(*self.key), int(find_any_data_file(spark, metadata_dir))
        ).cast("int")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Collect the distinct bucket IDs of ``rows``."""
        return [bucket for (bucket,) in rows.select(self.bucket()).distinct().collect()]

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows of the given buckets (by default, all)."""
        manifest = self.store.newest_folders()
        schema_path = f"{self.store.path}/columns"
        selected_buckets = (
            manifest.keys() if buckets is None else manifest.keys() & map(str, buckets)
        )
        template_df = self.store.spark.read.parquet(
            require_path(self.store.spark, schema_path, "stored table")
        )
        return self.store.read_parts(
            "bucket",
            {bucket: manifest[bucket] for bucket in selected_buckets},
            template_df,
        ).drop("bucket", "version")

    def replace_buckets(self, rows: DataFrame) -> None:
        """Commit ``rows``, fully overwriting the buckets they belong to."""
        if not self.store.versions():
            rows.limit(0).write.parquet(f"{self.store.path}/columns", mode="overwrite")
        self.store.commit(rows.withColumn("bucket", self.bucket()), by="bucket")


@dataclass(frozen=True)
class LayeredTable:
    """A merge-on-read table that stores each batch as a separate layer and combines them with ``merge``.

    A batch writes only its own rows, however many keys it updates. Tiered compaction limits the layer count:
    every eighth batch compacts the previous seven, every 64th also the seven eight-batch layers, and so on.
    With ``by``, layers are partitioned by that column, so readers can prune partitions.
    """

    store: VersionedTable
    merge: MergeFunction
    by: str | None = None

    def add(self, rows: DataFrame, version: int) -> None:
        """Commit a batch as the given version. Versions must be consecutive, starting at 0."""
        combined_df = rows.withColumn("version", F.lit(version))
        if versions_to_compact := set(_layer_versions(version)) - set(
            _layer_versions(version + 1)
        ):
            combined_df = combined_df.unionByName(
                self._read(sorted(versions_to_compact))
            )
        self.store.commit(self.merge(combined_df), version, self.by)

    def layers(self, values: Iterable | None = None) -> DataFrame:
        """Read the active layers unmerged, with their ``version``, optionally pruned to the partitions in ``values``."""
        return self._read(
            (
                []
                if (latest := self.store.latest()) is None
                else list(_layer_versions(latest + 1))
            ),
            values,
        )

    def read(self) -> DataFrame:
        """Merge the active layers into the current table state."""
        return self.merge(self.layers())

    def _read(
        self, versions: Sequence[int], values: Iterable | None = None
    ) -> DataFrame:
        return (
            self.store.read_values(self.by, versions, values)
            if self.by
            else self.store.read_versions(versions)
        )


def _layer_versions(batches: int) -> Iterator[int]:
    """Yield the versions of the layers that are active after the given number of batches, newest first."""
    layer_size = 1
    while batches:
        while batches % (layer_size * LAYERS_PER_MERGE) == 0:
            layer_size *= LAYERS_PER_MERGE
        yield batches - 1
        batches -= layer_size
