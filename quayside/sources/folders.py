"""List a download directory as a DataFrame without skipping any files.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and collect the
full listing on the driver. Here executors list the tree breadth-first, with each level's subdirectories
distributed among them, and the files are then partitioned by size. The ``content`` column holds only a
file locator, so each file is read by the task that decodes it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import ColumnOrName, as_column, empty_to_null
from quayside.operators.columns import union_by_name
from quayside.operators.ordering import RunningSum, apply_global_windows
from quayside.sources.files import as_uri, require_path
from quayside.sources.storage import StorageRoot
from quayside.workspace import stage_table

NAMES_PER_BATCH, FOLDERS_PER_TASK = 10_000, 1000
# Opening a file takes about as long as decoding OPENING_COST bytes.
OPENING_COST, BYTES_PER_TASK = 16 << 10, 64 << 20
LISTING_SCHEMA = "stored_name string, is_folder boolean, file_bytes bigint, modified_at timestamp_ntz, folder string"


def scan_folder(
    spark: SparkSession, folder: str, glob: str = "*", nested: bool = False
) -> DataFrame:
    """List files with ``list_folder`` and balance them across partitions with ``pack_by_size``."""
    return pack_by_size(list_folder(spark, folder, glob, nested))


def list_folder(
    spark: SparkSession, folder: str, glob: str = "*", nested: bool = False
) -> DataFrame:
    """Return ``(stored_name, file_bytes, modified_at, folder, content)`` for each file whose name matches ``glob``.

    With ``nested``, the listing is recursive and the ``folder`` column holds each file's relative directory.
    Timestamps are in UTC.
    """
    uri = as_uri(spark, require_path(spark, folder, "folder"))

    def list_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = StorageRoot(uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            matching_entries = (
                entry
                for entry in root.entries(path)
                if entry.is_folder or fnmatchcase(entry.name, glob)
            )
            for entries in batched(matching_entries, NAMES_PER_BATCH):
                names, is_folder, sizes, mtimes = map(list, zip(*entries))
                columns = {
                    "stored_name": names,
                    "is_folder": is_folder,
                    "file_bytes": sizes,
                }
                columns |= {
                    "modified_at": pa.array(mtimes, pa.timestamp("us")),
                    "folder": [path] * len(names),
                }
                yield pa.record_batch(columns)

    level_dfs = []
    pending_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    while True:
        level_dfs.append(
            stage_table(pending_df.mapInArrow(list_level, LISTING_SCHEMA), "listing")
        )
        subfolders_df = (
            level_dfs[-1]
            .filter("is_folder")
            .select(relative_path("stored_name").alias("path"))
        )
        if not (num_subfolders := nested and subfolders_df.count()):
            break
        num_tasks = max(
            min(num_subfolders, spark.sparkContext.defaultParallelism),
            num_subfolders // FOLDERS_PER_TASK,
        )
        pending_df = subfolders_df.repartition(num_tasks, "path")
    files_df = union_by_name(level_dfs).filter("NOT is_folder").drop("is_folder")
    return files_df.withColumn(
        "content", file_locator(uri, relative_path("stored_name"))
    )


def pack_by_size(
    files_df: DataFrame, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Repartition a materialized listing so that tasks get roughly equal bytes, including file open costs.

    Files are sorted by descending size and split into equal ranges of cumulative cost. A file larger than
    one range therefore gets its own task, and those tasks start first.
    """
    cost = F.col("file_bytes") + OPENING_COST
    num_files, total_cost = files_df.agg(F.count("*"), F.sum(cost)).first()
    if num_files <= 1:
        return files_df
    # Round up to a multiple of the core count: balanced tasks finish together, so one extra could double the runtime.
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = num_cores * math.ceil(total_cost / bytes_per_task / num_cores)
    cumulative_df = apply_global_windows(
        files_df, [-cost, "content"], through=RunningSum(cost)
    )
    partition_id = F.floor((F.col("through") - cost) / (total_cost / num_tasks)).cast(
        "int"
    )
    return (
        cumulative_df.withColumn("task", partition_id)
        .repartitionById(num_tasks, "task")
        .select(*files_df.columns)
    )


def relative_path(name: ColumnOrName) -> Column:
    """Join the ``folder`` column and an entry name into a path relative to the listing root."""
    return F.concat_ws("/", empty_to_null("folder"), name)


def file_locator(uri: str, path: ColumnOrName) -> Column:
    """Build the ``(root, path)`` struct used as a file's ``content`` until it is decoded."""
    return F.struct(F.lit(uri).alias("root"), as_column(path).alias("path"))
