"""Shared streaming utilities: the file source and exactly-once batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.operators.dedup import keep_latest
from quayside.sources.tables import SCHEMAS
from quayside.sources.versions import (
    BucketedTable,
    LayeredTable,
    MergeFunction,
    VersionedTable,
)
from quayside.workspace import new_shared_path, stage_table

BatchHandler = Callable[[DataFrame, int], None]


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a raw table from Parquet files arriving in ``input_dir``.

    ``files_per_batch`` limits the batch size; remaining files are deferred to later batches.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**options)
        .parquet(input_dir)
    )


def get_checkpoint_path(output: str) -> str:
    """Return the checkpoint directory for a job's offsets and state."""
    return f"{output}/progress"


def start(
    writer: DataStreamWriter, output: str, every: str | None = None
) -> StreamingQuery:
    """Start the query, resuming from the checkpoint under ``output``.

    The query stops after processing all available data, unless ``every`` sets a trigger
    interval such as ``"15 minutes"`` at which to poll for new files.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", get_checkpoint_path(output))
        .trigger(**trigger)
        .start()
    )


def append_batch(path: str, rows: DataFrame, batch_id: int) -> None:
    """Write a batch to an append-only table without listing, reading or rewriting earlier batches."""
    VersionedTable(rows.sparkSession, path).commit(rows, batch_id)


def keep_batch(
    path: str, rows: DataFrame, batch_id: int, by: str
) -> Callable[[Iterable], DataFrame]:
    """Store a batch in a layered table partitioned on ``by``, so later batches can query it.

    Return a function that reads the given partitions up to this batch, with each row's batch ID as ``version``.
    It scans only those partitions in the current layers (17 layers after 500 batches).
    """
    store = VersionedTable(rows.sparkSession, path, before=batch_id + 1)
    table = LayeredTable(store, lambda layers_df: layers_df.drop("version"), by)
    table.add(rows.withColumn("arrived_in", F.lit(batch_id)), batch_id)
    return (
        lambda partitions: table.layers(partitions)
        .drop("version")
        .withColumnRenamed("arrived_in", "version")
    )


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Return the rows of all batches appended so far."""
    return VersionedTable(spark, path).history().drop("version")


def open_bucketed_table(
    spark: SparkSession, path: str, key: Sequence[str]
) -> BucketedTable:
    """Open a table bucketed by ``key``."""
    return BucketedTable(VersionedTable(spark, path), key)


def open_layered_table(
    spark: SparkSession,
    path: str,
    merge: MergeFunction,
    before_batch: int | None = None,
) -> LayeredTable:
    """Open a merge-on-read table at its latest version, or as it was before ``before_batch``."""
    return LayeredTable(VersionedTable(spark, path, before_batch), merge)


def merge_batch(
    path: str, merge: MergeFunction, rows: DataFrame, batch_id: int
) -> None:
    """Add a batch to a layered table (see ``open_layered_table``).

    The rows are materialized even if a replayed batch is already stored, since its state must still be committed.
    """
    open_layered_table(rows.sparkSession, path, merge).add(
        stage_table(rows, "batch"), batch_id
    )


def make_upsert_merge(key: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts by ``key``, keeping the row from the latest batch."""
    return lambda rows: keep_latest(rows, key, ["version"]).drop("version")


def build_static_lookup(rows: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Write a bucketed lookup table and return a function that reads the buckets containing a batch's keys."""
    table = open_bucketed_table(
        rows.sparkSession, new_shared_path(rows.sparkSession, "fixed-table"), [key]
    )
    table.replace_buckets(rows)
    return lambda batch_df: table.read(table.buckets_of(batch_df))
