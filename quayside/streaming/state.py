"""Tables with one row per key, backed by a streaming query's state store.

Each batch reads and writes only its own keys. RocksDB keeps the remaining state on executor disks, and
only a changelog is added to the checkpoint, so cost scales with batch size rather than table size.
Spark's state data source can read a snapshot as of any batch retained in the checkpoint,
or just the changelogs for a range of batches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.errors import MissingInputError
from quayside.functions.text import any_of
from quayside.operators.columns import union_by_name
from quayside.operators.filters import filter_not_null
from quayside.operators.joins import lookup
from quayside.session import STATE_STORE_SETTINGS, changed_settings
from quayside.sources.files import list_names
from quayside.streaming.runtime import BatchHandler, get_checkpoint_path, start


def start_stateful_query(
    updates_df: DataFrame,
    output: str,
    every: str | None = None,
    batch_handler: BatchHandler | None = None,
) -> StreamingQuery:
    """Start a streaming aggregation. ``batch_handler``, if given, must consume all updated rows in each batch."""
    writer = updates_df.writeStream.outputMode("update").foreachBatch(
        batch_handler or _write_to_noop_sink
    )
    with changed_settings(updates_df.sparkSession, STATE_STORE_SETTINGS):
        return start(writer, output, every)


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return a stream of the latest full row and ``seen_count`` for each key updated in a batch.

    Arrival order does not matter, and keys never expire. All rows with a null key column are retained;
    ``order_by`` must uniquely identify them.
    """
    row_struct = F.struct(
        *order_by, *(name for name in rows.columns if name not in (*key, *order_by))
    )
    null_key_group = F.when(any_of(map(F.isnull, key)), F.struct(*order_by)).alias(
        "own_group"
    )
    latest_df = rows.groupBy(*key, null_key_group).agg(
        F.max(row_struct).alias("row"), F.count("*").alias("seen_count")
    )
    return latest_df.select(*key, "row.*", "seen_count")


def read_latest(
    spark: SparkSession, output: str, after_batch: int | None = None
) -> DataFrame:
    """Read the state of a ``latest_per_key`` query, optionally as of ``after_batch``. The query may be running."""
    get_retained_batches(spark, output)
    return _read_state(
        spark, output, {} if after_batch is None else {"batchId": after_batch}
    )


def read_changes(spark: SparkSession, output: str, after_batch: int = -1) -> DataFrame:
    """Read the change feed of a ``latest_per_key`` table after ``after_batch``, with each row's ``batch_id``.

    Only the changelogs are read, so cost scales with the number of changes. Pass the highest ``batch_id`` seen
    so far. If the next batch has expired (see ``get_retained_batches``), this raises rather than skip changes.
    """
    retained_batches = get_retained_batches(spark, output)
    if after_batch + 1 < retained_batches.start:
        raise MissingInputError(
            f"batch {after_batch + 1} has expired in {output}; read the whole table again"
        )
    range_options = {
        "changeStartBatchId": min(after_batch + 1, retained_batches[-1]),
        "changeEndBatchId": retained_batches[-1],
    }
    changes_df = _read_state(
        spark, output, {"readChangeFeed": True, **range_options}, "batch_id"
    )
    return changes_df if after_batch < retained_batches[-1] else changes_df.limit(0)


def get_retained_batches(spark: SparkSession, output: str) -> range:
    """Return the committed batch IDs still readable: roughly the last ``spark.sql.streaming.minBatchesToRetain``."""
    batch_ids = [
        int(name)
        for name in list_names(spark, f"{get_checkpoint_path(output)}/commits")
        if name.isdigit()
    ]
    if not batch_ids:
        raise MissingInputError(f"no batch has been completed in {output}")
    return range(min(batch_ids), max(batch_ids) + 1)


def with_dictionary(rows: DataFrame, value: str, serial: str) -> DataFrame:
    """Union the stream with dictionary entries mapping each ``value`` to an ID. ``attach_ids`` joins the two.

    A value's ID is its minimum ``serial`` in the first batch that contains it. Serials are unique,
    so IDs are unique and about as dense. A replayed batch has the same timestamp and therefore produces
    the same IDs. The batch fails if a clock rollback would reassign a value's ID.
    """
    timestamped_df = filter_not_null(rows, value).withColumn(
        "seen_at", F.current_timestamp()
    )
    dictionary_df = timestamped_df.groupBy(value).agg(
        F.min(F.struct("seen_at", serial)).alias("first"),
        F.max("seen_at").alias("last_seen_at"),
    )
    is_reassigned = (F.col("first.seen_at") == F.current_timestamp()) & (
        F.col("last_seen_at") > F.current_timestamp()
    )
    value_id = F.when(is_reassigned, F.raise_error("the clock was set back")).otherwise(
        F.col("first")[serial]
    )
    return union_by_name(
        [rows, dictionary_df.select(value, value_id.alias(f"{value}_id"))]
    )


def attach_ids(batch: DataFrame, value: str) -> DataFrame:
    """Join ``<value>_id`` onto the data rows of a staged ``with_dictionary`` batch. Null values get a null ID."""
    is_entry = F.isnotnull(f"{value}_id")
    dictionary_df = batch.filter(is_entry).select(value, f"{value}_id")
    return lookup(
        batch.filter(~is_entry).drop(f"{value}_id"), dictionary_df, [value], salt="rows"
    )


def _read_state(
    spark: SparkSession, output: str, options: Mapping[str, int], *extra: str
) -> DataFrame:
    # The changelogs are in RocksDB format, which the default state store provider cannot read.
    with changed_settings(spark, STATE_STORE_SETTINGS):
        state_df = (
            spark.read.format("statestore")
            .options(**options)
            .load(get_checkpoint_path(output))
        )
    renamed_df = state_df.select(*extra, "key", "value.*").toDF(
        *extra, "key", "row", "seen_count"
    )
    return renamed_df.select(*extra, "key.*", "row.*", "seen_count").drop("own_group")


def _write_to_noop_sink(batch: DataFrame, batch_id: int) -> None:
    batch.write.format("noop").mode("append").save()
