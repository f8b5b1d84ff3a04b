"""Streaming upserts of operations and payments into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.columns import union_by_name
from quayside.operators.dedup import keep_latest
from quayside.operators.filters import filter_not_null
from quayside.plans.store_refresh import (
    SOURCE_KEYS,
    ENTRY_REFERENCES_TABLE,
    apply_extract,
)
from quayside.streaming.runtime import start


def start_store_refresh(
    operations: DataFrame,
    payments: DataFrame,
    store_path: str,
    output: str,
    entry_references: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into the store as one revision. A report store also requires ``entry_references``.

    A row replaces any row with the same id from an earlier batch; within a batch, the latest ``recorded_at`` wins.
    A batch replayed after a crash republishes the same rows. ``output`` holds only the streaming checkpoint.
    """
    streams = {"operations": operations, "payments": payments}

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        extract = (
            {}
            if entry_references is None
            else {ENTRY_REFERENCES_TABLE: entry_references}
        )
        for name in streams:
            source_df = filter_not_null(batch_df, name).select(f"{name}.*")
            # Break ties by content hash so that deduplication is deterministic on replay.
            hashed_df = source_df.withColumn(
                "content_hash", F.xxhash64(F.to_json(F.struct(*source_df.columns)))
            )
            extract[name] = keep_latest(
                hashed_df, [SOURCE_KEYS[name]], ["recorded_at", "content_hash"]
            )
        apply_extract(operations.sparkSession, extract, store_path)

    combined_df = union_by_name(
        df.select(F.struct(*df.columns).alias(name)) for name, df in streams.items()
    )
    return start(combined_df.writeStream.foreachBatch(upsert_batch), output, every)
