"""Streaming ingestion of tracking workbooks and declaration pages, which may arrive out of order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.documents import assemble_documents, extract_declarations
from quayside.plans.tracking import (
    FIXED_KEYS,
    RECORD_ORDER,
    SHIPMENT_ID,
    Key,
    with_row_key,
)
from quayside.plans.tracking_sheets import (
    RECORD_ID,
    values_as_fields,
    extract_streaming_records,
)
from quayside.streaming.runtime import (
    BatchHandler,
    keep_batch,
    open_bucketed_table,
    merge_batch,
    open_layered_table,
    make_upsert_merge,
    start,
)
from quayside.streaming.state import (
    latest_per_key,
    read_changes,
    read_latest,
    start_stateful_query,
)

LATEST_COLUMNS = (*RECORD_ID, "modified_at", "row_key", "fields", "seen_count")
DOCUMENT_ID = ("file_name",)


def start_tracking_latest(
    rows: DataFrame,
    output: str,
    keys: Mapping[str, Key] = FIXED_KEYS,
    every: str | None = None,
    on_update: BatchHandler | None = None,
) -> StreamingQuery:
    """Maintain the latest record and occurrence count for each tracked shipment.

    A workbook's rows must arrive together, since its header supplies the field names. An older workbook that
    arrives late increments the count without overwriting newer records. State is keyed by shipment, so a batch
    writes only the shipments it contains. ``on_update`` can forward those updates to another system.
    """
    keyed_df = with_row_key(extract_streaming_records(rows), keys)
    records_df = keyed_df.select(
        *RECORD_ID, "modified_at", "row_key", values_as_fields()
    )
    return start_stateful_query(
        latest_per_key(records_df, SHIPMENT_ID, RECORD_ORDER), output, every, on_update
    )


def read_tracking_latest(
    spark: SparkSession, output: str, after_batch: int | None = None
) -> DataFrame:
    """Return the latest record per shipment and all records without a key, optionally as of ``after_batch``."""
    return read_latest(spark, output, after_batch).select(*LATEST_COLUMNS)


def read_tracking_changes(
    spark: SparkSession, output: str, after_batch: int = -1
) -> DataFrame:
    """Return the change feed after ``after_batch``: the record and count of each shipment updated in each batch.

    Consumers can keep a replica in sync at their own pace by upserting these rows in ``batch_id`` order.
    """
    return read_changes(spark, output, after_batch).select("batch_id", *LATEST_COLUMNS)


def start_declaration_intake(
    pages: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Extract each declaration's fields, reprocessing it whenever more of its pages arrive.

    A field may span a page break, so pages are stored in a table bucketed by document. Each batch reads
    the buckets for its documents and extracts only those documents. The stream itself is stateless.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        page_table = open_bucketed_table(
            batch_df.sparkSession, f"{output}/kept_pages", DOCUMENT_ID
        )
        read_pages = keep_batch(
            page_table.store.path,
            batch_df.withColumn("bucket", page_table.bucket()),
            batch_id,
            "bucket",
        )
        candidate_pages_df = read_pages(page_table.buckets_of(batch_df))
        documents_df = assemble_documents(
            candidate_pages_df.join(
                batch_df.select(*DOCUMENT_ID), list(DOCUMENT_ID), "semi"
            )
        )
        declarations_df = extract_declarations(
            documents_df, "page_count", "last_fetched_at"
        )
        merge_batch(
            f"{output}/declarations",
            make_upsert_merge(DOCUMENT_ID),
            declarations_df,
            batch_id,
        )

    return start(pages.writeStream.foreachBatch(process_batch), output, every)


def read_declaration_intake(spark: SparkSession, output: str) -> DataFrame:
    """Return each declaration's fields, extracted from all pages received so far."""
    return open_layered_table(
        spark, f"{output}/declarations", make_upsert_merge(DOCUMENT_ID)
    ).read()
