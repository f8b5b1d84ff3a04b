"""Streaming ingestion of the desks' workbook folder, maintaining the latest record of each tracked shipment.

Overwriting or deleting a workbook retracts its records and restores the ones they had superseded.
To support this, the latest record per shipment is stored for every current workbook. Each micro-batch decodes
and stores only the changed files, and a file's rows are valid only in the newest layer that lists that file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.columns import union_by_name
from quayside.operators.dedup import keep_latest
from quayside.operators.joins import lookup
from quayside.plans.tracking import (
    FIXED_KEYS,
    RECORD_ORDER,
    SHIPMENT_ID,
    Key,
    with_row_key,
)
from quayside.plans.tracking_sheets import (
    RECORD_ID,
    DEFAULT_SHEET_SPEC,
    SheetSpec,
    values_as_fields,
    extract_sheet_records,
    skip_reason,
)
from quayside.sources.downloads import decode_workbooks
from quayside.sources.folder_changes import REMOVED, watch_folder
from quayside.sources.sinks import warn_of
from quayside.streaming.paperwork import LATEST_COLUMNS
from quayside.streaming.runtime import merge_batch, open_layered_table, start
from quayside.workspace import stage_table

# Stored row kinds: a file change marker, a data record, and an error for an unreadable file or sheet.
FILE = "file"
RECORD = "record"
PROBLEM = "problem"
# Without this setting, a run that starts by replaying an uncommitted batch of a Python source stops after that batch.
# The query reads it from the session only after starting, so it must stay set.
AVAILABLE_NOW_WRAPPER_SETTING = "spark.sql.streaming.triggerAvailableNowWrapper.enabled"


def start_workbook_ingestion(
    spark: SparkSession,
    folder: str,
    output: str,
    form: SheetSpec = DEFAULT_SHEET_SPEC,
    keys: Mapping[str, Key] = FIXED_KEYS,
    progress: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each version of each ``.xlsx`` workbook in a folder once, retracting overwritten or deleted versions.

    Previously generated output files are skipped. An unreadable workbook is reported and retried when it changes.
    Offsets and file listings are checkpointed in ``progress``, which defaults to ``output``.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_files_df = stage_table(batch_df, "changed-files")
        file_exists = F.col("change") != REMOVED
        raw_df, errors_df = decode_workbooks(changed_files_df.filter(file_exists))
        keyed_df = with_row_key(extract_sheet_records(raw_df, form=form), keys)
        records_df = keyed_df.select(
            *RECORD_ID, "modified_at", "row_key", values_as_fields()
        )
        dfs_by_kind = {
            FILE: changed_files_df.select(
                "file_name", file_exists.cast("int").alias("file_version")
            ),
            RECORD: keep_latest(
                records_df,
                ["file_name", *SHIPMENT_ID],
                ["row_no"],
                seen_count=F.count("*"),
            ),
            PROBLEM: errors_df,
        }
        updates_df = union_by_name(
            df.withColumn("kind", F.lit(kind)) for kind, df in dfs_by_kind.items()
        )
        merge_batch(f"{output}/workbooks", _get_current_versions, updates_df, batch_id)
        warn_of(errors_df, f"{output}/workbooks", "unreadable tracking files")

    progress = progress or output
    spark.conf.set(AVAILABLE_NOW_WRAPPER_SETTING, "true")
    changes_df = watch_folder(spark, folder, f"{progress}/listings", "*.xlsx")
    eligible_df = changes_df.withColumnRenamed("stored_name", "file_name").filter(
        skip_reason().isNull()
    )
    return start(eligible_df.writeStream.foreachBatch(ingest_batch), progress, every)


def read_workbook_folder(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest record per shipment across the current workbooks, plus all records without a key.

    ``file_version`` is the number of ingested versions of the record's source file.
    """
    records_df = _stored(spark, output, RECORD).select(*LATEST_COLUMNS, "file_version")
    return keep_latest(
        records_df, SHIPMENT_ID, RECORD_ORDER, seen_count=F.sum("seen_count")
    ).select(*records_df.columns)


def read_unreadable_workbooks(spark: SparkSession, output: str) -> DataFrame:
    """Return the ``error`` for each unreadable current workbook, with ``sheet`` set if only that sheet is malformed."""
    return _stored(spark, output, PROBLEM).select("file_name", "sheet", "error")


def _stored(spark: SparkSession, output: str, kind: str) -> DataFrame:
    return (
        open_layered_table(spark, f"{output}/workbooks", _get_current_versions)
        .read()
        .filter(F.col("kind") == kind)
    )


def _get_current_versions(rows: DataFrame) -> DataFrame:
    """Return the rows from each file's latest change, with ``file_version`` summed across the given layers."""
    changes_by_file = rows.filter(F.col("kind") == FILE).groupBy("file_name")
    latest_df = changes_by_file.agg(
        F.max("version").alias("version"),
        F.sum("file_version").cast("int").alias("file_version"),
    )
    return lookup(
        rows.drop("file_version"), latest_df, ["file_name", "version"], "inner"
    ).drop("version")
