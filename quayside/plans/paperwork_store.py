"""Persist decoded downloads so that the next close only decodes new files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.prefilter import bloom_semi_join
from quayside.sources.versions import VersionedTable
from quayside.workspace import stage_table


def decode_new_files(
    store: VersionedTable,
    downloads: DataFrame,
    file_column: str,
    decode: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return decoded rows for all ``downloads``, running ``decode`` only on files missing from ``store``.

    ``file_column`` identifies each row's file, both before and after decoding. A file is treated as new if it
    was fetched again or has gained rows. Stored rows for files no longer in ``downloads`` are excluded.
    """
    join_keys = [file_column, "fetched_at", "parts"]
    files_df = downloads.groupBy(file_column).agg(
        F.max("fetched_at").alias("fetched_at"), F.count("*").alias("parts")
    )
    new_files_df = stage_table(
        (
            files_df.join(store.history(), join_keys, "anti")
            if store.versions()
            else files_df
        ),
        "new-files",
    )
    new_file_count = new_files_df.count()
    if new_file_count or not store.versions():
        pending_df = bloom_semi_join(
            downloads, new_files_df, file_column, new_file_count
        )
        store.commit(
            new_files_df.join(
                decode(pending_df).withColumn("decoded", F.lit(True)),
                file_column,
                "left",
            )
        )
    current_df = store.history().join(files_df, join_keys, "semi").filter("decoded")
    return current_df.drop("fetched_at", "parts", "decoded", "version")
