"""Utilities for running this package's NumPy code in Spark's Python workers."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.arrays import CHUNK_BYTES, chunk_slices
from quayside.llm.columns import unique_column_name
from quayside.session import get_shuffle_partitions
from quayside.sources.files import write_bytes
from quayside.workspace import new_shared_path

PACKAGE_DIR = Path(__file__).resolve().parents[1]
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
# Sorting one entry per word for this much text takes tens of megabytes.
TEXT_BYTES_PER_BUCKET = 3 << 20

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors, and set a byte limit on Arrow batches unless the session already has one."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    # If the package is not a directory, it was loaded from the spark-submit archive, which executors already have.
    if spark.sparkContext in _prepared_contexts or not PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_shared_path(spark, 'library')}.zip"
    write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def estimate_text_bucket_count(
    texts: DataFrame, entries_per_word: int = 1, at_least: int | None = None
) -> int:
    """Estimate the bucket count for entries derived from the ``text`` column, so each bucket fits in worker memory.

    The default minimum provides enough buckets for all tasks. With ``at_least``, the count depends only
    on the data, not on the number of shuffle partitions.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    at_least = at_least or 4 * get_shuffle_partitions(texts.sparkSession)
    return max(at_least, text_bytes * entries_per_word // TEXT_BYTES_PER_BUCKET)


def release_memory() -> None:
    """Release the memory of freed arrays to the operating system.

    Workers are reused across tasks. Their allocators would otherwise retain the peak memory of earlier jobs,
    which counts against the executor's memory in every later job.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Prepare the workers and apply ``function`` with ``mapInArrow``."""
    prepare_workers(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_buckets(
    blocks: DataFrame, function: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Prepare the workers and apply ``function`` to the blocks of each ``bucket`` with ``applyInArrow``."""
    prepare_workers(blocks.sparkSession)

    def process_bucket(bucket: pa.Table) -> pa.Table:
        result = function(bucket)
        release_memory()
        return result

    return blocks.groupBy("bucket").applyInArrow(process_bucket, schema)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], dict[str, pa.Array | np.ndarray]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to chunks of a string or binary column.

    Existing columns with the same names are overwritten. The other columns never leave the JVM.
    """
    prepare_workers(df.sparkSession)

    def compute_in_chunks(values: pa.Array) -> pa.Array:
        outputs = (
            compute(values[chunk]) for chunk in chunk_slices(values, chunk_bytes)
        )
        result = pa.concat_arrays(
            [pa.record_batch(output).to_struct_array() for output in outputs]
        )
        release_memory()
        return result

    # Mark the UDF nondeterministic, or Spark would inline it into any filter on its result and evaluate it twice.
    compute_udf = F.arrow_udf(
        compute_in_chunks, f"struct<{schema}>"
    ).asNondeterministic()
    temp_col = unique_column_name(df)
    fields = {name: F.col(temp_col)[name] for name in compute_udf.returnType.names}
    return (
        df.withColumn(temp_col, compute_udf(source)).withColumns(fields).drop(temp_col)
    )
