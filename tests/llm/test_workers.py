"""Python workers give back the memory that a finished task has freed."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm import workers

SCHEMA = "pid long, pages long"


@pytest.mark.parametrize("way", ["batches", "buckets", "columns"])
def test_an_idle_worker_does_not_keep_the_memory_of_its_last_task(spark, way):
    def work(_) -> dict:
        arrays = [np.ones(4000) for _ in range(6000)]
        # A few small arrays stay in use, as a cache's do, so the heap cannot just shrink from its end.
        sys.modules[np.__name__].kept_for_test = arrays[99::100]
        return {
            "pid": [os.getpid()],
            "pages": [int(Path("/proc/self/statm").read_text().split()[1])],
        }

    row = spark.range(1, numPartitions=1).selectExpr(
        "id AS bucket", "string(id) AS text"
    )
    ways = {
        "batches": lambda: workers.map_batches(
            row, lambda batches: map(pa.record_batch, map(work, batches)), SCHEMA
        ),
        "buckets": lambda: workers.map_buckets(
            row, lambda bucket: pa.table(work(bucket)), SCHEMA
        ),
        "columns": lambda: workers.with_computed_columns(
            row, F.col("text"), work, SCHEMA
        ),
    }
    (busy,) = ways[way]().collect()
    idle_pages = int(Path(f"/proc/{busy.pid}/statm").read_text().split()[1])
    assert (busy.pages - idle_pages) * os.sysconf("SC_PAGE_SIZE") > 100 << 20
