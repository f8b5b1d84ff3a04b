"""Measure the shuffle disk usage of an action in a local Spark session."""

from __future__ import annotations

import os
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[Any, int]:
    """Run ``action`` and return its result and the size in bytes of the new shuffle files left on disk."""
    local_dirs = (
        spark.sparkContext.parallelize(["SPARK_LOCAL_DIRS"], 1)
        .map(os.getenv)
        .collect()[0]
        .split(",")
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    result = action()
    total_bytes = 0
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return result, total_bytes
