"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import QuaysideError
from quayside.session import changed_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise QuaysideError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="quayside-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage. Jobs write there when no output folder is given."""
    return f"{get_shared_root(spark)}/quayside/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so that multiple consumers can reuse it without recomputation."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def stage_table(
    df: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet, giving readers column pruning and accurate size statistics.

    Iterative jobs need this instead of ``materialize``: a checkpoint inherits size estimates that multiply at every join.
    """
    path = new_shared_path(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_shuffled(
    df: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Stage the result of a large shuffle with ``stage_table`` and have Spark delete the shuffle files immediately."""
    with changed_settings(df.sparkSession, {SHUFFLE_CLEANUP_SETTING: "true"}):
        return stage_table(df, purpose, compression)
