"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import quote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quayside.errors import MissingInputError
from quayside.functions.text import ColumnOrName
from quayside.session import Result

HIDDEN_PREFIXES = (".", "_")
CONCURRENT_REQUESTS = 8
# Spark's escaping can triple the length of a directory name, and file systems limit names to 255 bytes.
LONGEST_NAME = 80
KEPT_OF_LONG_NAME = 40
DIGEST_LENGTH = 32


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return the path, or raise ``MissingInputError`` with ``description`` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{description} not found at {path}")
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_fs_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def find_any_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of one non-hidden directory entry, if any, without fetching the full listing."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    if filesystem.exists(hadoop_path):
        statuses = filesystem.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            if not (name := statuses.next().getPath().getName()).startswith(
                HIDDEN_PREFIXES
            ):
                return name
    return None


def touch(spark: SparkSession, path: str) -> None:
    """Atomically create an empty file."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file with the given content."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def map_concurrently(
    request_fn: Callable[[str], Result], names: Iterable[str]
) -> list[Result]:
    """Call ``request_fn`` for each name in a small thread pool, since storage requests are I/O-bound."""
    with ThreadPoolExecutor(CONCURRENT_REQUESTS) as pool:
        return list(pool.map(request_fn, names))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    if not filesystem.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def atomic_rename(spark: SparkSession, source: str, target: str) -> None:
    """Publish this run's output atomically by renaming it to ``target``, which must not exist."""
    filesystem, target_path = _get_fs_and_path(spark, target)
    if filesystem.exists(target_path) or not filesystem.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as Spark resolves it."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified, percent-encoded URI that is portable across machines and libraries."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_name(name: str) -> str:
    """Percent-encode a name into a safe file name that Spark does not treat as hidden."""
    escaped = quote(name, safe=" &(),")
    return (
        f"%{ord(escaped[0]):02X}{escaped[1:]}"
        if escaped.startswith(HIDDEN_PREFIXES)
        else escaped
    )


def unescape_name(name: ColumnOrName) -> Column:
    """Reverse ``escape_name``. Names with invalid escape sequences are returned unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def encode_partition_value(column: ColumnOrName) -> Column:
    """URL-encode any string as a partition value, falling back to a prefix and hash if it is empty or too long."""
    encoded = F.url_encode(column)
    prefix = F.regexp_replace(F.substring(encoded, 1, KEPT_OF_LONG_NAME), "%.?$", "")
    shortened = F.concat(
        prefix, F.lit("~"), F.substring(F.sha2(column, 256), 1, DIGEST_LENGTH)
    )
    return F.when(F.length(encoded).between(1, LONGEST_NAME), encoded).otherwise(
        shortened
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
