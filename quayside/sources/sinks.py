"""Report writers. Reruns overwrite their previous output, and each writer returns the data it wrote."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.columns import quoted
from quayside.operators.filters import validate_periods
from quayside.operators.ordering import sort_report
from quayside.session import run_concurrently
from quayside.sources.files import (
    find_any_data_file,
    exists,
    encode_partition_value,
    list_names,
    require_path,
)

log = logging.getLogger(__name__)

PARQUET = {"format": "parquet"}
# Spreadsheet-compatible CSV that preserves whitespace, quotes and line breaks inside values.
CSV = {
    "format": "csv",
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Value of the single empty partition written for a report with no rows, so that its schema is preserved.
PLACEHOLDER_VALUE = "none"
MAX_LOGGED_FINDINGS = 10


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write one unpartitioned Parquet table."""
    _save(df, path)
    return _read_back(df, path)


def write_tables(tables: Mapping[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Write several tables concurrently, each to ``<path>/<name>``."""
    writes = (partial(write_table, df, f"{path}/{name}") for name, df in tables.items())
    return dict(zip(tables, run_concurrently(*writes)))


def write_report(
    df: DataFrame,
    path: str,
    periods: Iterable[str] = (),
    sort_by: Sequence[str] = (),
    nulls_first: bool = False,
    file_format: Mapping[str, str] = PARQUET,
    by_period: bool = False,
) -> DataFrame:
    """Write a report partitioned by ``period``, overwriting only this run's partitions.

    The run covers the periods in ``df`` plus ``periods``. A period without rows is written as an
    empty partition to clear stale data. With ``sort_by``, each partition is sorted across its files
    in file name order. Sorted or not, a large period is split across many tasks.
    Set ``by_period`` if ``df`` is already partitioned by period, so an unsorted write skips the shuffle.
    """
    spark = df.sparkSession
    partition_path = partial(_period_folder, path)
    periods = validate_periods(periods)
    # Record one file per existing partition. If it is gone after the write, the partition was overwritten.
    sentinel_files = {
        period: find_any_data_file(spark, partition_path(period))
        for period in list_stored_periods(spark, path)
    }
    partitioned_df = df if by_period else df.hint("rebalance", "period")
    output_df = (
        sort_report(df, ["period", *sort_by], nulls_first)
        if sort_by
        else partitioned_df
    )
    output_df.write.save(
        path,
        mode="overwrite",
        partitionBy="period",
        partitionOverwriteMode="dynamic",
        **file_format,
    )

    unchanged_periods = {
        period
        for period, name in sentinel_files.items()
        if exists(spark, f"{partition_path(period)}/{name}")
    }
    written_periods = set(list_stored_periods(spark, path)) - unchanged_periods
    run_periods = written_periods.union(periods) or {PLACEHOLDER_VALUE}
    write_empty = partial(_save, df.drop("period").limit(0), file_format=file_format)
    run_concurrently(
        *(
            partial(write_empty, partition_path(period))
            for period in run_periods - written_periods
        )
    )
    return _read_back(df, path, file_format, map(partition_path, run_periods))


def collect_periods(df: DataFrame) -> list[str]:
    """Return the sorted distinct periods. Safe to collect, as there are only twelve per year of data."""
    return sorted(row.period for row in df.select("period").distinct().collect())


def list_stored_periods(spark: SparkSession, path: str) -> list[str]:
    """List a table's ``period`` partition values, excluding the placeholder."""
    split_names = (name.partition("=") for name in list_names(spark, path))
    return [
        value
        for column, _, value in split_names
        if column == "period" and value != PLACEHOLDER_VALUE
    ]


def read_report(
    spark: SparkSession, path: str, what: str, periods: Sequence[str] | None = None
) -> DataFrame:
    """Read a period-partitioned table, optionally limited to ``periods``. Raise ``MissingInputError`` if it is absent."""
    require_path(spark, path, what)
    partition_paths = [
        _period_folder(path, period)
        for period in list_stored_periods(spark, path)
        if period in (periods or ())
    ]
    report_df = spark.read.option("basePath", path).parquet(
        *(partition_paths or [path])
    )
    report_df = report_df.select(
        "period", *map(quoted, report_df.drop("period").columns)
    )
    return report_df if periods is None or partition_paths else report_df.limit(0)


def write_split(df: DataFrame, path: str, by: str, sort_by: Sequence[str]) -> DataFrame:
    """Write one sorted ``part=<value>`` partition per value of ``by``, which must have low cardinality.

    The column is also kept in the data files, because directory names cannot encode every value losslessly.
    """
    sorted_df = sort_report(
        df.withColumn("part", encode_partition_value(by)), ["part", *sort_by]
    )
    sorted_df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy="part"
    )
    if not any(name.startswith("part=") for name in list_names(df.sparkSession, path)):
        df.limit(0).write.parquet(f"{path}/part={PLACEHOLDER_VALUE}")
    return _read_back(df, path)


def write_findings(df: DataFrame, path: str, what: str) -> DataFrame:
    """Write all data quality findings and log a warning with a sample."""
    warn_of(stored_df := write_table(df, path), path, what)
    return stored_df


def warn_of(findings_df: DataFrame, path: str, what: str) -> None:
    """Log a warning with the first few findings stored at ``path``, if there are any."""
    if sample_rows := findings_df.take(MAX_LOGGED_FINDINGS):
        log.warning(
            "%s (all are listed in %s): %s",
            what,
            path,
            "; ".join(str(tuple(row)) for row in sample_rows),
        )


def _period_folder(path: str, period: str) -> str:
    return f"{path}/period={period}"


def _save(df: DataFrame, path: str, file_format: Mapping[str, str] = PARQUET) -> None:
    df.write.save(path, mode="overwrite", **file_format)


def _read_back(
    df: DataFrame,
    path: str,
    file_format: Mapping[str, str] = PARQUET,
    partition_paths: Iterable[str] = (),
) -> DataFrame:
    """Read back the written table, or only ``partition_paths``, with the schema and column order of ``df``."""
    stored_df = df.sparkSession.read.load(
        sorted(partition_paths) or path, schema=df.schema, basePath=path, **file_format
    )
    return (
        stored_df
        if stored_df.columns == df.columns
        else stored_df.select(*map(quoted, df.columns))
    )
