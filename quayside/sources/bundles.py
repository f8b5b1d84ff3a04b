"""Atomic, versioned publishing of multi-table report bundles.

Each run takes the next run number and writes under ``_runs/<number>``. Once all writes finish, a single rename
commits it as ``revision=<number>``. The highest revision is current. Published data is never modified or deleted,
so a failed run leaves the previous bundle intact and a new revision does not affect in-progress reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import MissingInputError, QuaysideError
from quayside.operators.columns import quoted
from quayside.operators.filters import validate_periods
from quayside.operators.ordering import sort_report
from quayside.session import run_concurrently
from quayside.sources import files
from quayside.sources.sinks import PARQUET, list_stored_periods, write_tables

REVISION, RUNS = "revision=", "_runs"


def get_current_revision(spark: SparkSession, folder: str) -> int:
    """Return the latest revision number in a folder, or 0 if there is none."""
    names = (
        name for name in files.list_names(spark, folder) if name.startswith(REVISION)
    )
    return max((int(name.removeprefix(REVISION)) for name in names), default=0)


def current_folder(spark: SparkSession, folder: str, what: str = "bundle") -> str:
    """Return the path of the current revision. Raises ``MissingInputError`` if none has been published."""
    if not (revision := get_current_revision(spark, folder)):
        raise MissingInputError(f"{what} has not been published in {folder}")
    return f"{folder}/{REVISION}{revision}"


class PublishRun:
    """A single attempt to publish to ``output``, with its own run ``number`` and ``staging`` folder."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output
        previous_runs = (
            int(name)
            for name in files.list_names(spark, f"{output}/{RUNS}")
            if name.isdigit()
        )
        self.number = max(previous_runs, default=0) + 1
        files.touch(spark, f"{output}/{RUNS}/{self.number}/_started")
        self.staging = f"{output}/{RUNS}/{self.number}/staged"

    def publish(self, subfolder: str = "") -> str:
        """Atomically publish the staged output, or just one ``subfolder`` of it, and return the published path."""
        staged, folder = (
            f"{path}/{subfolder}".rstrip("/") for path in (self.staging, self.output)
        )
        if get_current_revision(self.spark, folder) >= self.number:
            raise QuaysideError(
                f"a run after number {self.number} has published {folder} already"
            )
        files.make_folder(self.spark, folder)
        files.atomic_rename(
            self.spark, staged, published := f"{folder}/{REVISION}{self.number}"
        )
        return published


def write_bundle(
    tables: Mapping[str, DataFrame], path: str, optional: Iterable[str] = ()
) -> dict[str, DataFrame]:
    """Publish several tables as one revision, each in a subfolder named after the table.

    Empty ``optional`` tables are skipped.
    """
    optional = list(optional)
    is_empty = dict(
        zip(optional, run_concurrently(*(tables[name].isEmpty for name in optional)))
    )
    to_write = {name: df for name, df in tables.items() if not is_empty.get(name)}
    run = PublishRun(next(iter(tables.values())).sparkSession, path)
    files.make_folder(run.spark, run.staging)
    write_tables(to_write, run.staging)
    folder = run.publish()
    return {
        name: run.spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        for name, df in to_write.items()
    }


class MonthlyBundles:
    """A run that publishes a bundle for each period, as ``period=<period>/revision=<number>/report=<name>``.

    Each report is written once for all periods, and multiple reports can be written concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        periods: Iterable[str] = (),
        file_format: Mapping[str, str] = PARQUET,
    ):
        """Start a run. Each of ``periods`` gets a bundle even if no report has rows for it."""
        self._periods = validate_periods(periods)
        self._format = file_format
        self._run = PublishRun(spark, output)
        self.number = self._run.number
        # Report name -> (staging path, DataFrame with the report's schema).
        self._shapes: dict[str, tuple[str, DataFrame]] = {}

    def add(
        self,
        name: str,
        rows: DataFrame,
        sort_by: Sequence[str] = (),
        nulls_first: bool = False,
    ) -> None:
        """Stage a report. With ``sort_by``, each period's rows are sorted across its files in file name order."""
        output_df = (
            sort_report(rows, ["period", *sort_by], nulls_first)
            if sort_by
            else rows.hint("rebalance", "period")
        )
        self.add_arranged([name], output_df)

    def add_arranged(self, names: Sequence[str], rows: DataFrame) -> None:
        """Stage rows without repartitioning or sorting them. Multiple reports require a ``report`` column."""
        folder = f"{self._run.staging}/{names[0]}"
        if len(names) == 1:
            rows.write.save(
                f"{folder}/report={names[0]}", partitionBy="period", **self._format
            )
        else:
            rows.write.save(folder, partitionBy=["report", "period"], **self._format)
        for name in names:
            files.make_folder(self._run.spark, path := f"{folder}/report={name}")
            self._shapes[name] = path, rows.drop("report")

    def staged(self, name: str) -> DataFrame:
        """Read a staged report, to validate it or derive other reports from it before publishing."""
        path, template_df = self._shapes[name]
        return _load(template_df, path, [path], self._format)

    def publish(
        self, read_options: Mapping[str, str] | None = None
    ) -> dict[str, DataFrame]:
        """Publish each period's bundle with all reports, including empty ones.

        Returns the stored reports, read with ``read_options`` if given and with the write options otherwise.
        """
        run = self._run
        staged_periods = {
            name: set(list_stored_periods(run.spark, path))
            for name, (path, _) in self._shapes.items()
        }
        periods = sorted(set(self._periods).union(*staged_periods.values()))
        incomplete = [
            name for name in staged_periods if len(staged_periods[name]) < len(periods)
        ]
        empty_files = dict(
            zip(
                incomplete,
                run_concurrently(
                    *(partial(self._blank_file, name) for name in incomplete)
                ),
            )
        )

        def assemble_bundle(period: str) -> None:
            files.make_folder(run.spark, bundle := f"{run.staging}/period={period}")
            for name, (path, _) in self._shapes.items():
                if period in staged_periods[name]:
                    files.atomic_rename(
                        run.spark, f"{path}/period={period}", f"{bundle}/report={name}"
                    )
                else:
                    file_name, content = empty_files[name]
                    files.write_bytes(
                        run.spark, f"{bundle}/report={name}/{file_name}", content
                    )

        def read_published(name: str) -> DataFrame:
            report_paths = [f"{folder}/report={name}" for folder in folders]
            return _load(
                self._shapes[name][1],
                run.output,
                report_paths,
                read_options or self._format,
            )

        files.map_concurrently(assemble_bundle, periods)
        folders = files.map_concurrently(
            run.publish, [f"period={period}" for period in periods]
        )
        readers = (
            partial(read_published if folders else self.staged, name)
            for name in staged_periods
        )
        return dict(zip(staged_periods, run_concurrently(*readers)))

    def _blank_file(self, name: str) -> tuple[str, bytes]:
        """Write a file with the report's schema and no rows, and return its name and bytes."""
        spark = self._run.spark
        folder = f"{self._run.staging}/{name}-blank"
        self._shapes[name][1].drop("period").limit(0).write.save(folder, **self._format)
        file_name = files.find_any_data_file(spark, folder)
        return file_name, files.read_bytes(spark, f"{folder}/{file_name}")


def read_bundles(
    spark: SparkSession, output: str, names: Iterable[str], periods: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Read reports from the current Parquet bundles of ``periods`` (default: all), with a ``revision`` column."""
    paths = [
        f"{output}/period={period}"
        for period in validate_periods(periods) or list_stored_periods(spark, output)
    ]
    if not (folders := files.map_concurrently(partial(current_folder, spark), paths)):
        raise MissingInputError(f"no bundle has been published in {output}")

    def read_report(name: str) -> DataFrame:
        report_paths = (f"{folder}/report={name}" for folder in folders)
        return (
            spark.read.option("basePath", output).parquet(*report_paths).drop("report")
        )

    names = list(names)
    return dict(
        zip(names, run_concurrently(*(partial(read_report, name) for name in names)))
    )


def _load(
    template_df: DataFrame,
    base_path: str,
    folders: list[str],
    options: Mapping[str, str],
) -> DataFrame:
    df = template_df.sparkSession.read.load(
        folders, schema=template_df.schema, basePath=base_path, **options
    )
    return df.select(*map(quoted, template_df.columns))
