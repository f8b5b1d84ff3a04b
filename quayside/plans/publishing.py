"""Publish each month's customs layout once, and build the publishing calendar.

A persistent log tracks the status of each period, so the job is safe to rerun.
Published bundles are immutable: a forced run adds a revision that supersedes the previous one.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import astuple, dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import FailedPeriodsError
from quayside.functions.customs import total_taxes
from quayside.functions.dates import period_label, period_of, bimonthly_period_of
from quayside.functions.keys import normalized_key
from quayside.functions.money import or_zero, sum_money
from quayside.operators.filters import ClientScope, DateRange
from quayside.operators.ordering import sort_report
from quayside.plans.clearance import paid_operations
from quayside.plans.layout import (
    DIRECTIONS,
    LAYOUT_ORDER,
    build_container_lists,
    build_customs_layout,
)
from quayside.sources.bundles import REVISION, current_folder, get_current_revision
from quayside.sources.files import make_folder, atomic_rename
from quayside.sources.sinks import write_table, write_tables
from quayside.sources.tables import literal_table, read_table, read_tables
from quayside.sources.versions import VersionedTable

log = logging.getLogger(__name__)

SENT = "sent"
REQUEST_SENT = "request_sent"
PENDING = "pending"
PUBLISHED = "published"
SKIPPED = "skipped"
FAILED = "failed"
LOG_SCHEMA = "period string, status string, outcome string, run_day date, row_count bigint, taxes decimal(28,2), error string"

DeliveryCallback = Callable[[str, Mapping[str, DataFrame]], None]


@dataclass(frozen=True)
class LogEntry:
    """The outcome of a run for one period, and the period's resulting ``status``."""

    period: str
    status: str
    outcome: str = PUBLISHED
    run_day: date | None = None
    row_count: int = 0
    taxes: Decimal = Decimal(0)
    error: str | None = None


class PublishLog:
    """An append-only log of publishing runs. A log that does not exist yet reads as empty."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = VersionedTable(spark, path)

    def record(self, *entries: LogEntry) -> None:
        """Append the entries for a single run. Each entry must be for a different period."""
        self._table.commit(
            literal_table(self._spark, LOG_SCHEMA, map(astuple, entries))
        )

    def entries(self) -> DataFrame:
        """Return all entries with their 1-based ``run_no``."""
        if not self._table.versions():
            return literal_table(self._spark, f"{LOG_SCHEMA}, run_no int")
        return (
            self._table.history()
            .withColumn("run_no", F.col("version") + 1)
            .drop("version")
        )

    def sent_periods(self) -> set[str]:
        """Return the periods whose latest status is ``sent``."""
        latest_df = (
            self.entries()
            .groupBy("period")
            .agg(F.max_by("status", "run_no").alias("status"))
        )
        return {
            row.period for row in latest_df.filter(F.col("status") == SENT).collect()
        }


def get_target_date_range(run_day: date, on_request: bool = False) -> DateRange:
    """Return the calendar month before ``run_day``, or the month to date if ``on_request`` is set."""
    month_start = run_day.replace(day=1)
    if on_request:
        return DateRange(month_start, run_day)
    previous_month_end = month_start - timedelta(days=1)
    return DateRange(previous_month_end.replace(day=1), previous_month_end)


def publish_layout(
    operations: DataFrame,
    entries: DataFrame,
    output: str,
    run_day: date,
    force: bool = False,
    on_request: bool = False,
    scope: ClientScope | None = None,
    deliver: DeliveryCallback | None = None,
) -> LogEntry:
    """Publish last month's bundle from the operations recorded before ``run_day``, and log the run.

    A period that was already sent is skipped unless ``force`` is set. ``on_request`` publishes the
    month to date to a separate folder and leaves the period open.

    The full bundle is staged first. ``deliver`` is then called with the period and the staged tables,
    an atomic rename publishes them, and finally the period's status is logged. If any step fails,
    previously published data is unchanged and the next run retries.
    """
    spark = operations.sparkSession
    publish_log = PublishLog(spark, f"{output}/log")
    dates = get_target_date_range(run_day, on_request)
    (period,) = dates.periods
    if not (force or on_request) and period in publish_log.sent_periods():
        log_entry = LogEntry(period, SENT, SKIPPED, run_day)
    else:
        recorded_df = operations.filter(
            F.col("recorded_at") < F.lit(run_day).cast("timestamp_ntz")
        )
        bundle_dir = (
            f"{output}/requests/{run_day}"
            if on_request
            else f"{output}/monthly/{period}"
        )
        staging_dir = f"{output}/_staging/{uuid.uuid4().hex}"
        try:
            sorted_df = sort_report(
                build_customs_layout(recorded_df, entries, scope, dates),
                LAYOUT_ORDER,
                nulls_first=True,
            )
            layout_df = write_table(sorted_df, f"{staging_dir}/layout")
            tables = {
                "layout": layout_df,
                **write_tables(build_container_lists(layout_df), staging_dir),
            }
            totals = layout_df.agg(F.count("*"), sum_money("taxes")).first()
            make_folder(spark, bundle_dir)
            if deliver:
                deliver(period, tables)
            atomic_rename(
                spark,
                staging_dir,
                f"{bundle_dir}/{REVISION}{get_current_revision(spark, bundle_dir) + 1}",
            )
            log_entry = LogEntry(
                period,
                REQUEST_SENT if on_request else SENT,
                PUBLISHED,
                run_day,
                *totals,
            )
        except Exception as error:
            log.error("publishing %s failed and stays pending: %s", period, error)
            log_entry = LogEntry(
                period,
                PENDING,
                FAILED,
                run_day,
                error=f"{type(error).__name__}: {error}",
            )
    publish_log.record(log_entry)
    return log_entry


def read_published_bundle(
    spark: SparkSession, output: str, period: str
) -> dict[str, DataFrame]:
    """Read the layout and container lists from a period's current revision."""
    revision_dir = current_folder(spark, f"{output}/monthly/{period}", period)
    return {
        name: spark.read.parquet(f"{revision_dir}/{name}")
        for name in ("layout", *DIRECTIONS)
    }


def build_month_calendar(df: DataFrame, day: str, **aggregates: Column) -> DataFrame:
    """Return one row per month from the earliest to the latest ``day``, with ``row_count`` and any ``aggregates``."""
    aggregates = {"row_count": F.count("*"), **aggregates}
    aggregate_struct = F.struct(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    monthly_df = df.groupBy(F.trunc(day, "month").alias("first_day")).agg(
        aggregate_struct.alias("own")
    )
    month_sequence = F.sequence(
        F.min("first_day"), F.max("first_day"), F.expr("INTERVAL 1 MONTH")
    )
    # Use a map lookup, since joining the months to their aggregates would scan the input twice.
    aggregates_by_month = F.map_from_entries(
        F.collect_list(F.when(F.isnotnull("first_day"), F.struct("first_day", "own")))
    )
    month_range_df = monthly_df.agg(
        month_sequence.alias("months"), aggregates_by_month.alias("by_month")
    )
    calendar_df = month_range_df.select(
        F.explode("months").alias("first_day"), "by_month"
    )
    return calendar_df.withColumn(
        "own", F.try_element_at("by_month", "first_day")
    ).select(
        period_of("first_day").alias("period"),
        period_label("first_day").alias("label"),
        "first_day",
        F.last_day("first_day").alias("last_day"),
        period_of(F.add_months("first_day", -1)).alias("previous_period"),
        bimonthly_period_of("first_day").alias("span"),
        F.add_months("first_day", 1).alias("publish_on"),
        F.add_months("first_day", -2).alias("lookback_from"),
        F.date_sub("first_day", 1).alias("lookback_to"),
        or_zero("own.row_count").alias("row_count"),
        *(f"own.{name}" for name in aggregates if name != "row_count"),
    )


def publish_monthly_layout(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date,
    output: str,
    force: bool = False,
    on_request: bool = False,
    scope: ClientScope | None = None,
) -> DataFrame:
    """Publish the layout due on ``run_day``, unless it was already sent, and return the publish log."""
    operations, entries = read_tables(spark, data_dir, "operations", "entry_references")
    log_entry = publish_layout(
        operations, entries, output, run_day, force, on_request, scope
    )
    if log_entry.error:
        raise FailedPeriodsError({log_entry.period: log_entry.error})
    return PublishLog(spark, f"{output}/log").entries()


def period_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reporting month with its publish date, portal lookback window and operation count."""
    paid_df = paid_operations(read_table(spark, data_dir, "operations"))
    return build_month_calendar(paid_df, "paid_on").withColumnRenamed(
        "row_count", "operation_count"
    )


def layout_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's periods with late-arriving operations, which need a forced run to be restated."""
    paid_df = paid_operations(read_table(spark, data_dir, "operations")).withColumn(
        "taxes", total_taxes()
    )
    is_late = F.to_date("recorded_at") > F.last_day("paid_on")
    monthly_df = paid_df.groupBy(
        normalized_key("client").alias("client"), "period"
    ).agg(
        F.count_if(~is_late).alias("published_rows"),
        F.count_if(is_late).alias("late_rows"),
        sum_money("taxes", ~is_late).alias("published_taxes"),
        sum_money("taxes", is_late).alias("late_taxes"),
        F.max("recorded_at").alias("last_recorded_at"),
    )
    return monthly_df.filter(F.isnotnull("client") & (F.col("late_rows") > 0))
