"""Incremental aggregates over the operations view that accept arbitrarily late rows."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions import customs
from quayside.functions.dates import (
    calendar_days,
    first_day_of,
    bimonthly_period_of,
    week_start,
)
from quayside.functions.keys import normalized_key
from quayside.functions.money import sum_money
from quayside.operators.bitmaps import count_bitmaps, merge_bitmaps, to_bitmaps
from quayside.operators.columns import union_by_name
from quayside.operators.filters import filter_not_null
from quayside.plans.clearance import paid_operations
from quayside.plans.kpis import reference_count
from quayside.plans.publishing import PublishLog
from quayside.session import run_concurrently
from quayside.sources.files import exists
from quayside.sources.sinks import collect_periods, read_report, write_report
from quayside.sources.tables import literal_table
from quayside.sources.versions import VersionedTable
from quayside.streaming.runtime import (
    merge_batch,
    open_layered_table,
    make_upsert_merge,
)
from quayside.streaming.state import attach_ids, start_stateful_query, with_dictionary
from quayside.workspace import stage_table

PUBLISHED, HELD = "published", "held"
# An operation is late if it is recorded more than this many days after its duties were paid.
RECORDING_GRACE_DAYS = 7
DUTY_SCHEMA = (
    "operation_id bigint, reference string, taxes decimal(28,2), period string"
)
MONTH_SCHEMA = "funding_tier string, id_range bigint, bitmap binary, operation_count bigint, taxes decimal(28,2), period string"
METRIC_COLUMNS = ("operation_count", "reference_count", "taxes")
MONTHLY_KEY = ("period", "funding_tier")
WEEKLY_KEY = ("week_start", "branch_type")


def start_period_reports(
    operations: DataFrame,
    output: str,
    publish_log: PublishLog,
    forced: Collection[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain monthly duty totals incrementally, reading each operation only once.

    Shipments are dictionary-encoded to IDs in the state store. Each month is stored as sums and bitmaps
    of those IDs, and each batch is merged into the affected months.

    A month marked as sent in the publish log must not change without the client knowing, so its late rows
    are held back. Listing it in ``forced`` publishes all its rows, including held ones, even if no new
    rows arrive. The publish log is reread for every batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        staged_df = stage_table(batch_df, "batch")
        batch_duties_df = filter_not_null(staged_df, "period").select(
            *duties_df.columns
        )
        # Commit the closed flags first, so a replayed batch reuses them even if the publish log has changed.
        decision_table = VersionedTable(
            spark, f"{output}/decisions", before=batch_id + 1
        )
        is_closed = F.col("period").isin(*publish_log.sent_periods().difference(forced))
        decision_table.commit(
            batch_duties_df.select("period", is_closed.alias("closed")).distinct(),
            batch_id,
        )
        closed_flags = dict(decision_table.snapshot().collect())
        held_df = batch_duties_df.filter(
            F.col("period").isin(
                [period for period in closed_flags if closed_flags[period]]
            )
        )
        run_concurrently(
            partial(
                VersionedTable(spark, f"{output}/held_rows").commit,
                held_df,
                batch_id,
                "period",
            ),
            lambda: _update_monthly_state(
                attach_ids(staged_df, "reference"), output, closed_flags, batch_id
            ),
        )
        _publish_period_reports(
            spark,
            output,
            [
                period
                for period in closed_flags
                if not closed_flags[period] or period in forced
            ],
            batch_id,
        )

    session = operations.sparkSession
    if forced and exists(session, f"{output}/report"):
        if pending_periods := collect_periods(
            read_late_rows(session, output).filter(F.col("period").isin(*forced))
        ):
            _publish_period_reports(
                session,
                output,
                pending_periods,
                VersionedTable(session, f"{output}/months").latest(),
            )

    paid_df = paid_operations(operations).withColumn("taxes", customs.total_taxes())
    duties_df = paid_df.select("operation_id", "period", "reference", "taxes")
    return start_stateful_query(
        with_dictionary(duties_df, "reference", "operation_id"),
        output,
        every,
        process_batch,
    )


def read_late_rows(spark: SparkSession, output: str) -> DataFrame:
    """The operations that came after their month was sent, and that no forced run has published since."""
    report_df = read_report(spark, f"{output}/report", "duty report")
    history_df = VersionedTable(spark, f"{output}/held_rows").history(
        like=literal_table(spark, DUTY_SCHEMA)
    )
    held_df = history_df.join(
        report_df.select("period", "through_batch").distinct(), "period", "left"
    )
    return held_df.filter(
        F.col("version") > F.coalesce("through_batch", F.lit(-1))
    ).drop("version", "through_batch")


def read_period_reports(spark: SparkSession, output: str) -> DataFrame:
    """Return published and held duty totals per month and funding tier."""
    held_df = _aggregate_duty_totals(read_late_rows(spark, output), HELD)
    return (
        read_report(spark, f"{output}/report", "duty report")
        .drop("through_batch")
        .unionByName(held_df)
    )


def read_span_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return duty totals per two-month span across tiers, including held rows. Shipments count once per span."""
    monthly_df = _read_monthly_state(spark, output, None, None).withColumn(
        "span", bimonthly_period_of(first_day_of("period"))
    )
    return count_bitmaps(
        monthly_df, ["span"], "reference_count", **_sum_aggregates()
    ).select("span", *METRIC_COLUMNS)


def start_branch_volumes(
    operations: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain weekly counts of operations, distinct shipments and late records per branch type.

    Shipments are deduplicated within each week and branch type. There is no watermark, since rows
    must be counted however late they arrive; the state holds one small key per shipment and week.
    """
    paid_df = paid_operations(operations).select(
        week_start("paid_on").alias("week_start"),
        customs.branch_type().alias("branch_type"),
        normalized_key("reference").alias("reference"),
        (
            calendar_days("paid_on", F.to_date("recorded_at")) > RECORDING_GRACE_DAYS
        ).alias("is_late"),
    )
    distinct_shipments_df = (
        paid_df.drop("is_late").filter(F.isnotnull("reference")).dropDuplicates()
    )
    counts_df = (
        union_by_name([paid_df.drop("reference"), distinct_shipments_df])
        .groupBy(*WEEKLY_KEY)
        .agg(
            F.count("is_late").alias("operation_count"),
            F.count("reference").alias("reference_count"),
            F.count_if("is_late").alias("late_count"),
        )
    )
    return start_stateful_query(
        counts_df,
        output,
        every,
        partial(merge_batch, f"{output}/weeks", make_upsert_merge(WEEKLY_KEY)),
    )


def read_branch_volumes(spark: SparkSession, output: str) -> DataFrame:
    """Return the current counts per week and branch type."""
    return open_layered_table(
        spark, f"{output}/weeks", make_upsert_merge(WEEKLY_KEY)
    ).read()


def _sum_aggregates() -> dict[str, Column]:
    return {"operation_count": F.sum("operation_count"), "taxes": sum_money("taxes")}


def _read_monthly_state(
    spark: SparkSession,
    output: str,
    periods: Collection[str] | None,
    before_batch: int | None,
) -> DataFrame:
    """Read the bitmaps and sums accumulated before ``before_batch`` for ``periods``, or for all months if ``None``."""
    state_table = VersionedTable(spark, f"{output}/months", before_batch)
    period_versions = {
        period: version
        for period, version in state_table.periods().items()
        if periods is None or period in periods
    }
    return state_table.read_parts(
        "period", period_versions, like=literal_table(spark, MONTH_SCHEMA)
    ).drop("version")


def _update_monthly_state(
    rows: DataFrame, output: str, periods: Collection[str], batch_id: int
) -> None:
    tiered_df = rows.withColumns(
        {"funding_tier": customs.funding_tier(), "operation_count": F.lit(1)}
    )
    increments_df = to_bitmaps(
        tiered_df, MONTHLY_KEY, "reference_id", **_sum_aggregates()
    )
    combined_df = increments_df.unionByName(
        _read_monthly_state(rows.sparkSession, output, periods, batch_id)
    )
    merged_df = merge_bitmaps(combined_df, MONTHLY_KEY, **_sum_aggregates())
    VersionedTable(rows.sparkSession, f"{output}/months").commit(
        merged_df, batch_id, "period"
    )


def _publish_period_reports(
    spark: SparkSession, output: str, periods: Collection[str], batch_id: int
) -> None:
    """Overwrite the report for ``periods``, recording the last included batch in ``through_batch``."""
    monthly_df = _read_monthly_state(spark, output, periods, batch_id + 1)
    totals_df = count_bitmaps(
        monthly_df, MONTHLY_KEY, "reference_count", **_sum_aggregates()
    )
    state = F.lit(PUBLISHED).alias("state")
    through_batch = F.lit(batch_id).alias("through_batch")
    write_report(
        totals_df.select(*MONTHLY_KEY, state, *METRIC_COLUMNS, through_batch),
        f"{output}/report",
    )


def _aggregate_duty_totals(rows: DataFrame, state: str) -> DataFrame:
    return rows.groupBy(
        "period",
        customs.funding_tier().alias("funding_tier"),
        F.lit(state).alias("state"),
    ).agg(
        F.count("*").alias("operation_count"),
        reference_count().alias("reference_count"),
        sum_money("taxes").alias("taxes"),
    )
