"""Management reports on customs operations: lead times, backlog, duties, tariff codes and volumes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions import customs
from quayside.functions.keys import normalized_key, invoice_key, non_placeholder_key
from quayside.functions.money import MONEY_TOTAL, or_zero, sum_money
from quayside.functions.text import distinct_items
from quayside.operators.columns import union_by_name
from quayside.operators.components import connected_components, with_component_totals
from quayside.operators.dedup import keep_first
from quayside.operators.filters import DateRange, drop_matching, filter_not_null
from quayside.operators.quantiles import exact_quantiles
from quayside.plans.clearance import (
    LEAD_TIMES,
    paid_operations,
    payment_days,
    with_dates,
    with_lead_times,
)
from quayside.plans.defaults import BACKLOG_DAYS
from quayside.plans.kpis import ALL, reference_count
from quayside.sources.sinks import write_table
from quayside.sources.tables import read_table
from quayside.workspace import new_shared_path

SLOW_PAYMENT_DAYS = max(customs.DURATION_BANDS)
# A sketch with 2 ** 14 registers takes at most 16 KiB and has a standard error of 0.8%.
SKETCH_PRECISION = 14
VOLUME_LEVELS = {
    "client_period": ("client", "period"),
    "client": ("client",),
    "period": ("period",),
    "total": (),
}
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def compute_daily_backlog(operations: DataFrame, date_range: DateRange) -> DataFrame:
    """Count entered, crossed and still-open declarations per branch and day.

    Each declaration produces two events, regardless of how long it stayed open. Events are aggregated
    by day first, so the running total processes at most one row per branch and day in the range.
    """
    entries = with_dates(operations, "entered_on").withColumn(
        "branch", normalized_key("branch")
    )
    valid_entries = drop_matching(
        filter_not_null(entries, "branch", "entered_on"),
        F.col("crossing_date") < F.col("entered_on"),
    )
    events = F.array(
        F.struct(F.col("entered_on").alias("day"), F.lit(1).alias("step")),
        F.struct(F.col("crossing_date").alias("day"), F.lit(-1).alias("step")),
    )
    # Clamp earlier events to the day before the range to form the opening balance.
    opening_date = F.lit(date_range.start - timedelta(days=1))
    daily_changes = (
        valid_entries.select("branch", "customs_value", F.inline(events))
        .filter(F.isnotnull("day"))
        .groupBy("branch", F.greatest("day", opening_date).alias("day"))
        .agg(
            F.count_if(F.col("step") > 0).alias("entered_count"),
            F.count_if(F.col("step") < 0).alias("crossed_count"),
            sum_money(F.col("step") * F.col("customs_value")).alias("value_change"),
        )
    )
    date_spine = (
        valid_entries.select("branch")
        .distinct()
        .withColumn("day", F.explode(F.sequence(opening_date, F.lit(date_range.end))))
    )
    running_window = Window.partitionBy("branch").orderBy("day")
    return (
        date_spine.join(daily_changes, ["branch", "day"], "left")
        .fillna(0, ["entered_count", "crossed_count"])
        .withColumn(
            "open_count",
            F.sum(F.col("entered_count") - F.col("crossed_count")).over(running_window),
        )
        .withColumn(
            "open_value",
            or_zero(F.sum("value_change").over(running_window)).cast(MONEY_TOTAL),
        )
        .filter(date_range.covers("day"))
        .drop("value_change")
    )


def build_reference_sketches(operations: DataFrame) -> DataFrame:
    """Compute ``operation_count`` and a HyperLogLog ``sketch`` of shipment references per client and period."""
    normalized = paid_operations(operations).withColumns(
        {name: normalized_key(name) for name in ("client", "reference")}
    )
    return (
        filter_not_null(normalized, "client", "reference")
        .groupBy("client", "period")
        .agg(
            F.count("*").alias("operation_count"),
            F.hll_sketch_agg("reference", SKETCH_PRECISION).alias("sketch"),
        )
    )


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up any subset of ``build_reference_sketches`` rows into operation counts and distinct shipment estimates."""
    merged = sketches.groupBy(*group_cols).agg(
        F.sum("operation_count").alias("operation_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reference_estimate"),
    )
    return merged.filter(F.col("operation_count") > 0)


def link_operations(operations: DataFrame) -> DataFrame:
    """Group operations into connected components linked by shared references, invoices or master waybills."""
    keys = operations.select(
        "operation_id",
        non_placeholder_key("reference").alias("reference"),
        invoice_key().alias("invoice"),
        non_placeholder_key("master_waybill").alias("waybill"),
    )
    edges = keys.unpivot("operation_id", None, "kind", "value").filter(
        F.isnotnull("value")
    )
    components = connected_components(
        edges.withColumn("link", F.struct("kind", "value")), "operation_id", "link"
    )
    aggregates = {
        "group_id": F.min("operation_id"),
        "group_size": F.count("*"),
        "reference_count": reference_count(),
    }
    members = keys.select("operation_id", "reference")
    return with_component_totals(
        members, components, "operation_id", **aggregates
    ).drop("reference")


def entry_to_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize business days from entry to payment per month and branch type: mean, median, p90 and slow count."""
    group_cols = ["period", "branch_type"]
    paid = with_dates(
        paid_operations(read_table(spark, data_dir, "operations")), "entered_on"
    )
    durations = paid.withColumns(
        {"branch_type": customs.branch_type(), "days": payment_days()}
    )
    summary = durations.groupBy(*group_cols).agg(
        F.count("*").alias("operation_count"),
        reference_count().alias("reference_count"),
        F.count("days").alias("measured_count"),
        F.avg("days").alias("mean_days"),
        F.count_if(F.col("days") > SLOW_PAYMENT_DAYS).alias("slow_count"),
    )
    quantiles = exact_quantiles(
        durations,
        group_cols,
        "days",
        median_days=Fraction(1, 2),
        p90_days=Fraction(9, 10),
    )
    return summary.join(quantiles, group_cols, "left").select(
        *summary.columns[:-1], "median_days", "p90_days", "slow_count"
    )


def duty_funding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each client's monthly duties by funding source, after deduplicating declarations."""
    paid = paid_operations(read_table(spark, data_dir, "operations")).select(
        "operation_id",
        "period",
        normalized_key("client").alias("client"),
        normalized_key("declaration_no").alias("declaration"),
        customs.is_amendment().alias("amended"),
        customs.total_taxes().alias("taxes"),
    )
    declarations = keep_first(
        paid.filter(F.isnotnull("client")), ["declaration"], ["operation_id"]
    )
    tier = customs.funding_tier()
    monthly_totals = declarations.groupBy("client", "period").agg(
        F.count("*").alias("declaration_count"),
        F.count_if("amended").alias("amended_count"),
        sum_money("taxes").alias("taxes"),
        sum_money("taxes", tier == customs.FINANCED).alias("financed_taxes"),
        sum_money("taxes", tier == customs.PAID_DIRECTLY).alias("direct_taxes"),
    )
    ytd_window = Window.partitionBy(
        "client", F.substring_index("period", "-", 1)
    ).orderBy("period")
    return monthly_totals.withColumn(
        "year_to_date", F.sum("taxes").over(ytd_window).cast(MONEY_TOTAL)
    )


def repeated_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate declarations in the operations view and the amount by which they overstate reported taxes."""
    taxes = customs.total_taxes()
    declarations = (
        read_table(spark, data_dir, "operations")
        .groupBy(non_placeholder_key("declaration_no").alias("declaration_no"))
        .agg(
            F.min("operation_id").alias("first_operation_id"),
            F.count("*").alias("copies"),
            (F.min(taxes) == F.max(taxes)).alias("same_taxes"),
            (sum_money(taxes) - F.min_by(taxes, "operation_id"))
            .cast(MONEY_TOTAL)
            .alias("overstated_taxes"),
        )
    )
    return declarations.filter(F.isnotnull("declaration_no") & (F.col("copies") > 1))


def open_shipments_daily(
    spark: SparkSession, data_dir: str, *, dates: DateRange = BACKLOG_DAYS
) -> DataFrame:
    """Return the daily count and value of declarations waiting in customs at each branch."""
    return compute_daily_backlog(read_table(spark, data_dir, "operations"), dates)


def tariff_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage counts, top origin country and duty rate range per tariff code and year.

    A rate can be attributed to a code only when it is the sole code on the declaration.
    """
    group_cols = ["paid_year", "tariff_code"]
    paid = paid_operations(read_table(spark, data_dir, "operations")).select(
        F.year("paid_on").alias("paid_year"),
        distinct_items("tariff_codes").alias("codes"),
        normalized_key("client").alias("client"),
        normalized_key("origin_country").alias("origin"),
        "duty_rate",
    )
    rate = F.when(F.size("codes") == 1, F.col("duty_rate"))
    exploded = paid.withColumn("rate", rate).withColumn(
        "tariff_code", F.explode("codes")
    )
    usage = exploded.groupBy(*group_cols).agg(
        F.count("*").alias("operation_count"),
        F.count_distinct("client").alias("client_count"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )
    origin_counts = (
        exploded.filter(F.isnotnull("origin")).groupBy(*group_cols, "origin").count()
    )
    top_origins = origin_counts.groupBy(*group_cols).agg(
        F.min_by("origin", F.struct(-F.col("count"), "origin")).alias("top_origin")
    )
    return usage.join(top_origins, group_cols, "left").select(
        *group_cols,
        "operation_count",
        "client_count",
        "top_origin",
        "min_rate",
        "max_rate",
    )


def linked_shipment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group operations linked by references, invoices or master waybills so they can be reconciled together."""
    return link_operations(read_table(spark, data_dir, "operations"))


def approx_reference_volumes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a compact sketch per client and month, then estimate distinct shipments from the sketches alone."""
    sketches = build_reference_sketches(read_table(spark, data_dir, "operations"))
    output = output or new_shared_path(spark, "shipment-volumes")
    stored_sketches = write_table(sketches, f"{output}/sketches")
    rollups = (
        merge_sketches(stored_sketches, group_cols).withColumn("level", F.lit(level))
        for level, group_cols in VOLUME_LEVELS.items()
    )
    estimates = union_by_name(rollups).fillna(ALL, ["client", "period"])
    return estimates.select(
        "level", "client", "period", "operation_count", "reference_estimate"
    )


def approx_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of each lead time per branch type, in a single pass with bounded memory."""
    lead_times = with_lead_times(read_table(spark, data_dir, "operations")).withColumn(
        "branch_type", customs.branch_type()
    )
    summary = (
        lead_times.unpivot("branch_type", list(LEAD_TIMES), "metric", "days")
        .filter(F.col("days") >= 0)
        .groupBy("metric", "branch_type")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx(
                "days", list(PERCENTILES.values()), PERCENTILE_ACCURACY
            ).alias("percentiles"),
        )
    )
    percentile_cols = {
        name: F.col("percentiles")[i] for i, name in enumerate(PERCENTILES)
    }
    return summary.withColumns(percentile_cols).drop("percentiles")
