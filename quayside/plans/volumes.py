"""Exact distinct shipment counts over any set of months, computed from stored monthly bitmaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.errors import QuaysideError
from quayside.functions.dates import first_day_of, bimonthly_period_of
from quayside.operators.bitmaps import (
    build_dictionary,
    count_bitmaps,
    count_exclusive_ids,
    to_bitmaps,
)
from quayside.operators.columns import union_by_name
from quayside.operators.filters import ClientScope, validate_periods, filter_not_null
from quayside.operators.joins import lookup
from quayside.plans.clearance import paid_operations
from quayside.plans.goods import classify_family, resolve_description
from quayside.sources.bundles import current_folder, write_bundle
from quayside.sources.tables import read_tables
from quayside.workspace import new_shared_path, stage_table

DIMENSIONS = ("client", "branch", "family")
MEMBER_KEY = ("dimension", "member")
TRAILING_MONTHS = 12


def build_monthly_bitmaps(facts: DataFrame) -> DataFrame:
    """Build shipment bitmaps per ``period``, ``dimension`` and non-null ``member``. ``facts`` must be materialized."""
    encoded = lookup(
        facts,
        build_dictionary(facts, "reference", ["period", "client"]),
        ["reference"],
        salt="rows",
    )
    members = filter_not_null(
        encoded.unpivot(["period", "reference_id"], list(DIMENSIONS), *MEMBER_KEY),
        "member",
    )
    return to_bitmaps(members, ["period", *MEMBER_KEY], "reference_id")


def compute_volumes_by_grain(bitmaps: DataFrame) -> DataFrame:
    """Compute each member's ``reference_count`` per month, two-month span and year, identified by ``first_period``."""
    year = F.regexp_replace("period", r"\d\d$", "01")
    grains = {
        "month": F.col("period"),
        "span": bimonthly_period_of(first_day_of("period")),
        "year": year,
    }
    windows = (
        F.struct(F.lit(grain).alias("grain"), start.alias("first_period"))
        for grain, start in grains.items()
    )
    exploded = bitmaps.select("*", F.inline(F.array(*windows)))
    return count_bitmaps(
        exploded, [*MEMBER_KEY, "grain", "first_period"], "reference_count"
    )


def compute_rolling_volumes(
    bitmaps: DataFrame, months: int = TRAILING_MONTHS
) -> DataFrame:
    """Compute monthly, first-seen, trailing and year-to-date shipment counts per member and month with operations.

    Running sums of deltas avoid replicating each bitmap into every window that contains it. A month entering
    the window adds the shipments absent from the preceding months, and a month leaving it subtracts those
    absent from the following months.
    """
    first_day = first_day_of("period")
    month = F.col("month")
    dated = bitmaps.withColumns(
        {
            "year": F.year(first_day),
            "month": F.year(first_day) * 12 + F.month(first_day),
        }
    )
    counts = {
        "reference_count": F.bitmap_count("bitmap"),
        "first_seen_count": count_exclusive_ids(
            MEMBER_KEY, "month", Window.unboundedPreceding
        ),
        "gained": count_exclusive_ids(MEMBER_KEY, "month", 1 - months),
        "first_in_year": count_exclusive_ids(
            [*MEMBER_KEY, "year"], "month", Window.unboundedPreceding
        ),
    }
    with_counts = dated.withColumns(
        {**counts, "lost": count_exclusive_ids(MEMBER_KEY, "month", months - 1)}
    )
    increments = stage_table(with_counts.drop("bitmap"), "volume-steps")
    decrements = increments.select(
        *MEMBER_KEY, (month + months).alias("month"), (-F.col("lost")).alias("gained")
    )

    period_aggs = (F.max(name).alias(name) for name in ("period", "year"))
    deltas = union_by_name([increments, decrements]).groupBy(*MEMBER_KEY, "month")
    running_window, ytd_window = (
        Window.partitionBy(*keys).orderBy("month")
        for keys in (MEMBER_KEY, [*MEMBER_KEY, "year"])
    )
    totals = deltas.agg(
        *period_aggs, *(F.sum(name).alias(name) for name in counts)
    ).select(
        *MEMBER_KEY,
        "period",
        "reference_count",
        "first_seen_count",
        F.sum("gained").over(running_window).alias("trailing_count"),
        F.sum("first_in_year").over(ytd_window).alias("year_to_date_count"),
    )
    return filter_not_null(totals, "period")


def read_stored_volumes(
    spark: SparkSession, output: str, periods: Sequence[str]
) -> DataFrame:
    """Count each member's shipments over any set of months, from bitmaps written by ``exact_reference_volumes``."""
    bitmaps = spark.read.parquet(
        f"{current_folder(spark, output, 'shipment bitmaps')}/bitmaps"
    )
    return count_bitmaps(
        bitmaps.filter(F.col("period").isin(validate_periods(periods))),
        MEMBER_KEY,
        "reference_count",
    )


def exact_reference_volumes(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: ClientScope | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count distinct shipments for each client, branch and product family per month, two-month span and year.

    Operations are scanned once to build monthly bitmaps. All counts are computed by merging the stored bitmaps.
    """
    return compute_volumes_by_grain(_write_bitmaps(spark, data_dir, scope, output))


def rolling_reference_volumes(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = TRAILING_MONTHS,
    scope: ClientScope | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute monthly, first-seen, trailing and year-to-date shipment counts for each client, branch and family.

    A shipment with declarations in several months counts once in each metric; summing monthly counts would overcount.
    """
    if months < 1:
        raise QuaysideError("a trailing count needs at least one month")
    return compute_rolling_volumes(
        _write_bitmaps(spark, data_dir, scope, output), months
    )


def _write_bitmaps(
    spark: SparkSession, data_dir: str, scope: ClientScope | None, output: str | None
) -> DataFrame:
    operations, entries, rules = read_tables(
        spark, data_dir, "operations", "entry_references", "label_rules"
    )
    labelled = classify_family(
        resolve_description(paid_operations(operations, scope), entries, bool(scope)),
        rules,
    )
    facts = labelled.withColumn("client", F.trim("client")).select(
        "period", "reference", *DIMENSIONS
    )
    bitmaps = build_monthly_bitmaps(
        stage_table(facts, "volume-facts")
    ).sortWithinPartitions("period")
    return write_bundle(
        {"bitmaps": bitmaps}, output or new_shared_path(spark, "shipment-bitmaps")
    )["bitmaps"]
