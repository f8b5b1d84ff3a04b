"""Update stored tables incrementally, without a full rebuild from their sources.

Each update is a single commit to a ``VersionedTable`` and is atomic and idempotent: an interrupted
update leaves the table unchanged, and repeating an update is a no-op.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.customs import total_taxes
from quayside.functions.money import sum_money
from quayside.operators.columns import union_by_name
from quayside.operators.dedup import keep_latest
from quayside.operators.joins import lookup
from quayside.operators.prefilter import bloom_prefilter
from quayside.operators.rules import with_matching_rules
from quayside.plans import goods
from quayside.plans.clearance import paid_operations
from quayside.plans.tracking import (
    FIXED_KEYS,
    RECORD_ORDER,
    SHIPMENT_ID,
    Key,
    with_row_key,
)
from quayside.plans.tracking_sheets import (
    RECORD_ID,
    values_as_fields,
    read_tracking_rows,
    extract_sheet_records,
)
from quayside.sources.sinks import collect_periods
from quayside.sources.tables import read_table, read_tables
from quayside.sources.versions import BucketedTable, LayeredTable, VersionedTable
from quayside.workspace import materialize, new_shared_path, stage_table

log = logging.getLogger(__name__)


def refresh_periods(table: VersionedTable, operations: DataFrame) -> list[str]:
    """Insert paid operations into a table partitioned by period and return the rewritten periods.

    Operations that already exist in their partition are skipped. Only partitions that overlap the
    incoming rows are read, and only those with new rows are rewritten.
    """
    df = paid_operations(operations)
    affected_periods = collect_periods(df)
    if overlapping_periods := sorted(table.periods().keys() & affected_periods):
        existing_rows = table.latest_periods().filter(
            F.col("period").isin(overlapping_periods)
        )
        new_rows = df.join(existing_rows, ["period", "operation_id"], "left_anti")
        affected_periods = collect_periods(new_rows)
        df = union_by_name(
            [existing_rows.filter(F.col("period").isin(affected_periods)), new_rows]
        )
    if affected_periods:
        table.commit(df, by="period")
    return affected_periods


def upsert_records(
    table: VersionedTable, records: DataFrame, keys: Mapping[str, Key] = FIXED_KEYS
) -> int:
    """Upsert tracking records into a consolidated table and return the number of changed rows.

    Records may arrive out of order. Only the affected buckets are read, and a Bloom filter drops
    almost all existing rows without a matching merge key before the shuffle. Records that are new,
    or newer than the stored ones, are written as a separate layer. New columns need no schema
    change, since record values are stored in a map.
    """
    bucketed_table = BucketedTable(table, [_merge_key()])
    version = table.next_version()
    incoming = with_row_key(records, keys).withColumns(
        {"written_in": F.lit(version), "first_version": F.lit(version)}
    )
    candidates = stage_table(
        incoming.withColumn("bucket", bucketed_table.bucket()), "new-records"
    )
    if version:
        existing_rows = (
            _as_layered_table(table)
            .layers(bucketed_table.buckets_of(candidates))
            .drop("version")
        )
        candidates = candidates.unionByName(
            bloom_prefilter(existing_rows, _merge_key(), candidates, _merge_key())
        )
    keyed = candidates.withColumns(
        {"slot": _merge_key(), "is_stored": F.col("written_in") < version}
    )
    latest = keep_latest(
        keyed,
        ["slot"],
        [*RECORD_ORDER, "is_stored"],
        first_version=F.min("first_version"),
    )
    changed = stage_table(
        latest.filter(~F.col("is_stored")).drop("slot", "is_stored"), "changed-records"
    )
    if (change_count := changed.count()) or not version:
        _as_layered_table(table).add(changed, version)
    return change_count


def read_consolidated_records(table: VersionedTable) -> DataFrame:
    """Read a consolidated table's current records, with the versions that first and last wrote each."""
    return (
        _as_layered_table(table)
        .read()
        .drop("bucket")
        .withColumnRenamed("written_in", "version")
    )


def assign_single_class(
    operations: DataFrame, catalog: DataFrame, rules: DataFrame, rule_set: str
) -> DataFrame:
    """Add one ``goods_class`` per row and the ``priority`` of the first matching rule, if any.

    Goods that match no rule fall back to their alphabetically first catalog list.
    """
    with_matches = with_matching_rules(
        operations, rules.filter(F.col("rule_set") == rule_set)
    )
    catalog_classes = (
        goods.build_labelled_catalog(catalog)
        .groupBy("description")
        .agg(F.min("list_name").alias("list_name"))
    )
    joined = lookup(
        with_matches.withColumn("rule", F.get("matches", 0)),
        catalog_classes,
        {"description": goods.catalog_key("goods")},
    )
    class_columns = {
        "goods_class": F.coalesce("rule.label", "list_name", F.lit(goods.NO_CLASS)),
        "priority": F.col("rule.priority"),
    }
    return joined.withColumns(class_columns).drop("matches", "rule", "list_name")


def reclassify(
    table: VersionedTable,
    change_log: VersionedTable,
    catalog: DataFrame,
    rules: DataFrame,
    rule_set: str,
) -> DataFrame:
    """Reclassify stored operations with ``rule_set``, then log and return those whose class changed.

    The stored table contains every column the rules need, so no source table is reread. It also
    keeps each row's ``old_class`` so the change log can be backfilled after an interrupted run.
    """
    _log_changes(table, change_log)
    existing_rows = (
        table.snapshot().drop("old_class").withColumnRenamed("goods_class", "old_class")
    )
    updated = materialize(assign_single_class(existing_rows, catalog, rules, rule_set))
    changes = _select_class_changes(updated)
    if changes.isEmpty():
        return changes
    table.commit(updated)
    _log_changes(table, change_log)
    return change_log.snapshot()


def _merge_key() -> Column:
    """Build the merge key. A record with a null ``row_key`` matches only its own stored copy."""
    fallback_key = F.when(F.isnull("row_key"), F.struct("file_name", "row_no"))
    return F.struct(*SHIPMENT_ID, fallback_key.alias("keyless"))


def _as_layered_table(table: VersionedTable) -> LayeredTable:
    def get_latest_records(records: DataFrame) -> DataFrame:
        return keep_latest(
            records.withColumn("slot", _merge_key()), ["slot"], ["written_in"]
        ).drop("slot", "version")

    return LayeredTable(table, get_latest_records, "bucket")


def _select_class_changes(classified: DataFrame) -> DataFrame:
    changed = classified.filter(F.col("old_class") != F.col("goods_class"))
    return changed.select(
        "operation_id",
        "goods",
        "old_class",
        F.col("goods_class").alias("new_class"),
        "priority",
    )


def _log_changes(table: VersionedTable, change_log: VersionedTable) -> None:
    """Log the changes from the table's latest update under the same version, unless already logged."""
    update_versions = table.versions()[1:]
    if update_versions and update_versions[-1] not in change_log.versions():
        change_log.commit(_select_class_changes(table.snapshot()), update_versions[-1])


def _read_stored_operations(table: VersionedTable, operations: DataFrame) -> DataFrame:
    return (
        table.latest_periods()
        if table.versions()
        else paid_operations(operations).limit(0)
    )


def add_operations(spark: SparkSession, data_dir: str, *, output: str) -> DataFrame:
    """Load a new operations extract into the monthly table and return row counts per rewritten month."""
    table = VersionedTable(spark, output)
    operations = read_table(spark, data_dir, "operations")
    affected_periods = refresh_periods(table, operations)
    return (
        _read_stored_operations(table, operations)
        .filter(F.col("period").isin(affected_periods))
        .groupBy("period")
        .count()
    )


def add_tracking_files(
    spark: SparkSession, data_dir: str, *, output: str, folder: str | None = None
) -> DataFrame:
    """Upsert records from new workbooks into the stored tracking table and return the updated table."""
    table = VersionedTable(spark, output)
    change_count = upsert_records(
        table,
        extract_sheet_records(read_tracking_rows(spark, data_dir, folder, output)),
    )
    log.info("%d tracking records added or replaced", change_count)
    return read_consolidated_records(table)


def late_rows_period_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load_before: date = date(2026, 7, 1),
    output: str | None = None,
) -> DataFrame:
    """Run an initial load, refresh it with late-arriving operations, and compare monthly row counts.

    The initial load covers operations recorded before ``first_load_before``. The refresh is applied
    twice to simulate retrying a failed job.
    """
    table = VersionedTable(
        spark, output or new_shared_path(spark, "operations-by-period")
    )
    operations = read_table(spark, data_dir, "operations")
    in_initial_load = F.col("recorded_at") < F.lit(first_load_before).cast(
        "timestamp_ntz"
    )

    refresh_periods(table, operations.filter(in_initial_load))
    initial_counts = (
        _read_stored_operations(table, operations)
        .groupBy("period")
        .agg(F.count("*").alias("first_rows"))
    )
    for _ in range(2):
        refresh_periods(table, operations.filter(~in_initial_load))
    by_period = _read_stored_operations(table, operations).groupBy("period")
    final_totals = by_period.agg(
        F.count("*").alias("final_rows"), sum_money(total_taxes()).alias("taxes")
    )

    initial_row_count = F.col("first_rows")
    action = (
        F.when(initial_row_count == 0, "created")
        .when(F.col("final_rows") > initial_row_count, "replaced")
        .otherwise("kept")
    )
    comparison = final_totals.join(initial_counts, "period", "left").fillna(
        0, ["first_rows"]
    )
    return comparison.select(
        "period", initial_row_count, "final_rows", "taxes", action.alias("action")
    )


def tracking_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2025,
    output: str | None = None,
) -> DataFrame:
    """Load one year's workbooks, upsert the rest, and report the merge action for each record.

    The upsert is applied twice to simulate retrying a failed job.
    """
    table = VersionedTable(spark, output or new_shared_path(spark, "tracking-table"))
    records = stage_table(
        extract_sheet_records(read_table(spark, data_dir, "tracking_rows")),
        "tracking-records",
    )
    in_first_year = F.year("modified_at") == first_year
    upsert_records(table, records.filter(in_first_year))
    initial_version = table.versions()[-1]
    for _ in range(2):
        upsert_records(table, records.filter(~in_first_year))
    action = F.when(F.col("version") <= initial_version, "kept").when(
        F.col("first_version") <= initial_version, "updated"
    )
    return read_consolidated_records(table).select(
        *RECORD_ID,
        "modified_at",
        "row_key",
        values_as_fields(),
        action.otherwise("inserted").alias("action"),
    )


def rule_change_reclassification(
    spark: SparkSession,
    data_dir: str,
    *,
    old_rule_set: str = goods.CLASS_RULES,
    new_rule_set: str = goods.PARTNER_CLASS_RULES,
    output: str | None = None,
) -> DataFrame:
    """Reclassify all stored operations with ``new_rule_set`` and log those whose class changed.

    If the table has no versions yet, it is first initialized using ``old_rule_set``.
    """
    output = output or new_shared_path(spark, "goods-classes")
    table = VersionedTable(spark, f"{output}/classes")
    change_log = VersionedTable(spark, f"{output}/changes")
    catalog, rules = read_tables(spark, data_dir, "goods_catalog", "label_rules")
    if not table.versions():
        operations = goods.read_described(spark, data_dir).select(
            "operation_id", "goods", "operation_type"
        )
        table.commit(assign_single_class(operations, catalog, rules, old_rule_set))
    return reclassify(table, change_log, catalog, rules, new_rule_set)
