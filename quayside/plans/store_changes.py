"""Update reports incrementally after a store refresh, processing only the months that changed.

Partition directories are immutable, and a refresh reuses the unchanged ones. A month with the same partition
paths as before therefore has the same reports, so changes can be detected from metadata without scanning data.
"""

from __future__ import annotations

import json
import posixpath
from collections import defaultdict
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.filters import ClientScope
from quayside.plans.defaults import CUT_OFF
from quayside.plans.ledger import BILL_TABLES
from quayside.plans.monthly_reports import ReviewCallback, publish_monthly_reports
from quayside.plans.store import BILLING_CALENDAR, PAID_OPERATIONS, Store
from quayside.session import run_concurrently
from quayside.sources.bundles import (
    PublishRun,
    current_folder,
    get_current_revision,
    write_bundle,
)
from quayside.sources.files import exists, qualify_path, read_bytes, write_bytes
from quayside.sources.tables import literal_table
from quayside.sources.warehouse import get_partition_paths
from quayside.workspace import new_shared_path

# Location of the lineage metadata within a directory of monthly bundles.
ORIGINS, ORIGINS_FILE = "_origins", "origins.json"

MonthFolders = Mapping[str, list[str]]


def month_folders(store: Store) -> MonthFolders:
    """Map each month to the partition paths its reports read. Paths are relative to the store root, which may move."""

    def get_relative_paths(name: str) -> dict[str, str]:
        table_path = f"{posixpath.basename(store.folder)}/{name}"
        partition_paths = get_partition_paths(store.spark, f"{store.folder}/{name}")
        return {
            value: posixpath.normpath(f"{table_path}/{path}")
            for value, path in partition_paths.items()
        }

    paths_by_month = defaultdict(list)
    bill_table_paths = [get_relative_paths(name) for name in BILL_TABLES]
    has_paid_operations = exists(store.spark, f"{store.folder}/{PAID_OPERATIONS}")
    for name in (
        ("operations", PAID_OPERATIONS) if has_paid_operations else ("operations",)
    ):
        for period, path in get_relative_paths(name).items():
            paths_by_month[period].append(path)
    for period, partitions in (
        store.plain(BILLING_CALENDAR).select("period", "shelves").collect()
    ):
        paths_by_month[period] += [
            paths[partition]
            for paths in bill_table_paths
            for partition in partitions
            if partition in paths
        ]
    return dict(paths_by_month)


def find_changed_months(before: MonthFolders, after: MonthFolders) -> list[str]:
    """Return the months whose partition paths changed, including new months and months that no longer have rows."""
    return sorted(
        period
        for period in before.keys() | after.keys()
        if before.get(period) != after.get(period)
    )


def diff_ledgers(
    old_store: Store, new_store: Store, scope: ClientScope | None = None
) -> DataFrame:
    """Return the ledger lines that differ between two revisions, with ``change`` set to ``added`` or ``withdrawn``.

    An updated line appears as a withdrawal and an addition. Identical lines are aggregated into one row,
    with the net number added or withdrawn in ``line_count``.
    """
    periods = find_changed_months(
        *run_concurrently(
            partial(month_folders, old_store), partial(month_folders, new_store)
        )
    )

    def build_signed_ledger(store: Store, sign: int) -> DataFrame:
        return store.ledger(F.col("period").isin(periods), scope).withColumn(
            "sign", F.lit(sign)
        )

    old_ledger, new_ledger = run_concurrently(
        partial(build_signed_ledger, old_store, -1),
        partial(build_signed_ledger, new_store, 1),
    )
    ledger_columns = new_ledger.drop("sign").columns
    net_changes = (
        old_ledger.unionByName(new_ledger)
        .groupBy(*ledger_columns)
        .agg(F.sum("sign").alias("net"))
        .filter("net <> 0")
    )
    change_type = F.when(F.col("net") > 0, "added").otherwise("withdrawn")
    return net_changes.select(
        change_type.alias("change"), F.abs("net").alias("line_count"), *ledger_columns
    )


def restate_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    since: int,
    scope: ClientScope | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write corrections for clients who received the ledger from an earlier revision of the store at ``data_dir``.

    Applying the withdrawals and additions to that ledger yields the current ledger. Only the months that
    changed after revision ``since`` are read.
    """
    corrections = diff_ledgers(
        Store.open(spark, data_dir, since), Store.open(spark, data_dir), scope
    )
    return write_bundle(
        {"corrections": corrections},
        output or new_shared_path(spark, "restated-ledger"),
    )["corrections"]


def update_monthly_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    scope: ClientScope | None = None,
    as_of: date = CUT_OFF,
    review: ReviewCallback | None = None,
) -> DataFrame:
    """Republish only stale monthly bundles from the store at ``data_dir``, and return each month's status.

    The first run publishes all months, as does a run with a different store, scope or ``as_of`` date. Lineage
    metadata is written only after the bundles are published, so the next run recovers from a failed one.
    """
    lineage_dir = f"{output}/{ORIGINS}"
    current_paths = month_folders(Store.open(spark, data_dir))
    scope_params = {
        field: list(values) for field, values in vars(scope or ClientScope()).items()
    }
    request = {
        "store": qualify_path(spark, data_dir),
        "as_of": as_of.isoformat(),
        **scope_params,
    }
    published_paths = {}
    if get_current_revision(spark, lineage_dir):
        lineage = json.loads(
            read_bytes(spark, f"{current_folder(spark, lineage_dir)}/{ORIGINS_FILE}")
        )
        published_paths = (
            lineage["months"]
            if lineage["request"] == request
            else dict.fromkeys(lineage["months"], [])
        )

    if stale_periods := find_changed_months(published_paths, current_paths):
        publish_monthly_reports(
            spark,
            data_dir,
            periods=stale_periods,
            scope=scope,
            as_of=as_of,
            review=review,
            output=output,
        )
        run = PublishRun(spark, lineage_dir)
        write_bytes(
            spark,
            f"{run.staging}/{ORIGINS_FILE}",
            json.dumps({"request": request, "months": current_paths}).encode(),
        )
        run.publish()
    status_rows = [
        (period, period in stale_periods)
        for period in sorted({*current_paths, *stale_periods})
    ]
    return literal_table(spark, "period string, republished boolean", status_rows)
