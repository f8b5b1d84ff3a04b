"""Incrementally refresh a store with late-arriving, updated and deleted rows, without a full reload.

A row's partition and quarantine status depend only on the other rows of its invoice. A refresh therefore
reprocesses the invoices referenced by incoming or removed rows: all of their rows, stored or quarantined,
are validated and loaded again. Partitions that lose or gain a row are rewritten, and the new revision
references all other partitions from earlier revisions. Only keys and dates are read from those
unchanged partitions.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import MissingInputError, QuaysideError
from quayside.operators.columns import require_columns, union_by_name
from quayside.operators.filters import filter_not_null
from quayside.operators.joins import lookup
from quayside.operators.prefilter import (
    bloom_semi_join,
    bloom_prefilter,
    split_by_bloom_filter,
)
from quayside.plans.billing_load import (
    billing_calendar,
    get_partition_column,
    typed_columns,
    write_billing_tables,
)
from quayside.plans.clearance import paid_operations
from quayside.plans.goods import resolve_description
from quayside.plans.monthly_reports import LABEL_TABLES
from quayside.plans.publishing import build_month_calendar
from quayside.plans.store import BILLING_CALENDAR, PAID_CALENDAR, PAID_OPERATIONS, Store
from quayside.session import run_concurrently
from quayside.sources.bundles import PublishRun
from quayside.sources.files import exists
from quayside.sources.sinks import write_table, write_tables
from quayside.sources.tables import SCHEMAS, literal_table, read_table, table_path
from quayside.sources.warehouse import (
    TableLayout,
    replace_table_partitions,
    save_table,
    read_table_layout,
)
from quayside.workspace import new_shared_path, stage_table

# Upsert keys: incoming rows replace all existing rows with the same key. Stamps have no id and use their header's.
SOURCE_KEYS = {
    "operations": "operation_id",
    "payments": "payment_id",
    "invoices": "invoice_id",
    "invoice_stamps": "invoice_id",
}
INVOICE_LINKED_TABLES = ("operations", "payments", "invoices")
ENTRY_REFERENCES_TABLE = "entry_references"
# Rows deleted at the source, identified by table name and key.
WITHDRAWALS = "withdrawals"
WITHDRAWAL_COLUMNS = "source string, id bigint"

Tables = Mapping[str, DataFrame]


def apply_extract(spark: SparkSession, extract: Tables, path: str) -> Store:
    """Upsert an extract into the store at ``path`` and publish a revision equivalent to a full reload.

    The extract may contain any of the four billing tables, and applying it is idempotent. All stamps of an invoice
    header must be sent together. For a report store, operations must come with all ``entry_references`` of their
    shipments; notes on other operations are not applied until the next load. On failure, the store is unchanged.

    Deletes in ``withdrawals`` are applied first, so a row that is both deleted and upserted is kept. Null and
    unknown ids are ignored. Rows orphaned by a delete are quarantined.
    """
    if not extract.keys() & {*SOURCE_KEYS, WITHDRAWALS}:
        raise MissingInputError(
            f"the extract has none of {', '.join(SOURCE_KEYS)} and {WITHDRAWALS}"
        )
    store = Store.open(spark, path)
    has_reports = exists(spark, f"{store.folder}/{PAID_OPERATIONS}")
    if (
        has_reports
        and "operations" in extract
        and ENTRY_REFERENCES_TABLE not in extract
    ):
        raise MissingInputError(
            f"operations for a report store need their {ENTRY_REFERENCES_TABLE}"
        )
    extract = {
        name: literal_table(spark, SCHEMAS[name])
        for name in (*SOURCE_KEYS, ENTRY_REFERENCES_TABLE)
    } | dict(extract)
    deleted_keys = _get_deleted_keys(
        extract.get(WITHDRAWALS, literal_table(spark, WITHDRAWAL_COLUMNS))
    )
    quarantined = _build_tables_concurrently(
        lambda name: store.plain(f"quarantine/{name}"), SOURCE_KEYS
    )

    def stage_incoming(name: str) -> DataFrame:
        columns = quarantined[name].drop("reason").columns
        return stage_table(
            require_columns(extract[name], columns, name).select(*columns), name
        )

    incoming = _build_tables_concurrently(stage_incoming, SOURCE_KEYS)
    run = PublishRun(spark, path)
    keys_to_remove = {
        name: incoming[name].select(key).union(deleted_keys[name])
        for name, key in SOURCE_KEYS.items()
    }
    steps = [
        partial(
            _refresh_billing, store, quarantined, keys_to_remove, incoming, run.staging
        )
    ]
    if has_reports:
        operation_changes = keys_to_remove["operations"], incoming["operations"]
        steps.append(
            partial(
                _refresh_paid,
                store,
                *operation_changes,
                extract[ENTRY_REFERENCES_TABLE],
                run.staging,
            )
        )
    run_concurrently(*steps)
    return _commit_revision(store, run)


def _commit_revision(store: Store, run: PublishRun) -> Store:
    """Publish the staged revision, failing if another run has published since ``store`` was opened."""
    if Store.open(store.spark, run.output) != store:
        raise QuaysideError(
            f"another run has published {run.output} meanwhile; run this one again"
        )
    return Store(store.spark, run.publish())


def _get_deleted_keys(withdrawals: DataFrame) -> Tables:
    deletes = require_columns(withdrawals, ["source", "id"], WITHDRAWALS)
    if invalid_row := deletes.filter(
        F.isnull("source") | ~F.col("source").isin(*SOURCE_KEYS)
    ).first():
        raise QuaysideError(
            f"rows cannot be withdrawn from {invalid_row.source}, only from {', '.join(SOURCE_KEYS)}"
        )
    valid = filter_not_null(deletes, "id")
    return {
        name: valid.filter(F.col("source") == name).select(F.col("id").cast("long"))
        for name in SOURCE_KEYS
    }


def _refresh_billing(
    store: Store, aside: Tables, going: Tables, arrived: Tables, folder: str
) -> None:
    """Write the billing tables, removing the keys in ``going`` and inserting the rows in ``arrived``.

    ``aside`` holds the currently quarantined rows of each table.
    """
    spark = store.spark
    affected = _find_rows_to_reprocess(store, aside, going, arrived)

    def merge_affected_rows(name: str) -> DataFrame:
        (key, partition_col), columns = affected[name].columns, arrived[name].columns
        stored = store.table(name).filter(
            F.col(partition_col).isin(
                _collect_partition_values(affected[name], partition_col)
            )
            & (F.col("copy_no") == 0)
        )
        existing = stored.select(*columns).union(aside[name].select(*columns))
        unchanged = bloom_semi_join(existing, affected[name], key).join(
            going[name], key, "left_anti"
        )
        return arrived[name].unionByName(unchanged)

    revalidated = Store(spark, new_shared_path(spark, "reopened-invoices"))
    buckets = read_table_layout(spark, f"{store.folder}/operations").buckets
    write_billing_tables(
        _build_tables_concurrently(merge_affected_rows, SOURCE_KEYS),
        revalidated.folder,
        buckets,
    )

    def write_partitions(name: str) -> None:
        refreshed = _rewrite_partitions(
            store, name, affected[name], revalidated.table(name), folder
        )
        if name == "operations":
            write_table(
                billing_calendar(refreshed.filter(F.col("copy_no") == 0)),
                f"{folder}/{BILLING_CALENDAR}",
            )

    def write_quarantine(name: str) -> None:
        unaffected = aside[name].join(
            affected[name].select(SOURCE_KEYS[name]), SOURCE_KEYS[name], "left_anti"
        )
        write_table(
            revalidated.plain(f"quarantine/{name}").unionByName(unaffected),
            f"{folder}/quarantine/{name}",
        )

    write_metrics = partial(
        write_table, revalidated.plain("figures"), f"{folder}/figures"
    )
    run_concurrently(
        *(
            partial(step, name)
            for step in (write_partitions, write_quarantine)
            for name in SOURCE_KEYS
        ),
        write_metrics,
    )


def _find_rows_to_reprocess(
    store: Store, aside: Tables, going: Tables, arrived: Tables
) -> Tables:
    """Return the keys to revalidate for each source table, along with their current partition, if any."""
    changed_keys = {
        **going,
        "invoices": going["invoices"].union(going["invoice_stamps"]),
    }

    def get_row_locations(name: str) -> DataFrame:
        rows = union_by_name(
            [store.table(name), aside[name].withColumns(typed_columns(name))]
        )
        return rows.select(SOURCE_KEYS[name], get_partition_column(name), "invoice")

    def find_previous_rows(name: str) -> DataFrame:
        return stage_table(
            bloom_semi_join(
                get_row_locations(name), changed_keys[name], SOURCE_KEYS[name]
            ),
            "resent-rows",
        )

    previous_rows = _build_tables_concurrently(
        find_previous_rows, INVOICE_LINKED_TABLES
    )
    typed_incoming = (
        arrived[name].withColumns(typed_columns(name)) for name in INVOICE_LINKED_TABLES
    )
    invoice_refs = union_by_name(
        rows.select("invoice") for rows in (*previous_rows.values(), *typed_incoming)
    )
    invoices = stage_table(
        filter_not_null(invoice_refs, "invoice").distinct(), "invoices"
    )
    invoice_count = invoices.count()

    def find_affected_rows(name: str) -> DataFrame:
        candidates = bloom_prefilter(
            get_row_locations(name), "invoice", invoices, "invoice", invoice_count
        )
        invoice_rows = lookup(
            candidates, invoices, ["invoice"], "left_semi", salt="rows"
        )
        rows = union_by_name([invoice_rows, previous_rows[name], changed_keys[name]])
        return stage_table(
            rows.select(SOURCE_KEYS[name], get_partition_column(name)).distinct(),
            "reopened-rows",
        )

    affected = _build_tables_concurrently(find_affected_rows, INVOICE_LINKED_TABLES)
    return affected | {"invoice_stamps": affected["invoices"]}


def _refresh_paid(
    store: Store, going: DataFrame, operations: DataFrame, notes: DataFrame, folder: str
) -> None:
    row_locations = store.table(PAID_OPERATIONS).select("operation_id", "period")
    replaced = stage_table(
        bloom_semi_join(row_locations, going, "operation_id"), "resent-rows"
    )
    paid = stage_table(
        resolve_description(paid_operations(operations), notes, selective=True),
        "paid-operations",
    )
    calendar = build_month_calendar(
        _rewrite_partitions(store, PAID_OPERATIONS, replaced, paid, folder), "paid_on"
    )
    label_tables = {name: store.plain(name) for name in LABEL_TABLES}
    write_tables(
        {PAID_CALENDAR: calendar.filter("row_count > 0"), **label_tables}, folder
    )


def _rewrite_partitions(
    store: Store, name: str, removed: DataFrame, added: DataFrame, folder: str
) -> DataFrame:
    """Rewrite the partitions that lose or gain rows, and return the full updated table.

    ``removed`` holds the ``(key, partition)`` pairs of the rows to delete.
    """
    (key, partition_col), table = removed.columns, store.table(name)
    affected_partitions = _collect_partition_values(
        removed.select(partition_col).union(added.select(partition_col)), partition_col
    )
    candidates, unaffected = split_by_bloom_filter(
        table.filter(F.col(partition_col).isin(affected_partitions)), key, removed, key
    )
    rows = added.unionByName(unaffected).unionByName(
        candidates.join(removed.select(key), key, "left_anti")
    )
    relative_source_path = f"../../{posixpath.basename(store.folder)}/{name}"
    replace_table_partitions(
        f"{store.folder}/{name}",
        affected_partitions,
        rows,
        f"{folder}/{name}",
        relative_source_path,
    )
    return rows.unionByName(
        table.filter(~F.col(partition_col).isin(affected_partitions))
    )


def _collect_partition_values(rows: DataFrame, by: str) -> list[str]:
    """Collect the distinct non-null values of partition column ``by``; there are at most two per month of data."""
    return [
        value for (value,) in filter_not_null(rows.select(by), by).distinct().collect()
    ]


def _build_tables_concurrently(
    build_table: Callable[[str], DataFrame], names: Iterable[str]
) -> dict[str, DataFrame]:
    names = list(names)
    return dict(
        zip(names, run_concurrently(*(partial(build_table, name) for name in names)))
    )


def refresh_store(spark: SparkSession, data_dir: str, *, output: str) -> DataFrame:
    """Upsert a folder of late-arriving and updated rows into a store, and return metrics for the affected invoices.

    The folder may contain any of the four billing tables. Rows are upserted by id, and stamps replace all existing
    stamps of their invoice header. An optional ``withdrawals`` table lists rows to delete by ``source`` table and
    ``id``. Only the affected partitions are rewritten.
    """
    available = (
        name
        for name in (*SOURCE_KEYS, ENTRY_REFERENCES_TABLE)
        if exists(spark, table_path(data_dir, name))
    )
    extract = _build_tables_concurrently(
        lambda name: read_table(
            spark, data_dir, name, () if name in SOURCE_KEYS else None
        ),
        available,
    )
    if exists(spark, withdrawals_path := table_path(data_dir, WITHDRAWALS)):
        extract[WITHDRAWALS] = spark.read.parquet(withdrawals_path)
    return apply_extract(spark, extract, output).plain("figures")


def compact_store(
    spark: SparkSession, data_dir: str, *, buckets: int | None = None
) -> DataFrame:
    """Compact the store in a folder into a self-contained revision, and return the load metrics.

    Earlier revisions can then be expired. The store's own rows, including quarantined ones, are validated and
    loaded again, so no source data is needed. By default, ``buckets`` is derived from the store's current size.
    """
    store = Store.open(spark, data_dir)
    run = PublishRun(spark, data_dir)

    def reconstruct_source(name: str) -> DataFrame:
        quarantined = store.plain(f"quarantine/{name}").drop("reason")
        return (
            store.table(name)
            .filter(F.col("copy_no") == 0)
            .select(*quarantined.columns)
            .union(quarantined)
        )

    steps = [
        partial(
            write_billing_tables,
            _build_tables_concurrently(reconstruct_source, SOURCE_KEYS),
            run.staging,
            buckets,
        )
    ]
    if exists(spark, f"{store.folder}/{PAID_OPERATIONS}"):
        paid_table_args = (
            store.table(PAID_OPERATIONS),
            f"{run.staging}/{PAID_OPERATIONS}",
            TableLayout("period"),
        )
        lookup_tables = _build_tables_concurrently(
            store.plain, (PAID_CALENDAR, *LABEL_TABLES)
        )
        steps += [
            partial(save_table, *paid_table_args),
            partial(write_tables, lookup_tables, run.staging),
        ]
    run_concurrently(*steps)
    return _commit_revision(store, run).plain("figures")
