"""Load the ledger's four sources into the typed store and reconcile row counts and amounts.

A source that may change between scans, such as a view, is scanned once and staged. Each row is either stored or
quarantined with a reason. Validation uses only the keys, so full operation and payment rows are shuffled just
once, into their buckets. See ``store`` for the layout of the stored tables.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import parse_date, period_of
from quayside.functions.keys import normalized_key, header_key, invoice_key
from quayside.functions.money import sum_money
from quayside.operators.columns import union_by_name
from quayside.operators.filters import filter_not_null
from quayside.operators.joins import lookup
from quayside.operators.prefilter import bloom_semi_join
from quayside.plans.ledger import BILL_TABLES, LEDGER_INPUTS
from quayside.plans.publishing import build_month_calendar
from quayside.plans.store import BILLING_CALENDAR, BITMAP_KEY, Store, ledger_from_store
from quayside.session import run_concurrently, get_min_split_rows
from quayside.sources.accounting import (
    READ,
    SET_ASIDE,
    STORED,
    LoadAudit,
    reconcile_load_audits,
)
from quayside.sources.bundles import PublishRun
from quayside.sources.sinks import write_table
from quayside.sources.tables import read_table, read_tables
from quayside.sources.warehouse import TableLayout, save_table
from quayside.workspace import new_shared_path, stage_table

# The amount column used to reconcile each source, if it has one.
AMOUNT_COLUMNS = {
    "operations": "fee_total",
    "payments": "total",
    "invoices": None,
    "invoice_stamps": None,
}
NO_PERIOD = "NONE"
# A single task sorts and joins a bucket's files across all months read, so together they must fit in its memory.
ROWS_PER_BUCKET = 400_000
MIN_BUCKETS = 2
MAX_BUCKETS = 100_000
# Cells are hashed into buckets, so having several per bucket reduces skew.
CELLS_PER_BUCKET = 4
GRID_SIZE_COLUMNS = ("grid_rows", "grid_columns")


def write_billing_tables(
    sources: Mapping[str, DataFrame],
    folder: str,
    buckets: int | None = None,
    *,
    fixed: bool = False,
) -> None:
    """Write the four tables, their ``quarantine``, a calendar and the audit ``figures`` to a new folder.

    Set ``fixed`` to skip staging when the sources return the same rows on every scan, as Parquet files do.
    Raises an error naming the source if the rows and amounts read differ from those stored plus those quarantined.
    """
    spark = sources["operations"].sparkSession
    audits = {
        name: LoadAudit(amount_column) for name, amount_column in AMOUNT_COLUMNS.items()
    }

    def ingest_source(name: str) -> DataFrame:
        if fixed:
            audits[name].take_stock(READ, sources[name])
            return sources[name].withColumns(typed_columns(name))
        return stage_table(
            audits[name].watch(READ, sources[name]).withColumns(typed_columns(name)),
            name,
        )

    typed_sources = run_concurrently(
        *(partial(ingest_source, name) for name in AMOUNT_COLUMNS)
    )
    max_row_count = max(audit.tally(READ).rows for audit in audits.values())
    buckets = buckets or choose_bucket_count(spark, max_row_count)
    valid, rejected = split_valid_and_rejected(*typed_sources, buckets)

    def write_valid(name: str) -> None:
        layout = TableLayout(get_partition_column(name), BITMAP_KEY, buckets)
        observe_stored = partial(
            audits[name].watch, STORED, counted=F.col("copy_no") == 0
        )
        save_table(
            valid[name], f"{folder}/{name}", layout, observe_stored, in_buckets=True
        )

    def write_rejected(name: str) -> None:
        rows = rejected[name].select("reason", *sources[name].columns).hint("rebalance")
        write_table(audits[name].watch(SET_ASIDE, rows), f"{folder}/quarantine/{name}")

    months = billing_calendar(valid["operations"].filter(F.col("copy_no") == 0))
    write_calendar = partial(write_table, months, f"{folder}/{BILLING_CALENDAR}")
    run_concurrently(
        *(
            partial(step, name)
            for step in (write_valid, write_rejected)
            for name in AMOUNT_COLUMNS
        ),
        write_calendar,
    )
    reconcile_load_audits(spark, audits, f"{folder}/figures")


def choose_bucket_count(spark: SparkSession, rows: int) -> int:
    """Choose a bucket count so that each bucket fits in one task and, given enough rows, every core gets one."""
    parallel_buckets = min(
        spark.sparkContext.defaultParallelism,
        rows // (ROWS_PER_BUCKET // CELLS_PER_BUCKET),
    )
    return min(
        MAX_BUCKETS,
        max(MIN_BUCKETS, parallel_buckets, math.ceil(rows / ROWS_PER_BUCKET)),
    )


def split_valid_and_rejected(
    operations: DataFrame,
    payments: DataFrame,
    invoices: DataFrame,
    stamps: DataFrame,
    buckets: int,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Split each typed source into valid rows, partitioned by bucket, and rejected rows with a ``reason``."""
    stamp_counts = stamps.groupBy("invoice_id").agg(F.count("*").alias("stamp_count"))
    headers = stage_table(lookup(invoices, stamp_counts, ["invoice_id"]), "headers")
    grids = stage_table(
        _compute_invoice_grids(
            operations, payments, headers, buckets * CELLS_PER_BUCKET
        ),
        "invoice-grids",
    )
    unbilled = grids.filter(F.isnull("shelf")).select("invoice")

    def match_stamps() -> DataFrame:
        billed_headers = lookup(
            headers.select("invoice_id", "invoice"),
            filter_not_null(grids, "shelf"),
            ["invoice"],
            "inner",
        )
        return stage_table(
            lookup(stamps, billed_headers, ["invoice_id"], salt="rows"), "stamps"
        )

    def find_orphan_rows(rows: DataFrame, key_count: int) -> DataFrame:
        missing_key = rows.filter(F.isnull("invoice")).withColumn(
            "reason", F.lit("no_key")
        )
        unmatched = bloom_semi_join(rows, unbilled, "invoice", key_count).withColumn(
            "reason", F.lit("no_operation")
        )
        return missing_key.unionByName(unmatched)

    stamps, unbilled_count = run_concurrently(match_stamps, unbilled.count)
    bucket_rows = partial(_partition_by_bucket, grids=grids, buckets=buckets)
    billed_stamps = filter_not_null(stamps, "shelf").withColumnRenamed(
        "first_period", "period"
    )
    valid = {
        "operations": bucket_rows(
            "operations", filter_not_null(operations, "invoiced_on")
        ),
        "payments": bucket_rows("payments", filter_not_null(payments, "invoice")),
        "invoices": bucket_rows("invoices", filter_not_null(headers, "invoice")),
        "invoice_stamps": _in_cells("invoice_stamps", billed_stamps).repartition(
            buckets, *BITMAP_KEY
        ),
    }
    rejected = {
        "operations": operations.filter(F.isnull("invoiced_on")).withColumn(
            "reason", F.lit("not_billed")
        ),
        "payments": find_orphan_rows(payments, unbilled_count),
        "invoices": find_orphan_rows(headers, unbilled_count),
        "invoice_stamps": stamps.filter(F.isnull("shelf")).withColumn(
            "reason", F.lit("no_invoice")
        ),
    }
    return valid, rejected


def summarize_load(store: Store) -> DataFrame:
    """Read back a store and its quarantine, and aggregate row counts and amounts by source, outcome and period."""

    def summarize_source(name: str) -> DataFrame:
        stored = (
            store.table(name)
            .filter(F.col("copy_no") == 0)
            .withColumn("reason", F.lit(STORED))
        )
        rejected = store.plain(f"quarantine/{name}").withColumn(
            "period", F.lit(NO_PERIOD)
        )
        keys = F.lit(name).alias("source"), F.col("reason").alias("outcome"), "period"
        amount = sum_money(AMOUNT_COLUMNS[name] or F.lit(0))
        return (
            union_by_name([stored, rejected])
            .groupBy(*keys)
            .agg(F.count("*").alias("row_count"), amount.alias("amount"))
        )

    return union_by_name(
        run_concurrently(*(partial(summarize_source, name) for name in AMOUNT_COLUMNS))
    )


def get_partition_column(name: str) -> str:
    """Return the partition column of a source's stored table."""
    return "period" if name == "operations" else "shelf"


def typed_columns(name: str) -> dict[str, Column]:
    """Return the derived key and date columns that the store adds to a source."""
    invoiced_on = parse_date("invoice_date")
    return {
        "operations": {
            "invoice": invoice_key(),
            "invoiced_on": invoiced_on,
            "period": period_of(invoiced_on),
        },
        "payments": {
            "invoice": normalized_key("invoice_key"),
            "billed_on": parse_date("expense_date"),
        },
        "invoices": {"invoice": header_key()},
        "invoice_stamps": {},
    }[name]


def _compute_invoice_grids(
    operations: DataFrame, payments: DataFrame, headers: DataFrame, max_splits: int
) -> DataFrame:
    """Compute the dimensions (``GRID_SIZE_COLUMNS``) of each invoice's salting grid.

    Invoices that are not skewed get a single cell. ``shelf`` is null for unbilled invoices.
    """

    def count_splits(rows: Column) -> Column:
        required_splits = F.ceil(rows / get_min_split_rows(operations.sparkSession))
        return F.least(F.greatest(required_splits, F.lit(1)), F.lit(max_splits)).cast(
            "int"
        )

    invoice_refs = union_by_name(
        [
            operations.select("invoice", "period"),
            payments.select("invoice", F.lit(1).alias("payment_count")),
            headers.select("invoice", "stamp_count"),
        ]
    )
    first, last = F.min("period"), F.max("period")
    grids = invoice_refs.groupBy("invoice").agg(
        F.when(first == last, first)
        .otherwise(F.concat(first, F.lit("-onward")))
        .alias("shelf"),
        first.alias("first_period"),
        count_splits(F.count("period")).alias("grid_rows"),
        count_splits(F.greatest(F.sum("payment_count"), F.sum("stamp_count"))).alias(
            "grid_columns"
        ),
    )
    return filter_not_null(grids, "invoice")


def _partition_by_bucket(
    name: str, rows: DataFrame, grids: DataFrame, buckets: int
) -> DataFrame:
    """Assign rows to grid cells and repartition by bucket, dropping payments and headers with no ``shelf``.

    Only the few skewed invoices affect cell assignment, so only their grids are broadcast. All other grids
    are joined within each bucket, which needs no extra shuffle. That sort-merge join leaves the rows ordered
    by cell, which saves the writer most of its more expensive sort.
    """
    cell_count = F.col("grid_rows") * F.col("grid_columns")
    skewed = F.broadcast(
        grids.filter(cell_count > 1).select("invoice", *GRID_SIZE_COLUMNS)
    )
    sizes = {
        column: F.coalesce(column, F.when(F.isnotnull("invoice"), 1))
        for column in GRID_SIZE_COLUMNS
    }
    salted = _in_cells(
        name, rows.join(skewed, "invoice", "left").withColumns(sizes)
    ).repartition(buckets, *BITMAP_KEY)

    cells = filter_not_null(grids, "shelf").withColumn(
        "cell", F.explode(F.sequence(F.lit(0), cell_count - 1))
    )
    period_columns = (
        () if name == "operations" else (F.col("first_period").alias("period"),)
    )
    # Without the distinct, both shuffles would feed the join directly and Spark would replan their partitioning.
    shelf_lookup = (
        cells.repartition(buckets, *BITMAP_KEY)
        .select(*BITMAP_KEY, "shelf", *period_columns)
        .distinct()
        .hint("merge")
    )
    joined = salted.join(
        shelf_lookup, list(BITMAP_KEY), "left" if name == "operations" else "inner"
    )
    return joined.select(
        *rows.columns,
        "shelf",
        "copy_no",
        "cell",
        *(["period"] if period_columns else []),
    )


def _in_cells(name: str, rows: DataFrame) -> DataFrame:
    """Replicate each row to every ``cell`` it belongs to. Operations with no invoice are distributed by hash."""
    height = F.col("grid_rows")
    width = F.col("grid_columns")
    copy_no = F.col("copy_no")
    if name == "operations":
        salt = F.hash("operation_id")
        copies = F.coalesce(width, F.lit(1))
        cell = F.coalesce(F.pmod(salt, height) * width + copy_no, salt)
    elif name == "invoices":
        copies, cell = height * width, copy_no
    else:
        salt = (
            F.hash("payment_id") if name == "payments" else F.hash("invoice_id", "uuid")
        )
        copies = height
        cell = copy_no * width + F.pmod(salt, width)
    salted = rows.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(0), copies - 1))
    ).withColumn("cell", cell)
    return salted.drop(*GRID_SIZE_COLUMNS)


def billing_calendar(billed: DataFrame) -> DataFrame:
    """Return the months that have stored operations, each with the partitions (``shelves``) of its invoices."""
    return build_month_calendar(
        billed, "invoiced_on", shelves=F.sort_array(F.collect_set("shelf"))
    ).filter("row_count > 0")


def load_billing_store(
    spark: SparkSession, data_dir: str, output: str, buckets: int | None = None
) -> Store:
    """Load ``data_dir`` as a new revision of the store at ``output``. On failure, the previous one stays current."""
    operations = read_table(spark, data_dir, "operations", LEDGER_INPUTS)
    sources = dict(
        zip(AMOUNT_COLUMNS, [operations, *read_tables(spark, data_dir, *BILL_TABLES)])
    )
    run = PublishRun(spark, output)
    write_billing_tables(sources, run.staging, buckets, fixed=True)
    return Store(spark, run.publish())


def checked_billing_load(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load operations, payments, invoices and stamps into a typed store, and return a load summary.

    Unbilled and unmatched rows are quarantined. The store is published only if row counts and amounts reconcile
    exactly. ``buckets`` sets how many tasks will join a month; by default it is derived from the data size.
    """
    return summarize_load(
        load_billing_store(
            spark, data_dir, output or new_shared_path(spark, "billing-store"), buckets
        )
    )


def stored_expense_ledger(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load a billing store, then write every month's ledger using only its bucketed tables."""
    output = output or new_shared_path(spark, "stored-ledger")
    load_billing_store(spark, data_dir, f"{output}/store")
    return ledger_from_store(spark, f"{output}/store", output=f"{output}/ledger")
