"""Receivables aging per client, updated from late and out-of-order balance changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.dates import calendar_days
from quayside.functions.money import sum_money
from quayside.operators.dedup import keep_latest
from quayside.operators.joins import lookup
from quayside.operators.prefilter import bloom_semi_join
from quayside.plans.balances import CHANGE_ORDER
from quayside.plans.receivables import (
    get_aged_invoices,
    aggregate_aging_buckets,
    balance_flags,
)
from quayside.session import run_concurrently
from quayside.sources.tables import literal_table
from quayside.sources.versions import VersionedTable
from quayside.streaming.runtime import (
    build_static_lookup,
    merge_batch,
    open_layered_table,
    make_upsert_merge,
    start,
)
from quayside.workspace import stage_table

INVOICE_KEY = ("receivable_id",)
DUE_KEY = ("client", "due_on")


def start_receivables_aging(
    changes: DataFrame, receivables: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each client's receivables aging as of the latest change date seen.

    The job stores the latest change per invoice and the balance per client and due date. Each batch
    upserts the invoices and applies the resulting deltas to the balances. Aging is then computed
    from the due date balances alone, so unchanged invoices do not need to be reread.
    """
    read_terms = build_static_lookup(
        get_aged_invoices(receivables).select(*INVOICE_KEY, *DUE_KEY), *INVOICE_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        latest_df = stage_table(
            _get_latest_changes(batch_df.drop("recorded_at")), "batch"
        )
        invoice_table = open_layered_table(
            spark, f"{output}/invoices", make_upsert_merge(INVOICE_KEY), batch_id
        )
        matched_df = lookup(latest_df, read_terms(latest_df), INVOICE_KEY, "inner")
        previous_df = (
            invoice_table.merge(
                bloom_semi_join(invoice_table.layers(), latest_df, *INVOICE_KEY)
            )
            if batch_id
            else matched_df.limit(0)
        )
        updated_df = stage_table(
            _get_latest_changes(previous_df.unionByName(matched_df)), "balances"
        )
        deltas_df = _aggregate_balances(
            _to_signed_deltas(updated_df, 1).unionByName(
                _to_signed_deltas(previous_df, -1)
            )
        )
        deltas_df = deltas_df.filter("balance <> 0 OR open <> 0 OR owed <> 0")
        as_of, *_ = run_concurrently(
            partial(
                _advance_as_of_date,
                VersionedTable(spark, f"{output}/clock", batch_id),
                latest_df,
                batch_id,
            ),
            partial(invoice_table.add, updated_df, batch_id),
            partial(
                merge_batch,
                f"{output}/due_dates",
                _aggregate_balances,
                deltas_df,
                batch_id,
            ),
        )
        balances_df = open_layered_table(
            spark, f"{output}/due_dates", _aggregate_balances, batch_id + 1
        ).read()
        aging_df = aggregate_aging_buckets(
            balances_df.withColumn("days_overdue", calendar_days("due_on", as_of))
        )
        report_df = aging_df.select(
            "client", as_of.alias("as_of"), *aging_df.columns[1:]
        )
        VersionedTable(spark, f"{output}/aging").commit(report_df, batch_id)

    return start(changes.writeStream.foreachBatch(process_batch), output, every)


def read_receivables_aging(spark: SparkSession, output: str) -> DataFrame:
    """Return the current aging for each client with an open invoice."""
    return VersionedTable(spark, f"{output}/aging").snapshot()


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return keep_latest(changes, INVOICE_KEY, CHANGE_ORDER)


def _to_signed_deltas(invoices_df: DataFrame, sign: int) -> DataFrame:
    metrics = {"balance": F.col("balance"), **balance_flags("balance")}
    return invoices_df.select(
        *DUE_KEY, *((metric * sign).alias(name) for name, metric in metrics.items())
    )


def _aggregate_balances(figures: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in ("open", "owed"))
    return figures.groupBy(*DUE_KEY).agg(sum_money("balance").alias("balance"), *counts)


def _advance_as_of_date(
    clock: VersionedTable, changes: DataFrame, batch_id: int
) -> Column:
    """Commit the latest change date seen so far and return it as a literal column."""
    dates_df = changes.select(F.to_date("changed_at").alias("as_of"))
    latest_date = (
        (dates_df.union(clock.snapshot()) if batch_id else dates_df)
        .agg(F.max("as_of"))
        .first()[0]
    )
    clock.commit(literal_table(clock.spark, "as_of date", [(latest_date,)]), batch_id)
    return F.lit(latest_date).cast("date")
