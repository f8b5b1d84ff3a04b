"""Streaming jobs that update vendor spend and portal matches as payments are recorded."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.dates import calendar_days, parse_date, period_of
from quayside.functions.keys import (
    normalized_key,
    invoice_key,
    non_placeholder_key,
    stripped_key,
)
from quayside.functions.money import or_zero, sum_money
from quayside.operators.columns import union_by_name
from quayside.operators.filters import filter_not_null
from quayside.operators.joins import lookup
from quayside.operators.prefilter import bloom_prefilter
from quayside.operators.skew import HotKeys, find_hot_keys
from quayside.plans.documents import clean_portal
from quayside.plans.spend import get_invoice_clients
from quayside.session import run_concurrently
from quayside.sources.sinks import collect_periods
from quayside.streaming.runtime import (
    append_batch,
    build_static_lookup,
    keep_batch,
    merge_batch,
    open_layered_table,
    read_appended,
    start,
)
from quayside.workspace import stage_table

UNASSIGNED = "UNASSIGNED"
MATCH_WINDOW = timedelta(days=90)
BILL_KEY = ("invoice", "amount")


def start_expense_totals(
    payments: DataFrame, operations: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly vendor spend per client, deduplicating bills by tax UUID.

    Payments must arrive in ``payment_id`` order. Duplicates of an earlier UUID are stored under
    ``repeats``. A duplicate may arrive years later, so the state retains each UUID's first payment ID
    indefinitely. Each batch receives its payments along with the state rows for their UUIDs.
    """
    read_clients = build_static_lookup(get_invoice_clients(operations), "invoice")
    bills_df = payments.withColumn("uuid", non_placeholder_key("uuid"))
    first_payments_df = (
        filter_not_null(bills_df, "uuid")
        .groupBy("uuid")
        .agg(F.min("payment_id").alias("first_payment_id"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = stage_table(
            batch_df.withColumn("invoice", normalized_key("invoice_key")), "batch"
        )
        hot_keys = find_hot_keys(staged_df, ["invoice"])
        flagged_df = stage_table(
            _add_client_and_period(
                _flag_repeat_payments(staged_df), read_clients(staged_df), hot_keys
            ),
            "charged-payments",
        )
        is_duplicate = F.col("is_repeat")
        increments_df = flagged_df.groupBy("client", "period").agg(
            F.count_if(~is_duplicate).alias("payment_count"),
            sum_money("total", ~is_duplicate).alias("total"),
            F.count_if(is_duplicate).alias("repeat_count"),
        )
        run_concurrently(
            partial(
                append_batch,
                f"{output}/repeats",
                flagged_df.filter(is_duplicate).drop("is_repeat"),
                batch_id,
            ),
            partial(
                merge_batch,
                f"{output}/totals",
                _aggregate_increments,
                increments_df,
                batch_id,
            ),
        )

    payments_df = bills_df.select(
        "payment_id", "uuid", "invoice_key", "expense_date", "recorded_at", "total"
    )
    return start(
        union_by_name([payments_df, first_payments_df])
        .writeStream.outputMode("update")
        .foreachBatch(process_batch),
        output,
        every,
    )


def read_expense_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return the current payment count, spend and duplicate count per client and month."""
    return open_layered_table(spark, f"{output}/totals", _aggregate_increments).read()


def read_duplicate_bills(spark: SparkSession, output: str) -> DataFrame:
    """Return the duplicate payments excluded from the totals, each with its bill's ``first_payment_id``."""
    return read_appended(spark, f"{output}/repeats")


def start_portal_matches(
    payments: DataFrame,
    portal: DataFrame,
    operations: DataFrame,
    output: str,
    window: timedelta = MATCH_WINDOW,
    every: str | None = None,
) -> StreamingQuery:
    """Match payments to portal bills with the same shipment and amount, at most ``window`` apart.

    Either side may arrive first or arbitrarily late. Both are partitioned by month, and each batch looks up
    only its own keys in the months within the window. These are batch joins, so hot keys are salted.

    Portal rows are enriched with invoices, rather than payments with shipments. Payments are therefore
    only shuffled on the composite key of invoice and amount, which reduces skew from standing accounts.
    """
    shipment_invoices_df = operations.select(
        stripped_key("reference").alias("reference"), invoice_key().alias("invoice")
    )
    read_invoices = build_static_lookup(
        filter_not_null(shipment_invoices_df, "reference", "invoice").distinct(),
        "reference",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_time = F.coalesce("recorded_at", "fetched_at")
        staged_df = stage_table(
            batch_df.withColumn("period", period_of(event_time)), "batch"
        )
        new_payments_df = filter_not_null(staged_df, "payment_id").select(
            *payments_df.columns, "period"
        )
        new_bills_df = filter_not_null(staged_df, "portal_id").select(
            *bills_df.columns, "period"
        )
        new_bills_df = lookup(
            new_bills_df,
            read_invoices(new_bills_df),
            ["reference"],
            "inner",
            salt="rows",
        )
        read_payments, read_bills, periods = run_concurrently(
            partial(
                keep_batch,
                f"{output}/kept_payments",
                new_payments_df,
                batch_id,
                "period",
            ),
            partial(
                keep_batch, f"{output}/kept_bills", new_bills_df, batch_id, "period"
            ),
            partial(_get_periods_within_window, staged_df, event_time, window),
        )
        append_batch(
            f"{output}/pairs",
            find_new_matches(
                read_payments(periods), read_bills(periods), batch_id, window
            ),
            batch_id,
        )

    payments_df = filter_not_null(payments, normalized_key("invoice_key")).select(
        "payment_id",
        normalized_key("invoice_key").alias("invoice"),
        or_zero("total").alias("amount"),
        "recorded_at",
    )
    accepted_df = clean_portal(portal, "fetched_at").filter("accepted")
    bills_df = accepted_df.select("portal_id", "reference", "amount", "fetched_at")
    return start(
        union_by_name([payments_df, bills_df]).writeStream.foreachBatch(process_batch),
        output,
        every,
    )


def find_new_matches(
    payments_df: DataFrame,
    bills_df: DataFrame,
    version: int,
    window: timedelta = MATCH_WINDOW,
) -> DataFrame:
    """Return the matching payment and bill pairs whose later-arriving side was stored in ``version``."""
    is_new = F.col("version") == version
    tolerance = _to_interval(window)

    def join_candidates(
        new_df: DataFrame, time: str, stored_df: DataFrame
    ) -> DataFrame:
        pruned_df = stored_df.filter(
            F.col("period").isin(
                _get_periods_within_window(new_df, F.col(time), window)
            )
        )
        candidates_df = bloom_prefilter(
            pruned_df, F.xxhash64(*BILL_KEY), new_df, F.xxhash64(*BILL_KEY)
        )
        return lookup(
            new_df,
            candidates_df.drop("period", "version"),
            BILL_KEY,
            "inner",
            salt="rows",
        )

    joined_dfs = run_concurrently(
        partial(
            join_candidates,
            payments_df.filter(is_new),
            "recorded_at",
            bills_df.filter(~is_new),
        ),
        partial(join_candidates, bills_df.filter(is_new), "fetched_at", payments_df),
    )
    is_within_window = F.col("fetched_at").between(
        F.col("recorded_at") - tolerance, F.col("recorded_at") + tolerance
    )
    lag_days = calendar_days(F.to_date("recorded_at"), F.to_date("fetched_at")).alias(
        "lag_days"
    )
    return (
        union_by_name(joined_dfs)
        .filter(is_within_window)
        .select("payment_id", "portal_id", "reference", "amount", lag_days)
    )


def read_portal_matches(spark: SparkSession, output: str) -> DataFrame:
    """Return all matches between payments and portal bills found so far."""
    return read_appended(spark, f"{output}/pairs")


def _to_interval(window: timedelta) -> Column:
    return F.expr(f"INTERVAL {int(window.total_seconds())} SECONDS")


def _get_periods_within_window(
    rows: DataFrame, time: Column, window: timedelta
) -> list[str]:
    """Return the periods within ``window`` of any row's event time."""
    start_date = F.trunc(F.to_date(time - _to_interval(window)), "month")
    end_date = F.to_date(time + _to_interval(window))
    months_df = rows.select(
        F.explode(F.sequence(start_date, end_date, F.expr("INTERVAL 1 MONTH"))).alias(
            "month"
        )
    )
    return collect_periods(months_df.select(period_of("month").alias("period")))


def _flag_repeat_payments(batch_df: DataFrame) -> DataFrame:
    """Flag duplicates by joining a batch's payments to its state rows, which hold each UUID's first payment ID."""
    payments_df = batch_df.filter(F.isnotnull("payment_id")).drop("first_payment_id")
    first_payments_df = batch_df.filter(F.isnull("payment_id")).select(
        "uuid", "first_payment_id"
    )
    is_duplicate = F.coalesce(
        F.col("first_payment_id") < F.col("payment_id"), F.lit(False)
    )
    return lookup(payments_df, first_payments_df, ["uuid"], salt="rows").withColumn(
        "is_repeat", is_duplicate
    )


def _add_client_and_period(
    payments: DataFrame, clients_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add each payment's ``client`` and the ``period`` of its expense date, falling back to ``recorded_at``."""
    enriched_df = lookup(
        payments, clients_df, ["invoice"], salt="rows", hot=hot_keys
    ).drop("invoice")
    period = period_of(F.coalesce(parse_date("expense_date"), F.to_date("recorded_at")))
    return enriched_df.fillna(UNASSIGNED, ["client"]).withColumn("period", period)


def _aggregate_increments(increments: DataFrame) -> DataFrame:
    return increments.groupBy("client", "period").agg(
        F.sum("payment_count").alias("payment_count"),
        sum_money("total").alias("total"),
        F.sum("repeat_count").alias("repeat_count"),
    )
