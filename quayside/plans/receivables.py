"""Accounts receivable reports: account statements, aging and unbilled deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import aging
from quayside.functions.dates import business_days, parse_date
from quayside.functions.keys import normalized_key
from quayside.functions.money import MONEY_TOTAL, or_zero, sum_money, whole_percent
from quayside.functions.text import normalize_text
from quayside.operators.columns import project_layout
from quayside.operators.filters import ClientScope, filter_client_scope, filter_not_null
from quayside.operators.joins import lookup
from quayside.operators.ordering import RunningSum, apply_group_windows, sort_key
from quayside.operators.rules import RULE_FIELDS, with_labels
from quayside.plans.clearance import with_dates
from quayside.plans.defaults import CUT_OFF
from quayside.session import run_concurrently
from quayside.sources.sinks import write_split, write_table
from quayside.sources.tables import literal_table, read_table, read_tables
from quayside.workspace import new_shared_path

ISSUED, DRAFT = "FACTURADA", "PROFORMA"
BUSINESS_LINE_RULES = "business_line"
NO_BUSINESS_LINE = "Sin Ubicación"
# Placeholder client for the header of a statement with no invoices.
NO_CLIENT = "N/A"

STATEMENT_INPUTS = (
    "receivable_id",
    "status",
    "client",
    "invoice_date",
    "credit_days",
    "balance",
    *RULE_FIELDS,
)
STATEMENT_ORDER = ("invoiced_on", "receivable_id")
STATEMENT_COLUMNS = """
    receivable_id client business_line invoice_no invoiced_on reference declaration_no goods order_no notes
    operation_type third_party fees extras vat settlement total balance
    due_on days_overdue aging_status alert shown_days running_balance uuid
""".split()


def is_issued() -> Column:
    """Return whether a receivable is an issued invoice, rather than a draft or a cancelled one."""
    return normalize_text("status") == ISSUED


def filter_billable(
    receivables: DataFrame, drafts_as_of: date | None = None
) -> DataFrame:
    """Return issued invoices that have a client, with ``client`` normalized and ``invoiced_on`` parsed.

    If ``drafts_as_of`` is set, also include drafts dated in that year or the previous one.
    """
    parsed_df = receivables.withColumns(
        {"client": normalized_key("client"), "invoiced_on": parse_date("invoice_date")}
    )
    is_billable = is_issued()
    if drafts_as_of:
        is_recent = F.year("invoiced_on").between(
            drafts_as_of.year - 1, drafts_as_of.year
        )
        is_billable |= (normalize_text("status") == DRAFT) & is_recent
    return parsed_df.filter(F.isnotnull("client") & is_billable)


def get_aged_invoices(receivables: DataFrame, as_of: date = CUT_OFF) -> DataFrame:
    """Return issued invoices with ``due_on``, signed ``days_overdue`` and ``aging_status`` added."""
    return (
        filter_billable(receivables)
        .withColumn("due_on", aging.due_date("invoiced_on", "credit_days"))
        .withColumn("days_overdue", aging.days_overdue("due_on", as_of))
        .withColumn("aging_status", aging.aging_status("days_overdue"))
    )


def classify_business_line(invoices: DataFrame, rules: DataFrame) -> DataFrame:
    """Label each invoice with the client ``business_line`` it is billed to."""
    labelled_df = with_labels(invoices, rules, {"business_line": BUSINESS_LINE_RULES})
    return labelled_df.fillna(NO_BUSINESS_LINE, ["business_line"])


def build_statement_rows(invoices: DataFrame) -> DataFrame:
    """Add the running balance and due alerts to aged invoices that have a business line.

    An invoice with a null balance gets a null running balance, and the sum continues on subsequent rows.
    """
    windowed_df = apply_group_windows(
        invoices,
        ["client", "business_line"],
        STATEMENT_ORDER,
        running_balance=RunningSum("balance"),
    )
    return windowed_df.withColumns(
        {
            "running_balance": F.when(
                F.isnotnull("balance"), F.col("running_balance").cast(MONEY_TOTAL)
            ),
            "alert": aging.due_alert("days_overdue"),
            "shown_days": aging.display_days_overdue("days_overdue"),
        }
    )


def compute_portfolio_totals(invoices: DataFrame) -> DataFrame:
    """Compute each statement's header: balances, their percentages of the total, and the client's credit days.

    Undated invoices count only toward the total. Credit days come from the client's earliest
    invoice with non-null ``credit_days``, across all business lines.
    """
    status = F.col("aging_status")
    credit_terms = F.when(
        F.isnotnull("credit_days"), F.struct(sort_key(STATEMENT_ORDER), "credit_days")
    )
    totals = invoices.groupBy("client", "business_line").agg(
        F.count("*").alias("invoice_count"),
        sum_money("balance").alias("total_balance"),
        sum_money("balance", status == aging.OVERDUE).alias("overdue_balance"),
        sum_money("balance", status == aging.CURRENT).alias("current_balance"),
    )
    credit_days_df = invoices.groupBy("client").agg(
        or_zero(F.min(credit_terms)["credit_days"]).alias("credit_days")
    )
    percentages = {
        f"{prefix}_pct": whole_percent(f"{prefix}_balance", "total_balance")
        for prefix in ("overdue", "current")
    }
    return lookup(totals.withColumns(percentages), credit_days_df, {"client": "client"})


def balance_flags(balance: str) -> dict[str, Column]:
    """Return 0/1 flags for whether a balance is ``open`` (non-null and non-zero) and ``owed`` (positive)."""
    return {
        "open": (or_zero(balance) != 0).cast("long"),
        "owed": (or_zero(balance) > 0).cast("long"),
    }


def aggregate_aging_buckets(balances: DataFrame) -> DataFrame:
    """Aggregate open balances into aging buckets per client.

    Each input row covers one or more invoices and needs ``balance``, ``days_overdue`` and the ``balance_flags``.
    """
    days_overdue = F.col("days_overdue")
    buckets = {
        "not_due": days_overdue < 0,
        "days_0_30": days_overdue.between(0, 30),
        "days_31_60": days_overdue.between(31, 60),
        "days_61_90": days_overdue.between(61, 90),
        "days_over_90": days_overdue > 90,
        "undated": days_overdue.isNull(),
    }
    grouped_by_client = balances.filter(F.col("open") > 0).groupBy("client")
    return grouped_by_client.agg(
        F.sum("open").alias("open_count"),
        sum_money("balance").alias("total_balance"),
        *(
            sum_money("balance", condition).alias(name)
            for name, condition in buckets.items()
        ),
        F.max(F.when(F.col("owed") > 0, days_overdue)).alias("max_days_overdue"),
    )


def read_statement_invoices(
    spark: SparkSession, data_dir: str, clients: Sequence[str], as_of: date
) -> DataFrame:
    """Read aged invoices with their business line for ``clients``, or for all clients if empty."""
    receivables = read_table(spark, data_dir, "receivables", STATEMENT_INPUTS)
    aged_df = get_aged_invoices(
        filter_client_scope(receivables, ClientScope(names=clients)), as_of
    )
    return classify_business_line(aged_df, read_table(spark, data_dir, "label_rules"))


def _write_summary(totals: DataFrame, path: str) -> None:
    if write_table(totals, path).isEmpty():
        zero_columns = {
            name: F.lit(0).cast(dtype)
            for name, dtype in totals.dtypes
            if dtype != "string"
        }
        placeholder_df = literal_table(
            totals.sparkSession,
            "client string, business_line string",
            [(NO_CLIENT, None)],
        )
        write_table(placeholder_df.withColumns(zero_columns), path)


def account_statement(
    spark: SparkSession,
    data_dir: str,
    *,
    clients: Sequence[str] = (),
    as_of: date = CUT_OFF,
    output: str | None = None,
) -> DataFrame:
    """Write statements for ``clients`` (all by default), partitioned by business line, along with a summary.

    If there are no invoices, the summary is a single placeholder row for client ``N/A`` with zero credit days.
    """
    output = output or new_shared_path(spark, "statements")
    statement_df = build_statement_rows(
        read_statement_invoices(spark, data_dir, clients, as_of)
    )
    report_df = project_layout(statement_df, STATEMENT_COLUMNS, strict=False)
    written_df, _ = run_concurrently(
        partial(
            write_split,
            report_df,
            f"{output}/invoices",
            "business_line",
            ["client", *STATEMENT_ORDER],
        ),
        partial(
            _write_summary, compute_portfolio_totals(statement_df), f"{output}/summary"
        ),
    )
    return written_df


def account_statement_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    clients: Sequence[str] = (),
    as_of: date = CUT_OFF,
) -> DataFrame:
    """Return the total, overdue and current balances per client and business line."""
    return compute_portfolio_totals(
        read_statement_invoices(spark, data_dir, clients, as_of)
    )


def billable_invoices(
    spark: SparkSession, data_dir: str, *, as_of: date = CUT_OFF
) -> DataFrame:
    """Aggregate issued invoices and recent drafts by client, status and year. Undated invoices get year 0."""
    billable_df = filter_billable(
        read_table(spark, data_dir, "receivables"), drafts_as_of=as_of
    )
    year = or_zero(F.year("invoiced_on"))
    return billable_df.groupBy(
        "client", normalize_text("status").alias("status"), year.alias("invoice_year")
    ).agg(
        F.count("*").alias("invoice_count"),
        sum_money("total").alias("total"),
        sum_money("balance").alias("balance"),
    )


def receivables_aging_buckets(
    spark: SparkSession, data_dir: str, *, as_of: date = CUT_OFF
) -> DataFrame:
    """Return each client's open balance, split into aging buckets by days overdue."""
    invoices = get_aged_invoices(read_table(spark, data_dir, "receivables"), as_of)
    return aggregate_aging_buckets(invoices.withColumns(balance_flags("balance")))


def unbilled_deliveries(
    spark: SparkSession, data_dir: str, *, as_of: date = CUT_OFF
) -> DataFrame:
    """Return shipments delivered but not invoiced by ``as_of``, with the business days since delivery."""
    operations, receivables = read_tables(spark, data_dir, "operations", "receivables")
    reference = normalized_key("reference").alias("reference")
    delivered_on = F.col("delivered_on")
    shipments_df = (
        with_dates(operations, "delivered_on", "received_on", "invoiced_on")
        .groupBy(reference)
        .agg(
            normalize_text(F.min_by("client", "operation_id")).alias("client"),
            F.max(F.when(delivered_on <= as_of, delivered_on)).alias("delivered_on"),
            (F.count_if(F.col("received_on") <= as_of) > 0).alias("at_billing"),
            F.count_if(F.col("invoiced_on") <= as_of).alias("invoices"),
        )
    )
    billed_df = (
        receivables.filter(is_issued() & (parse_date("invoice_date") <= as_of))
        .select(reference)
        .distinct()
    )
    waiting_days = business_days(F.date_add(delivered_on, 1), F.lit(as_of))
    return (
        filter_not_null(shipments_df, "reference", "delivered_on")
        .filter(F.col("invoices") == 0)
        .join(billed_df, "reference", "left_anti")
        .select(
            "reference",
            "client",
            delivered_on,
            waiting_days.alias("waiting_days"),
            "at_billing",
        )
    )
