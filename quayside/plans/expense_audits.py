"""Audits that reconcile accounting records, vendor bills and documents before a ledger is delivered."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import customs
from quayside.functions.dates import calendar_days, parse_date
from quayside.functions.keys import (
    declaration_key,
    normalized_key,
    non_placeholder_key,
    reference_key,
    stripped_key,
)
from quayside.functions.money import MONEY, MONEY_TOTAL, or_zero, sum_money
from quayside.functions.text import NO_DATA, normalize_text
from quayside.operators.columns import union_by_name
from quayside.operators.dedup import keep_first
from quayside.operators.filters import filter_prefix, filter_not_null
from quayside.operators.joins import lookup
from quayside.operators.quantiles import exact_quantiles
from quayside.plans.clearance import filter_billed_operations
from quayside.plans.documents import clean_portal, read_declarations
from quayside.plans.ledger import build_expense_lines, get_ledger_operations
from quayside.plans.receivables import is_issued
from quayside.sources.tables import read_table, read_tables, read_optional_table

# Matches a declaration amount after commas are removed.
AMOUNT_PATTERN = r"\A\d{1,16}(\.\d{1,2})?\z"


def portal_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ledger and portal rows by reference and amount, flagging unmatched keys and join fan-out."""
    operations, payments = read_tables(spark, data_dir, "operations", "payments")
    reference = stripped_key("reference")
    billed = filter_prefix(
        get_ledger_operations(operations), reference, [customs.PORTAL_PREFIX]
    )
    ledger = build_expense_lines(billed, payments).select(
        reference.alias("reference"), or_zero("total").alias("amount"), "payment_id"
    )
    portal = clean_portal(
        read_optional_table(spark, data_dir, "portal_invoices")
    ).select("reference", "amount", "portal_id")
    counts = (
        union_by_name([ledger, filter_not_null(portal, "reference", "amount")])
        .groupBy("reference", "amount")
        .agg(
            F.count("payment_id").alias("ledger_rows"),
            F.count("portal_id").alias("portal_rows"),
        )
    )
    ledger_count = F.col("ledger_rows")
    portal_count = F.col("portal_rows")
    verdict = (
        F.when(portal_count == 0, "ledger_only")
        .when(ledger_count == 0, "portal_only")
        .when(portal_count == 1, "matched")
    )
    return counts.withColumns(
        {
            "verdict": verdict.otherwise("ambiguous"),
            "extra_rows": ledger_count * F.greatest(portal_count - 1, F.lit(0)),
        }
    )


def declaration_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each declaration's amount and payment date with those of the matching operation."""
    operations = read_table(spark, data_dir, "operations").select(
        reference_key("reference").alias("shipment"),
        declaration_key("declaration_no").alias("serial"),
        "operation_id",
        customs.total_taxes().alias("taxes"),
        customs.effective_pay_date().alias("paid_on"),
    )
    deduped_operations = keep_first(
        operations, ["shipment", "serial"], ["operation_id"]
    )
    serial = declaration_key(F.nullif("declaration_no", F.lit(NO_DATA)))
    amount_text = F.replace("amount_paid", F.lit(","))
    amount = F.when(amount_text.rlike(AMOUNT_PATTERN), amount_text.try_cast(MONEY))
    differences = lookup(
        read_declarations(spark, data_dir),
        deduped_operations,
        {"shipment": "reference", "serial": serial},
    ).select(
        "file_name",
        "reference",
        "operation_id",
        (amount - F.col("taxes")).cast(MONEY_TOTAL).alias("amount_gap"),
        calendar_days("paid_on", parse_date("pay_date")).alias("day_gap"),
    )
    verdict = (
        F.when(F.isnull("operation_id"), "no_operation")
        .when((F.col("amount_gap") != 0) | (F.col("day_gap") != 0), "differs")
        .when(F.isnull("amount_gap") | F.isnull("day_gap"), "incomplete")
        .otherwise("agrees")
    )
    return differences.withColumn("verdict", verdict)


def missing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find billed shipments whose declaration or portal entry is missing or unreadable and needs refetching."""
    operations = read_table(spark, data_dir, "operations").withColumn(
        "reference", normalize_text("reference")
    )
    shipments = (
        filter_billed_operations(
            filter_prefix(operations, "reference", customs.DOCUMENTED_PREFIXES)
        )
        .groupBy("reference")
        .agg(
            F.min("invoiced_on").alias("first_invoiced_on"),
            F.count("*").alias("operation_count"),
        )
    )
    declarations = read_declarations(spark, data_dir).select(
        "reference", (F.col("declaration_no") != NO_DATA).alias("readable")
    )
    portal = read_optional_table(spark, data_dir, "portal_invoices").select(
        stripped_key("reference").alias("reference"), F.lit(True).alias("listed")
    )
    downloads = (
        union_by_name([declarations, portal])
        .groupBy("reference")
        .agg(
            F.bool_or("readable").alias("readable"), F.bool_or("listed").alias("listed")
        )
    )
    problem = F.when(
        F.col("reference").startswith(customs.DECLARATION_PREFIX),
        F.when(F.isnull("readable"), "no_document").when(
            ~F.col("readable"), "unreadable_document"
        ),
    ).when(F.isnull("listed"), "no_portal_row")
    return (
        shipments.join(downloads, "reference", "left")
        .select(
            "reference",
            problem.alias("problem"),
            "first_invoiced_on",
            "operation_count",
        )
        .filter(F.isnotnull("problem"))
    )


def invoice_expense_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the third-party charges on each agency invoice with the vendor bills paid under it.

    If an invoice has duplicate receivables entries, only the latest amount is used.
    """
    payments, receivables = read_tables(spark, data_dir, "payments", "receivables")
    paid = payments.select(
        normalized_key("invoice_key").alias("invoice_key"), "payment_id", "total"
    )
    billed = receivables.filter(is_issued()).select(
        normalized_key("invoice_no").alias("invoice_key"),
        "receivable_id",
        "third_party",
    )
    totals = (
        union_by_name([paid, billed])
        .filter(F.isnotnull("invoice_key"))
        .groupBy("invoice_key")
        .agg(
            F.count("payment_id").alias("payment_count"),
            sum_money("total").alias("paid_total"),
            F.count("receivable_id").alias("receivable_count"),
            or_zero(F.max_by("third_party", "receivable_id"))
            .cast(MONEY_TOTAL)
            .alias("billed_total"),
        )
        .withColumn(
            "difference",
            (F.col("billed_total") - F.col("paid_total")).cast(MONEY_TOTAL),
        )
    )
    verdict = (
        F.when(F.col("receivable_count") == 0, "not_billed")
        .when(F.col("difference") > 0, "overbilled")
        .when(F.col("difference") < 0, "underbilled")
        .otherwise("balanced")
    )
    return totals.withColumn("verdict", verdict)


def duplicate_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with a duplicate tax UUID, and compare their invoice and total with the first occurrence."""
    bills = (
        read_table(spark, data_dir, "payments")
        .select(
            "payment_id",
            non_placeholder_key("uuid").alias("uuid"),
            normalized_key("invoice_key").alias("invoice"),
            "total",
        )
        .filter(F.isnotnull("uuid"))
    )
    first_payments = (
        bills.groupBy("uuid")
        .agg(
            F.min(F.struct("payment_id", "invoice", "total")).alias("first"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    duplicates = lookup(bills, first_payments, ["uuid"], "inner", salt="rows")
    return duplicates.filter(F.col("payment_id") != F.col("first.payment_id")).select(
        "payment_id",
        "uuid",
        F.col("first.payment_id").alias("first_payment_id"),
        "copies",
        "total",
        F.coalesce(F.col("invoice") == F.col("first.invoice"), F.lit(False)).alias(
            "same_invoice"
        ),
        F.equal_null("total", "first.total").alias("same_total"),
    )


def expense_outliers(
    spark: SparkSession, data_dir: str, *, min_group_size: int = 20, spread: int = 3
) -> DataFrame:
    """Find vendor bills whose subtotal is a high outlier for their expense category (``concept``).

    The threshold is the third quartile plus ``spread`` times the interquartile range. Categories with
    fewer than ``min_group_size`` bills are skipped.
    """
    bills = (
        read_table(spark, data_dir, "payments")
        .select(
            "payment_id",
            normalized_key("concept").alias("concept"),
            "vendor",
            "subtotal",
        )
        .filter(F.isnotnull("concept") & (F.col("subtotal") > 0))
    )
    q1, q3 = F.col("q1"), F.col("q3")
    thresholds = (
        exact_quantiles(
            bills, ["concept"], "subtotal", q1=Fraction(1, 4), q3=Fraction(3, 4)
        )
        .filter(F.col("group_size") >= min_group_size)
        .withColumn("upper_limit", (q3 + (q3 - q1) * spread).cast(MONEY_TOTAL))
    )
    return lookup(bills, thresholds, ["concept"], "inner", salt="rows").filter(
        F.col("subtotal") > F.col("upper_limit")
    )
