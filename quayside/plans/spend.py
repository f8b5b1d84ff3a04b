"""Spend reports: landed cost per shipment, spend per vendor and client scorecards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import aging, customs
from quayside.functions.dates import parse_date
from quayside.functions.keys import normalized_key, invoice_key, non_placeholder_key
from quayside.functions.money import MONEY_TOTAL, equal_share, sum_money
from quayside.functions.text import (
    ColumnOrName,
    contains_any,
    empty_to_null,
    normalize_text,
)
from quayside.operators.columns import union_by_name
from quayside.operators.components import connected_components, with_component_totals
from quayside.operators.edit_distance import build_single_edit_links
from quayside.operators.filters import drop_matching, filter_excluding, filter_not_null
from quayside.operators.joins import lookup
from quayside.operators.ordering import top_k
from quayside.plans.clearance import with_target_status
from quayside.plans.defaults import CUT_OFF
from quayside.plans.ledger import TRADE_TAXES, TREASURY
from quayside.plans.receivables import get_aged_invoices
from quayside.sources.tables import read_table, read_tables
from quayside.workspace import materialize


def get_invoice_clients(operations: DataFrame) -> DataFrame:
    """Return the ``client`` billed for each ``invoice``, taken from the invoice's first operation."""
    return (
        operations.groupBy(invoice_key().alias("invoice"))
        .agg(normalized_key(F.min_by("client", "operation_id")).alias("client"))
        .filter(F.isnotnull("invoice"))
    )


def compute_landed_costs(operations: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum each shipment's declared customs value and taxes, plus its share of invoice expenses and fees.

    An invoice that covers several shipments is allocated equally among them. Trade tax payments
    are excluded from expenses because they are already counted under taxes.
    """
    shipment_operations = operations.withColumns(
        {"reference": normalized_key("reference"), "invoice": invoice_key()}
    )
    shipment_operations = shipment_operations.filter(F.isnotnull("reference"))
    declarations = shipment_operations.groupBy(
        "reference", normalized_key("declaration_no").alias("declaration")
    ).agg(
        F.min("operation_id").alias("operation_id"),
        F.min_by("customs_value", "operation_id").alias("customs_value"),
        F.min_by(customs.total_taxes(), "operation_id").alias("taxes"),
    )
    invoice_shipments = (
        shipment_operations.filter(F.isnotnull("invoice"))
        .groupBy("invoice", "reference")
        .agg(
            F.min("operation_id").alias("first_id"),
            F.min_by("fee_subtotal", "operation_id").alias("fee"),
        )
    )
    expense_payments = drop_matching(payments, contains_any("concept", TRADE_TAXES))
    invoice_shares = (
        union_by_name(
            [
                invoice_shipments,
                expense_payments.select(
                    normalize_text("invoice_key").alias("invoice"), "subtotal"
                ),
            ]
        )
        .groupBy("invoice")
        .agg(
            equal_share(F.sum("subtotal"), F.count("reference")).alias("expenses"),
            equal_share(F.min_by("fee", "first_id"), F.count("reference")).alias(
                "fees"
            ),
        )
    )
    allocated_costs = lookup(invoice_shipments, invoice_shares, ["invoice"]).select(
        "reference", "expenses", "fees"
    )
    cost_columns = ("customs_value", "taxes", "expenses", "fees")
    return (
        union_by_name([declarations, allocated_costs])
        .groupBy("reference")
        .agg(
            F.count("operation_id").alias("declaration_count"),
            *(sum_money(name).alias(name) for name in cost_columns),
        )
        .withColumn("landed_cost", sum(map(F.col, cost_columns)).cast(MONEY_TOTAL))
    )


def normalize_vendor_name(vendor: ColumnOrName = "vendor") -> Column:
    """Normalize a vendor name to letters and digits without acute accents. Return null if the result is empty."""
    unaccented = F.translate(non_placeholder_key(vendor), "ÁÉÍÓÚ", "AEIOU")
    return empty_to_null(F.regexp_replace(unaccented, "[^A-ZÑ0-9]", ""))


def cluster_spellings(spellings: DataFrame) -> DataFrame:
    """Cluster ``(spelling, payment_count)`` rows linked by single edits, making the most frequent spelling canonical."""
    components = connected_components(
        build_single_edit_links(spellings, "spelling"), "spelling", "link"
    )
    most_frequent = F.min_by("spelling", F.struct(-F.col("payment_count"), "spelling"))
    return with_component_totals(
        spellings,
        components,
        "spelling",
        canonical=most_frequent,
        group_size=F.count("*"),
    )


def shipment_landed_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed cost of each shipment, counting duplicate declarations and shared invoices once."""
    return compute_landed_costs(*read_tables(spark, data_dir, "operations", "payments"))


def top_vendors_by_client(
    spark: SparkSession, data_dir: str, *, limit: int = 5
) -> DataFrame:
    """Return the top vendors by spend for each client and year, excluding the treasury."""
    operations, payments = read_tables(spark, data_dir, "operations", "payments")
    bills = filter_excluding(payments, {"vendor": [TREASURY]}).select(
        normalize_text("invoice_key").alias("invoice"),
        F.year(parse_date("expense_date")).alias("expense_year"),
        non_placeholder_key("vendor").alias("vendor"),
        "total",
    )
    group_keys = ["client", "expense_year"]
    client_bills = lookup(
        bills, get_invoice_clients(operations), ["invoice"], "inner", salt="rows"
    )
    spend = (
        filter_not_null(client_bills, *group_keys, "vendor")
        .groupBy(*group_keys, "vendor")
        .agg(F.count("*").alias("payment_count"), sum_money("total").alias("spend"))
    )
    return top_k(spend, group_keys, "spend", "vendor", limit).select(
        *group_keys, "rank_no", "vendor", "payment_count", "spend"
    )


def vendor_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each vendor spelling to a canonical name so that spend can be aggregated per vendor."""
    raw_vendor_counts = (
        read_table(spark, data_dir, "payments").groupBy("vendor").count()
    )
    spellings = raw_vendor_counts.groupBy(
        normalize_vendor_name().alias("spelling")
    ).agg(F.sum("count").alias("payment_count"))
    return cluster_spellings(materialize(spellings).filter(F.isnotnull("spelling")))


def client_scorecard(
    spark: SparkSession, data_dir: str, *, as_of: date = CUT_OFF
) -> DataFrame:
    """Return one row per client with shipments, on-time rate, amendments, vendor spend and outstanding balance."""
    operations, payments, receivables = read_tables(
        spark, data_dir, "operations", "payments", "receivables"
    )
    client = normalized_key("client").alias("client")
    shipments = (
        with_target_status(operations)
        .groupBy(client, normalized_key("reference").alias("reference"))
        .agg(
            F.bool_and(F.col("target_status") == customs.ON_TIME).alias("on_time"),
            F.bool_or(customs.is_amendment()).alias("amended"),
        )
    )
    invoice_spend = payments.groupBy(
        normalize_text("invoice_key").alias("invoice")
    ).agg(F.sum("total").alias("spend"))
    spend = invoice_spend.join(get_invoice_clients(operations), "invoice").select(
        "client", "spend"
    )
    balances = get_aged_invoices(receivables, as_of).select(
        "client", "balance", "aging_status"
    )
    is_shipment = F.isnotnull("reference")
    on_time_count = F.count_if(is_shipment & F.col("on_time"))
    return (
        union_by_name([shipments, spend, balances, receivables.select(client)])
        .filter(F.isnotnull("client"))
        .groupBy("client")
        .agg(
            F.count("reference").alias("reference_count"),
            on_time_count.alias("on_time_count"),
            F.count_if(is_shipment & F.col("amended")).alias("amended_count"),
            F.try_divide(on_time_count, F.count("reference")).alias("on_time_share"),
            sum_money("spend").alias("vendor_spend"),
            sum_money("balance").alias("balance"),
            sum_money("balance", F.col("aging_status") == aging.OVERDUE).alias(
                "overdue_balance"
            ),
        )
    )
