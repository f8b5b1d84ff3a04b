"""Completing the expense ledger from the correspondents' own paperwork."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.customs import DOCUMENTED_PREFIXES
from quayside.functions.dates import parse_date
from quayside.functions.keys import non_placeholder_key, stripped_key
from quayside.functions.money import or_zero
from quayside.functions.text import (
    NO_DATA,
    any_of,
    blank_to_null,
    is_missing,
    sentinel_to_null,
    starts_with_any,
)
from quayside.operators.columns import union_by_name
from quayside.operators.dedup import keep_first, keep_latest, propagate_in_group
from quayside.operators.joins import lookup
from quayside.operators.prefilter import split_by_bloom_filter
from quayside.operators.skew import find_hot_keys
from quayside.plans import documents
from quayside.plans.ledger import LEDGER_ORDER, ledger_from_tables
from quayside.session import run_concurrently
from quayside.sources.sinks import read_report, list_stored_periods, write_report
from quayside.sources.tables import read_optional_table
from quayside.workspace import new_shared_path, stage_table

log = logging.getLogger(__name__)

UNIFIED_ORDER = (*LEDGER_ORDER, "portal_id")
# Ledger columns used by the unify and repair steps. All other columns are passed through.
RECONCILED_COLUMNS = (
    "period",
    *LEDGER_ORDER,
    "declaration_no",
    "uuid",
    "total",
    "paid_on",
    *documents.PORTAL_TEXT_COLUMNS,
)
# Columns that have the same value on all lines of a declaration.
DECLARATION_FILL_COLUMNS = ("paid_on", "goods")


def overlay_by_amount(
    ledger: DataFrame, portal: DataFrame, deduplicate: bool = False
) -> DataFrame:
    """Join ledger lines to portal bills on shipment and amount, preferring non-null portal values.

    A line that matches several bills yields one row per ``portal_id``; with ``deduplicate``, only the
    latest bill is used. Lines ruled out by the Bloom filter skip the join and are not shuffled.
    """
    overlay_columns = ("paid_on", *documents.PORTAL_TEXT_COLUMNS)
    bills = portal.filter("accepted").select(
        "reference", "amount", "portal_id", F.struct(*overlay_columns).alias("bill")
    )
    if deduplicate:
        bills = keep_latest(bills, ["reference", "amount"], ["portal_id"])
    lines = ledger.withColumns(
        {name: blank_to_null(name) for name in documents.PORTAL_TEXT_COLUMNS}
    )
    join_keys = {
        "reference": stripped_key("reference"),
        "amount": or_zero("total").cast(bills.schema["amount"].dataType),
    }
    candidates, unmatched = split_by_bloom_filter(
        lines, F.struct(*join_keys.values()), bills, F.struct(*join_keys)
    )
    joined = union_by_name(
        [lookup(candidates, bills, join_keys, salt="table"), unmatched]
    )
    return joined.withColumns(
        {name: F.coalesce(f"bill.{name}", name) for name in overlay_columns}
    ).drop("bill")


def first_declarations(declarations: DataFrame) -> DataFrame:
    """Stage each shipment's first declaration by file name, with its payment date and goods in ``printed``."""
    printed_fields = F.struct(
        parse_date("pay_date").alias("paid_on"),
        F.nullif("description", F.lit(NO_DATA)).alias("goods"),
    )
    keyed = declarations.select(
        stripped_key("reference").alias("shipment"),
        "file_name",
        printed_fields.alias("printed"),
    )
    return stage_table(
        keep_first(keyed, ["shipment"], ["file_name"]).drop("file_name"),
        "first-declarations",
    )


def fill_from_documents(ledger: DataFrame, declaration_lookup: DataFrame) -> DataFrame:
    """Fill null payment dates and goods from the output of ``first_declarations``."""
    joined = lookup(
        ledger, declaration_lookup, {"shipment": stripped_key("reference")}, salt="rows"
    )
    return joined.withColumns(
        {name: F.coalesce(name, f"printed.{name}") for name in DECLARATION_FILL_COLUMNS}
    ).drop("printed")


def unify_ledger(
    ledger: DataFrame, portal: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Overlay portal values, fill nulls from declarations, then propagate values within each declaration.

    After the overlay, each full row is shuffled only once: either by declaration or by shipment.
    """
    overlaid, declaration_lookup = run_concurrently(
        lambda: stage_table(overlay_by_amount(ledger, portal), "ledger"),
        partial(first_declarations, declarations),
    )
    keyed = overlaid.withColumn("declaration", F.trim(blank_to_null("declaration_no")))
    filled = fill_from_documents(keyed, declaration_lookup)
    group_keys = ["period", "declaration"]
    has_declaration = F.isnotnull("declaration")
    propagated = propagate_in_group(
        keyed.filter(has_declaration),
        group_keys,
        DECLARATION_FILL_COLUMNS,
        UNIFIED_ORDER,
        source=filled,
    )
    return propagated.unionByName(filled.filter(~has_declaration)).drop("declaration")


def is_documented() -> Column:
    """Return whether a line's correspondent supplies documents that could fill its missing fields. Never null."""
    return F.coalesce(
        starts_with_any(F.trim("reference"), *DOCUMENTED_PREFIXES), F.lit(False)
    )


def missing_field_conditions() -> dict[str, Column]:
    """Return a missing-value condition for each of the four fields required on lines sent to the client."""
    return {
        "no_date": F.isnull("paid_on"),
        "no_goods": is_missing("goods"),
        "no_vendor": is_missing("vendor"),
        "no_invoice_no": is_missing("invoice_no"),
    }


def flag_incomplete(ledger: DataFrame) -> DataFrame:
    """Add ``flagged``, which is true if a required field is missing and a document may exist to fill it."""
    return ledger.withColumn(
        "flagged", is_documented() & any_of(missing_field_conditions().values())
    )


def repair_from_archives(
    unified: DataFrame, bills: DataFrame, by_period: bool = False
) -> DataFrame:
    """Fill missing fields on each flagged line from the first archived bill with a matching file name.

    A file name matches if it contains the line's shipment reference or UUID (case-insensitive) or its
    invoice number (case-sensitive). Only flagged lines are joined; the rest are not shuffled. Pass
    materialized tables, as both inputs are read more than once.

    Set ``by_period`` if the ledger is partitioned by period, to rebalance the joined lines by period for writing.
    """
    lines = flag_incomplete(unified)
    search_keys = F.struct(
        non_placeholder_key("reference").alias("reference"),
        non_placeholder_key("uuid").alias("uuid"),
        F.trim(sentinel_to_null("invoice_no")).alias("invoice_no"),
    )
    flagged = lines.filter("flagged").withColumn("clues", search_keys)
    matching_bills, hot_keys = run_concurrently(
        lambda: _find_first_matching_bills(
            stage_table(flagged.select("clues").distinct(), "clues"), bills
        ),
        lambda: find_hot_keys(flagged, ["clues"]),
    )
    joined = lookup(flagged, matching_bills, ["clues"], salt="rows", hot=hot_keys)

    missing_conditions = missing_field_conditions()
    repairs = {
        "vendor": F.when(missing_conditions["no_vendor"], blank_to_null("bill.vendor")),
        "goods": F.when(missing_conditions["no_goods"], blank_to_null("bill.goods")),
        "paid_on": F.when(missing_conditions["no_date"], parse_date("bill.pay_date")),
    }
    repaired = joined.withColumns(
        {
            **{name: F.coalesce(value, name) for name, value in repairs.items()},
            "repaired": any_of(map(F.isnotnull, repairs.values())),
        }
    )
    if by_period:
        repaired = repaired.hint("rebalance", "period")
    unflagged = lines.filter("NOT flagged").withColumn("repaired", F.lit(False))
    return union_by_name(
        [
            repaired.select(*lines.columns, "archive_name", "member_name", "repaired"),
            unflagged,
        ]
    )


def _find_first_matching_bills(search_keys: DataFrame, bills: DataFrame) -> DataFrame:
    """For each distinct ``clues`` struct, return the first bill whose file name contains one of its values."""
    member_columns = ["archive_name", "member_no"]
    term_columns = ["kind", "clue"]
    search_terms = (
        search_keys.select("clues", "clues.*")
        .unpivot("clues", None, *term_columns)
        .filter(F.isnotnull("clue"))
    )
    name_matches = documents.find_mentions(
        bills.select(*member_columns, "member_name"),
        search_terms.select(*term_columns).distinct(),
    )
    term_matches = lookup(
        search_terms,
        name_matches.groupBy(*term_columns).agg(
            F.min(F.struct(*member_columns)).alias("member")
        ),
        term_columns,
        "inner",
    )
    first_matches = (
        term_matches.groupBy("clues")
        .agg(F.min("member").alias("member"))
        .select("clues", "member.*")
    )
    bill_details = bills.select(
        *member_columns,
        "member_name",
        F.struct("vendor", "pay_date", "goods").alias("bill"),
    )
    return lookup(first_matches, bill_details, member_columns, "inner")


def write_repaired(
    repaired_lines: DataFrame,
    path: str,
    periods: Sequence[str] = (),
    by_period: bool = False,
) -> DataFrame:
    """Write a repaired ledger partitioned by period, and log the flagged and repaired line counts."""
    written = write_report(repaired_lines, path, periods, by_period=by_period)
    flagged_count, repaired_count = written.agg(
        F.count_if("flagged"), F.count_if("repaired")
    ).first()
    log.info(
        "%d incomplete ledger lines flagged, %d repaired", flagged_count, repaired_count
    )
    return written


def _read_portal_and_declarations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    portal = documents.clean_portal(
        read_optional_table(spark, data_dir, "portal_invoices")
    )
    return portal, documents.read_declarations(spark, data_dir)


def unified_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the ledger enriched with portal bills and downloaded declarations.

    The input ledger is read from ``ledger_path`` if given, or built from the source tables otherwise.
    """
    output = output or new_shared_path(spark, "unified-ledger")
    ledger = (
        read_report(spark, ledger_path, "expense ledger")
        if ledger_path
        else ledger_from_tables(spark, data_dir)
    )
    portal = documents.portal_invoice_load(spark, data_dir, output=f"{output}/portal")
    unified = unify_ledger(ledger, portal, documents.read_declarations(spark, data_dir))
    path = f"{output}/ledger"
    return write_report(unified, path, list_stored_periods(spark, path))


def repaired_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    unified_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the final ledger, filling the remaining missing fields from archived vendor bills.

    The unified ledger is read from ``unified_path`` if given, or built from the source tables otherwise.
    """
    output = output or new_shared_path(spark, "repaired-ledger")

    def load_unified_ledger() -> DataFrame:
        if unified_path:
            return read_report(spark, unified_path, "unified ledger")
        ledger, document_tables = run_concurrently(
            *(
                partial(reader, spark, data_dir)
                for reader in (ledger_from_tables, _read_portal_and_declarations)
            )
        )
        return stage_table(unify_ledger(ledger, *document_tables), "unified-ledger")

    read_bills = partial(
        documents.archive_invoice_fields, spark, data_dir, output=output
    )
    unified, bills = run_concurrently(load_unified_ledger, read_bills)
    path = f"{output}/ledger"
    return write_repaired(
        repair_from_archives(unified, bills), path, list_stored_periods(spark, path)
    )


def ledger_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines with missing fields per month after extraction, unification and repair."""
    base, bills = run_concurrently(
        lambda: stage_table(
            ledger_from_tables(spark, data_dir).select(*RECONCILED_COLUMNS),
            "base-ledger",
        ),
        partial(documents.archive_invoice_fields, spark, data_dir),
    )
    unified = stage_table(
        unify_ledger(base, *_read_portal_and_declarations(spark, data_dir)),
        "unified-ledger",
    )
    stages = {
        "base": base,
        "unified": unified,
        "repaired": repair_from_archives(unified, bills),
    }
    lines = union_by_name(
        ledger.withColumn("stage", F.lit(stage)) for stage, ledger in stages.items()
    )
    missing_conditions = missing_field_conditions()
    return (
        lines.filter(is_documented())
        .groupBy("period", "stage")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in missing_conditions.items()
            ),
            F.count_if(any_of(missing_conditions.values())).alias("incomplete_count"),
        )
    )
