"""Correspondent documents: download worklists and field extraction from declarations, portal lists and bills."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import extraction
from quayside.functions.customs import DOCUMENTED_PREFIXES
from quayside.functions.dates import parse_date
from quayside.functions.keys import stripped_key
from quayside.functions.money import parse_money
from quayside.functions.text import NO_DATA, blank_to_null, normalize_text
from quayside.operators.columns import union_by_name, with_pushdown_barrier
from quayside.operators.filters import (
    ClientScope,
    DateRange,
    filter_prefix,
    resolve_legal_entity,
)
from quayside.operators.ordering import GroupSize, RowNumber, apply_group_windows
from quayside.operators.substrings import substring_join
from quayside.plans.clearance import filter_billed_operations
from quayside.plans.defaults import LEGAL_ENTITIES
from quayside.session import run_concurrently
from quayside.sources.decoders import PageDecoder, text_pages
from quayside.sources.downloads import (
    list_archives,
    scan_archive_members,
    scan_documents,
)
from quayside.sources.files import escape_name
from quayside.sources.sinks import (
    write_findings,
    write_report,
    write_table,
    write_tables,
)
from quayside.sources.tables import read_table, read_optional_table
from quayside.workspace import new_shared_path, stage_table

log = logging.getLogger(__name__)

UNROUTED = "UNROUTED"
PORTAL_TEXT_COLUMNS = ("goods", "invoice_no", "vendor")
DECLARATION_COLUMNS = (
    "file_name",
    "reference",
    *extraction.DECLARATION_FIELDS,
    "description",
)


def build_reference_worklist(
    operations: DataFrame,
    dates: DateRange | None = None,
    entities: Mapping[str, ClientScope] = LEGAL_ENTITIES,
) -> DataFrame:
    """Return the billed shipments that have documents to download, numbered within each period and entity."""
    billed = filter_billed_operations(
        filter_prefix(operations, "reference", DOCUMENTED_PREFIXES), dates=dates
    )
    entity = F.coalesce(resolve_legal_entity(entities), F.lit(UNROUTED))
    references = billed.select(
        "period", entity.alias("entity"), normalize_text("reference").alias("reference")
    ).distinct()
    return apply_group_windows(
        references,
        ["period", "entity"],
        ["reference"],
        list_no=RowNumber(),
        list_size=GroupSize(),
    )


def clean_portal(portal: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse the portal invoices into typed columns. A row is ``accepted`` unless its amount is malformed.

    ``extra_columns`` are passed through to the result.
    """
    return with_pushdown_barrier(portal, "amount", parse_money("amount")).select(
        "portal_id",
        stripped_key("reference").alias("reference"),
        "amount",
        F.isnotnull("amount").alias("accepted"),
        parse_date("pay_date").alias("paid_on"),
        *(blank_to_null(name).alias(name) for name in PORTAL_TEXT_COLUMNS),
        *extra_columns,
    )


def load_portal(portal: DataFrame, output: str) -> DataFrame:
    """Write valid rows to ``accepted``, and invalid rows to ``quarantine`` along with their raw amount."""
    cleaned = clean_portal(
        portal.withColumn("amount_text", F.col("amount")), "amount_text"
    )
    tables = {
        "accepted": cleaned.filter("accepted").drop("amount_text"),
        "quarantine": cleaned.filter("not accepted"),
    }
    written = write_tables(tables, output)
    return written["accepted"].unionByName(written["quarantine"].drop("amount_text"))


def assemble_documents(pages: DataFrame) -> DataFrame:
    """Concatenate the pages of each completed ``.pdf`` download into ``text``. Also supports streaming input."""
    sorted_pages = F.sort_array(F.collect_list(F.struct("page_no", "text")))
    return (
        pages.filter(extraction.is_pdf("file_name"))
        .groupBy("file_name")
        .agg(
            F.array_join(sorted_pages["text"], "\n", null_replacement="").alias("text"),
            F.count("*").alias("page_count"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def ingest_document_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    page_decoder: PageDecoder = text_pages,
    nested: bool = False,
) -> DataFrame:
    """Read the text of each document in a folder, and report files that cannot be decoded."""
    documents, skipped = scan_documents(spark, folder, page_decoder, nested)
    write_findings(
        skipped, f"{output}/skipped_files", "documents that could not be decoded"
    )
    return documents


def extract_declarations(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract ``DECLARATION_COLUMNS`` from each ``(file_name, text)`` row, using ``S/D`` for missing fields."""
    fields = extraction.extract_fields("text")
    fields["declaration_no"] = F.replace(fields["declaration_no"], F.lit(" "))
    fields["reference"] = extraction.reference_from_filename("file_name")
    fields["description"] = F.coalesce(
        extraction.extract_line_items("text"), F.lit(NO_DATA)
    )
    return documents.withColumns(fields).select(*DECLARATION_COLUMNS, *extra_columns)


def read_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fields of every declaration in ``data_dir``. The result is empty if nothing was downloaded."""
    return extract_declarations(
        assemble_documents(read_optional_table(spark, data_dir, "declaration_pages"))
    )


def with_bill_fields(members: DataFrame) -> DataFrame:
    """Replace each archive member's ``text`` with the vendor, payment date and goods extracted from it."""
    return members.withColumns(extraction.extract_repair_fields("text")).drop(
        "text", "size_bytes"
    )


def read_bills(archives: DataFrame) -> DataFrame:
    """Extract the fields of each PDF in the archives. Each corrupt archive yields an ``error`` row instead."""
    members, skipped = scan_archive_members(archives, extract=with_bill_fields)
    return union_by_name([members.filter("is_pdf").drop("is_pdf"), skipped])


def find_mentions(members: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Join stored archive members to ``identifiers``, with one row per occurrence of ``clue`` in ``member_name``.

    Matching is case-sensitive when ``kind`` is ``invoice_no``. Other identifiers are uppercase and
    match case-insensitively.
    """
    search_terms = stage_table(
        identifiers.withColumn("needle", F.upper("clue")), "needles"
    )
    matches = substring_join(
        members, F.upper("member_name"), search_terms, "needle"
    ).drop("needle")
    return matches.filter(
        (F.col("kind") != "invoice_no") | F.contains("member_name", "clue")
    )


def report_corrupt_archives(bills: DataFrame, output: str) -> DataFrame:
    """Write the corrupt archive rows from a ``read_bills`` result, and return the valid rows."""
    corrupt_archives = bills.filter(F.isnotnull("error")).select(
        "archive_name", "error"
    )
    write_findings(corrupt_archives, f"{output}/skipped_archives", "corrupt archives")
    return bills.filter(F.isnull("error")).drop("error")


def _read_archives(
    spark: SparkSession, data_dir: str, folder: str | None, nested: bool
) -> DataFrame:
    return (
        list_archives(spark, folder, nested)
        if folder
        else read_optional_table(spark, data_dir, "invoice_archives")
    )


def document_worklist(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: DateRange | None = None,
    entities: Mapping[str, ClientScope] = LEGAL_ENTITIES,
    output: str | None = None,
) -> DataFrame:
    """Write a monthly download list per legal entity. Shipments with no entity are written separately."""
    output = output or new_shared_path(spark, "worklists")
    worklist = build_reference_worklist(
        read_table(spark, data_dir, "operations"), dates, entities
    )

    def write_worklist(entity: str) -> DataFrame:
        folder = (
            "unrouted" if entity == UNROUTED else f"worklists/{escape_name(entity)}"
        )
        entity_rows = worklist.filter(F.col("entity") == entity)
        return write_report(
            entity_rows,
            f"{output}/{folder}",
            dates.periods if dates else (),
            sort_by=["list_no"],
        )

    return union_by_name(
        run_concurrently(
            *(partial(write_worklist, entity) for entity in (*entities, UNROUTED))
        )
    )


def portal_invoice_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the correspondent's list of vendor bills, quarantining rows with malformed amounts."""
    return load_portal(
        read_optional_table(spark, data_dir, "portal_invoices"),
        output or new_shared_path(spark, "portal"),
    )


def declaration_table(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    nested: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Extract and write the identifiers, dates, amount and goods from every downloaded declaration.

    Reads the files in ``folder`` if given (recursively if ``nested``), otherwise the ``declaration_pages`` table.
    """
    output = output or new_shared_path(spark, "declarations")
    if folder:
        downloads = documents = ingest_document_folder(
            spark, folder, output, nested=nested
        )
    else:
        downloads = read_optional_table(spark, data_dir, "declaration_pages")
        documents = assemble_documents(downloads)
    declarations = extract_declarations(documents)
    if downloads.filter(extraction.is_pdf("file_name")).isEmpty():
        log.warning(
            "no declarations in %s; the table is not written", folder or data_dir
        )
        return declarations
    return write_table(declarations, f"{output}/declarations")


def archive_member_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    nested: bool = False,
    output: str | None = None,
) -> DataFrame:
    """List and read the members of the downloaded ZIP archives, and report corrupt archives.

    Reads the files in ``folder`` if given (recursively if ``nested``), otherwise the ``invoice_archives`` table.
    """
    members, skipped = scan_archive_members(
        _read_archives(spark, data_dir, folder, nested)
    )
    write_findings(
        skipped,
        f"{output or new_shared_path(spark, 'archives')}/skipped_archives",
        "corrupt archives",
    )
    return members


def archive_invoice_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    nested: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Extract the vendor, payment date and goods from every vendor bill in the archives."""
    bills = read_bills(_read_archives(spark, data_dir, folder, nested))
    return report_corrupt_archives(bills, output or new_shared_path(spark, "archives"))
