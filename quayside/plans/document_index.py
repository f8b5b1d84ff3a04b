"""Index archived documents by shipment, using the identifiers in their file names.

A file name may contain a shipment reference, or a vendor bill's tax UUID or number, which maps to shipments
through its invoice. Short numbers can match by chance, so only the longest matches in each name are used.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.keys import normalized_key, invoice_key, non_placeholder_key
from quayside.functions.money import or_zero
from quayside.functions.text import sentinel_to_null
from quayside.operators.columns import union_by_name
from quayside.operators.filters import filter_not_null
from quayside.operators.joins import lookup
from quayside.operators.ordering import sort_report
from quayside.plans.documents import find_mentions
from quayside.session import run_concurrently
from quayside.sources.bundles import current_folder, write_bundle
from quayside.sources.downloads import scan_archive_tree
from quayside.sources.sinks import warn_of
from quayside.sources.tables import read_table
from quayside.workspace import new_shared_path, stage_table

DOCUMENT_ID = ("folder", "archive_name", "member_no")
MATCH_KEY = ("kind", "clue")
ORPHAN = "orphan"
FILED = "filed"
SHARED = "shared"


def index_documents(
    documents: DataFrame, operations: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add ``match_count`` (matching operations and payments), ``shipments`` and ``status`` to each stored document.

    Rows are counted per identifier before file names are searched, so a number shared by many bills is
    searched for once, and is joined to its shipments only if it is a longest match for some document.
    """
    shipments = operations.select(
        non_placeholder_key("reference").alias("reference"),
        invoice_key().alias("invoice"),
    )
    bills = payments.select(
        non_placeholder_key("uuid").alias("uuid"),
        F.trim(sentinel_to_null("invoice_no")).alias("invoice_no"),
        normalized_key("invoice_key").alias("invoice"),
    )
    bill_identifiers = bills.unpivot("invoice", None, *MATCH_KEY)
    identifiers = filter_not_null(
        shipments.unpivot("invoice", None, *MATCH_KEY).union(bill_identifiers), "clue"
    )
    identifier_counts = identifiers.groupBy(*MATCH_KEY).agg(F.count("*").alias("rows"))
    mentions = (
        find_mentions(documents, identifier_counts)
        .select(*DOCUMENT_ID, *MATCH_KEY, "rows")
        .distinct()
    )
    max_length = F.max(F.length("clue")).over(Window.partitionBy(*DOCUMENT_ID))
    mentions = stage_table(
        mentions.withColumn("decides", F.length("clue") == max_length), "mentions"
    )

    match_counts, references = run_concurrently(
        partial(_count_matches, mentions, bills),
        partial(
            _resolve_document_references,
            mentions.filter("decides"),
            bill_identifiers,
            shipments,
        ),
    )
    by_document = union_by_name([documents, match_counts, references]).groupBy(
        *DOCUMENT_ID
    )
    indexed = by_document.agg(
        F.max("member_name").alias("member_name"),
        or_zero(F.sum("rows")).alias("match_count"),
        F.sort_array(F.collect_set("reference")).alias("shipments"),
    )
    shipment_count = F.size("shipments")
    return indexed.withColumn(
        "status",
        F.when(shipment_count == 0, ORPHAN)
        .when(shipment_count == 1, FILED)
        .otherwise(SHARED),
    )


def read_shipment_documents(
    spark: SparkSession, output: str, reference: str
) -> DataFrame:
    """Read the documents for one shipment. The index is sorted by shipment, so unrelated row groups are skipped."""
    index = spark.read.parquet(
        f"{current_folder(spark, output, 'a document index')}/by_shipment"
    )
    return index.filter(F.col("shipment") == normalized_key(F.lit(reference)))


def _count_matches(mentions: DataFrame, bills: DataFrame) -> DataFrame:
    """Return partial counts in ``rows`` that sum to each document's match count.

    Payments matched by both UUID and invoice number are subtracted once to avoid double counting.
    """

    def select_mentions(kind: str) -> DataFrame:
        return mentions.filter(F.col("kind") == kind).select(
            *DOCUMENT_ID, F.col("clue").alias(kind)
        )

    join_keys = ["uuid", "invoice_no"]
    negative_counts = (
        filter_not_null(bills, *join_keys)
        .groupBy(*join_keys)
        .agg((-F.count("*")).alias("rows"))
    )
    corrections = lookup(
        select_mentions("uuid").join(select_mentions("invoice_no"), list(DOCUMENT_ID)),
        negative_counts,
        join_keys,
        "inner",
    )
    return mentions.select(*DOCUMENT_ID, "rows").unionByName(
        corrections.drop(*join_keys)
    )


def _resolve_document_references(
    deciding: DataFrame, bill_clues: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Resolve each document's longest matches (``deciding``) to shipment references, directly or through bills."""
    is_reference = F.col("kind") == "reference"
    bill_mentions = deciding.filter(~is_reference)
    invoices = lookup(
        bill_clues.distinct(),
        bill_mentions.select(*MATCH_KEY).distinct(),
        MATCH_KEY,
        "left_semi",
    )
    bill_shipments = lookup(
        invoices,
        filter_not_null(shipments, "reference", "invoice").distinct(),
        ["invoice"],
        "inner",
    )
    indirect_matches = lookup(
        bill_mentions,
        bill_shipments.drop("invoice").distinct(),
        MATCH_KEY,
        "inner",
        salt="rows",
    )
    direct_matches = deciding.filter(is_reference).withColumn(
        "reference", F.col("clue")
    )
    return direct_matches.unionByName(indirect_matches).select(
        *DOCUMENT_ID, "reference"
    )


def index_archive_tree(
    spark: SparkSession, data_dir: str, *, folder: str, output: str | None = None
) -> DataFrame:
    """Index the documents in all ZIP archives under ``folder`` by shipment.

    Only each archive's directory listing is read. The index, unmatched documents, documents matching
    multiple shipments and corrupt archives are published as one bundle.
    """
    operations = read_table(
        spark, data_dir, "operations", ["reference", "invoice_series", "invoice_folio"]
    )
    payments = read_table(
        spark, data_dir, "payments", ["invoice_key", "invoice_no", "uuid"]
    )
    members, corrupt_archives = scan_archive_tree(spark, folder)
    indexed = index_documents(
        members.filter("is_pdf").select(*DOCUMENT_ID, "member_name"),
        operations,
        payments,
    )
    indexed = stage_table(
        indexed.select("archive_name", "member_no", "folder", *indexed.columns[3:]),
        "documents",
    )
    by_shipment = indexed.select(
        F.explode("shipments").alias("shipment"), *DOCUMENT_ID, "member_name", "status"
    )
    tables = {
        "by_shipment": sort_report(by_shipment, ["shipment", *DOCUMENT_ID]),
        "orphans": indexed.filter(F.col("status") == ORPHAN),
        "shared": indexed.filter(F.col("status") == SHARED),
        "corrupt_archives": corrupt_archives,
    }
    output = output or new_shared_path(spark, "document-index")
    warn_of(
        write_bundle(tables, output)["corrupt_archives"], output, "corrupt archives"
    )
    return indexed
