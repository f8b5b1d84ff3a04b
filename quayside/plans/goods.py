"""Resolve each operation's goods description and classify it by class and product family."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.customs import DOCUMENTED_PREFIXES, is_correspondent
from quayside.functions.keys import declaration_key, reference_key
from quayside.functions.text import ColumnOrName, contains_any, empty_to_null
from quayside.operators.columns import require_columns
from quayside.operators.joins import lookup
from quayside.operators.prefilter import bloom_prefilter
from quayside.operators.rules import with_labels
from quayside.operators.skew import find_hot_keys
from quayside.session import run_concurrently
from quayside.sources.tables import read_table, read_tables
from quayside.workspace import stage_table

CLASS_RULES = "goods_class"
PARTNER_CLASS_RULES = "partner_class"
FAMILY_RULES = "family"
NO_CLASS = "SIN CLASIFICACION"
NO_FAMILY = "SIN FAMILIA"
NOT_LISTED = "none"
DESCRIPTION_COLUMNS = ("operation_id", "branch", "reference", "declaration_no", "goods")


def select_best_descriptions(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lexicographically greatest intake note per declaration and per shipment.

    Notes are compared case-insensitively, with the original case as a tiebreaker.
    """
    text = F.trim("goods")
    notes = entries.filter(text != "").select(
        reference_key("reference").alias("shipment"),
        declaration_key("declaration_no").alias("serial"),
        F.struct(F.upper(text), text.alias("text")).alias("note"),
    )
    per_declaration = stage_table(
        notes.groupBy("shipment", "serial").agg(F.max("note").alias("note")), "notes"
    )
    per_shipment = per_declaration.groupBy("shipment").agg(
        F.max("note")["text"].alias("coarse")
    )
    return (
        per_declaration.select("shipment", "serial", F.col("note.text").alias("fine")),
        per_shipment,
    )


def resolve_description(
    operations: DataFrame, entries: DataFrame | None, selective: bool = False
) -> DataFrame:
    """Replace ``goods`` with the best available description and record its origin in ``goods_source``.

    Descriptions from correspondents are unreliable, so for those operations the declaration-level
    intake note (``fine``) takes precedence over the operation's description (``own``). The
    shipment-level note (``coarse``) has the lowest precedence.

    Notes are looked up using only the join keys of operations that need one. The wide rows are then
    shuffled once, on the unique ``operation_id``, which avoids skew from large shipments. Set
    ``selective`` when ``operations`` is a small subset, to prune notes for other shipments with a
    Bloom filter as they are read.

    Pass ``None`` for ``entries`` when the operations come from the store, as their descriptions
    are already resolved.
    """
    if entries is None:
        return require_columns(operations, ["goods_source"], "the described operations")
    own_description = empty_to_null(F.trim("goods"))
    is_unreliable = is_correspondent() | contains_any("reference", *DOCUMENTED_PREFIXES)
    lookup_keys = operations.filter(is_unreliable | own_description.isNull()).select(
        "operation_id",
        reference_key("reference").alias("shipment"),
        declaration_key("declaration_no").alias("serial"),
    )
    if selective:
        entries = bloom_prefilter(
            entries, reference_key("reference"), lookup_keys, "shipment"
        )
    (declaration_notes, shipment_notes), hot_keys = run_concurrently(
        lambda: select_best_descriptions(entries),
        lambda: find_hot_keys(lookup_keys, ["shipment"]),
    )
    # A declaration can only be a hot key if its shipment is one too.
    with_declaration_notes = lookup(
        lookup_keys,
        declaration_notes,
        ["shipment", "serial"],
        salt="rows" if hot_keys else None,
    )
    notes = (
        lookup(
            with_declaration_notes,
            shipment_notes,
            ["shipment"],
            salt="rows",
            hot=hot_keys,
        )
        .drop("shipment", "serial")
        .hint("merge")
    )
    sources = {"fine": F.col("fine"), "own": own_description, "coarse": F.col("coarse")}
    source_names = (F.when(text.isNotNull(), name) for name, text in sources.items())
    resolved_columns = {
        "goods": F.coalesce(*sources.values(), "goods"),
        "goods_source": F.coalesce(*source_names, F.lit("none")),
    }
    return (
        operations.join(notes, "operation_id", "left")
        .withColumns(resolved_columns)
        .drop("fine", "coarse")
    )


def catalog_key(text: ColumnOrName) -> Column:
    """Build the catalog join key for a description, normalizing only case and trailing spaces."""
    return empty_to_null(F.upper(F.rtrim(text)))


def build_labelled_catalog(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog by ``description`` key and ``list_name``, counting rows in ``catalog_rows``."""
    return (
        catalog.groupBy(catalog_key("description").alias("description"), "list_name")
        .agg(F.count("*").alias("catalog_rows"))
        .filter(F.isnotnull("description"))
    )


def classify_goods(
    operations: DataFrame,
    catalog: DataFrame,
    rules: DataFrame,
    rule_set: str = CLASS_RULES,
) -> DataFrame:
    """Add ``goods_class`` (from the rules, falling back to the catalog), ``catalog_class`` and ``family``.

    Goods that appear in multiple catalog lists produce one row per list.
    """
    labelled = with_labels(
        operations, rules, {"goods_class": rule_set, "family": FAMILY_RULES}
    )
    catalog_classes = build_labelled_catalog(catalog).select(
        "description", F.col("list_name").alias("catalog_class")
    )
    return lookup(
        labelled, catalog_classes, {"description": catalog_key("goods")}
    ).withColumns(
        {
            "goods_class": F.coalesce("goods_class", "catalog_class", F.lit(NO_CLASS)),
            "catalog_class": F.coalesce("catalog_class", F.lit(NOT_LISTED)),
            "family": F.coalesce("family", F.lit(NO_FAMILY)),
        }
    )


def classify_family(
    operations: DataFrame, rules: DataFrame, gate: Column | None = None
) -> DataFrame:
    """Add only ``family``, leaving it null for rows that fail the optional ``gate`` predicate."""
    family = F.coalesce("family", F.lit(NO_FAMILY))
    labelled = with_labels(operations, rules, {"family": FAMILY_RULES})
    return labelled.withColumn(
        "family", family if gate is None else F.when(gate, family)
    )


def read_described(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all operations in ``data_dir`` and resolve their goods descriptions."""
    operations = read_table(spark, data_dir, "operations")
    return resolve_description(
        operations, read_table(spark, data_dir, "entry_references")
    )


def goods_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operation's goods description, resolved from its own text or the intake notes."""
    return read_described(spark, data_dir).select(
        "operation_id", "goods", "goods_source"
    )


def goods_classification(
    spark: SparkSession, data_dir: str, *, rule_set: str = CLASS_RULES
) -> DataFrame:
    """Classify each operation's goods as productive or not, and assign a product family."""
    catalog, rules = read_tables(spark, data_dir, "goods_catalog", "label_rules")
    classified = classify_goods(
        read_described(spark, data_dir), catalog, rules, rule_set
    )
    return classified.select(
        "operation_id", "catalog_class", "goods", "goods_class", "family"
    )
