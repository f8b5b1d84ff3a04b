"""Tests for resolving and classifying the goods description of an operation."""

from __future__ import annotations

from pyspark.sql import functions as F

from quayside.plans import goods
from tests.builders import make_df
from tests.comparison import assert_same_rows


def rule(rule_set: str, pattern: str, label: str) -> dict:
    return {
        "rule_set": rule_set,
        "priority": 1,
        "field": "goods",
        "pattern": pattern,
        "label": label,
    }


def test_entry_reference_overrides_existing_description_only_for_correspondents(spark):
    def make_operation(
        branch: str,
        declaration_no: str,
        description: str | None,
        reference: str = "vz/1",
    ) -> dict:
        return {
            "branch": branch,
            "reference": reference,
            "declaration_no": declaration_no,
            "goods": description,
        }

    operations_df = make_df(
        spark,
        "operations",
        make_operation("VERACRUZ", "25 5000001", " own "),
        make_operation("CORRESPONSALIAS", "25 5000001", "own"),
        make_operation("CORRESPONSALIAS", "25 5000009", "own"),
        make_operation("VERACRUZ", "25 5000009", None),
        make_operation("VERACRUZ", "25 5000001", "  ", reference="/"),
    )
    entry_rows = [
        ("VZ1", "5000001", "a"),
        ("VZ1", "5000001", "B"),
        ("VZ1", None, "c"),
        ("", "5000001", "unrelated"),
    ]
    entries_df = make_df(
        spark,
        "entry_references",
        *(
            dict(zip(("reference", "declaration_no", "goods"), row))
            for row in entry_rows
        ),
    )
    assert_same_rows(
        goods.resolve_description(operations_df, entries_df).select(
            "operation_id", "goods", "goods_source"
        ),
        [
            (1, "own", "own"),
            (2, "B", "fine"),
            (3, "own", "own"),
            (4, "c", "coarse"),
            (5, "  ", "none"),
        ],
    )


def test_classification_prefers_rules_and_returns_one_row_per_catalog_list(spark):
    operations_df = make_df(
        spark, "operations", {"goods": "Gasa "}, {"goods": "ácido"}, {"goods": "acido"}
    )
    catalog_rows = [("GASA", "A"), ("gasa", "A"), ("GASA", "B"), ("ÁCIDO", "A")]
    catalog_df = make_df(
        spark,
        "goods_catalog",
        *({"description": text, "list_name": name} for text, name in catalog_rows),
    )
    classified_df = goods.classify_goods(
        operations_df,
        catalog_df,
        make_df(spark, "label_rules", rule("goods_class", "g%", "R")),
    )
    assert_same_rows(
        classified_df.select("operation_id", "catalog_class", "goods_class"),
        [(1, "A", "R"), (1, "B", "R"), (2, "A", "A"), (3, "none", "SIN CLASIFICACION")],
    )


def test_family_is_null_for_rows_that_fail_the_predicate(spark):
    operations_df = make_df(
        spark, "operations", {"goods": "gasa"}, {"goods": None}, {"goods": "gasa"}
    )
    rules_df = make_df(spark, "label_rules", rule("family", "GASA", "CURACIÓN"))
    classified_df = goods.classify_family(
        operations_df, rules_df, gate=F.col("operation_id") < 3
    )
    assert_same_rows(
        classified_df.select("operation_id", "family"),
        [(1, "CURACIÓN"), (2, "SIN FAMILIA"), (3, None)],
    )
