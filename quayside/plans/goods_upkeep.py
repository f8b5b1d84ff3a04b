"""Maintenance audits for the labelling rules and the goods catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.customs import effective_pay_date
from quayside.functions.keys import normalized_key, non_placeholder_key
from quayside.functions.money import sum_money
from quayside.functions.text import normalize_text
from quayside.operators.edit_distance import join_nearest_match
from quayside.operators.frequent import find_frequent_values
from quayside.operators.joins import lookup
from quayside.operators.ordering import (
    GroupSum,
    RowNumber,
    RunningSum,
    apply_group_windows,
)
from quayside.operators.rules import (
    RULE_FIELDS,
    first_matching_rule,
    with_matching_rules,
)
from quayside.plans import goods
from quayside.plans.receivables import BUSINESS_LINE_RULES
from quayside.sources.tables import read_table, read_tables


def count_rule_hits(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the rows each rule matches, wins, and loses to a rule with a different label.

    Rules with no matches are omitted.
    """
    field_counts = rows.groupBy(*RULE_FIELDS).agg(F.count("*").alias("rows"))
    hits = with_matching_rules(field_counts, rules).select(
        "rows", "matches", F.inline_outer("matches")
    )
    hits_with_winner = hits.withColumn(
        "winner", first_matching_rule("matches", F.col("rule_set"))
    )
    is_winner = F.col("winner.priority") == F.col("priority")
    is_overruled = F.col("winner.label") != F.col("label")
    return hits_with_winner.groupBy("rule_set", "priority").agg(
        F.sum("rows").alias("match_count"),
        F.sum(F.when(is_winner, F.col("rows"))).alias("win_count"),
        F.sum(F.when(is_overruled, F.col("rows"))).alias("overruled_count"),
    )


def rule_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each labelling rule as active, hidden (shadowed by earlier rules) or unused."""
    receivables, rules = read_tables(spark, data_dir, "receivables", "label_rules")
    is_invoice_rule = F.col("rule_set") == BUSINESS_LINE_RULES
    hit_counts = count_rule_hits(
        receivables, rules.filter(is_invoice_rule)
    ).unionByName(
        count_rule_hits(
            goods.read_described(spark, data_dir), rules.filter(~is_invoice_rule)
        )
    )
    verdict = (
        F.when(F.col("match_count") == 0, "unused")
        .when(F.col("win_count") == 0, "hidden")
        .otherwise("active")
    )
    all_rules = rules.select("rule_set", "priority", "pattern", "label")
    return (
        all_rules.join(hit_counts, ["rule_set", "priority"], "left")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions that appear in multiple catalog lists and count the operations they duplicate."""
    conflicts = (
        goods.build_labelled_catalog(read_table(spark, data_dir, "goods_catalog"))
        .groupBy("description")
        .agg(
            F.sort_array(F.collect_list("list_name")).alias("list_names"),
            F.sum("catalog_rows").alias("catalog_rows"),
        )
        .filter(F.size("list_names") > 1)
    )
    operations = goods.read_described(spark, data_dir).withColumn(
        "description", goods.catalog_key("goods")
    )
    affected_totals = (
        lookup(
            operations, conflicts.select("description"), ["description"], "left_semi"
        )
        .groupBy("description")
        .agg(
            F.count("*").alias("operation_count"),
            sum_money("customs_value").alias("customs_value"),
        )
    )
    return conflicts.join(affected_totals, "description", "left").fillna(0)


def unclassified_goods_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unclassified descriptions by frequency to show where a new rule would help most."""
    catalog, rules = read_tables(spark, data_dir, "goods_catalog", "label_rules")
    classified = goods.classify_goods(
        goods.read_described(spark, data_dir), catalog, rules
    )
    backlog = (
        classified.filter(F.col("goods_class") == goods.NO_CLASS)
        .groupBy(normalized_key("goods").alias("goods"))
        .agg(
            F.count_distinct("operation_id").alias("operation_count"),
            F.count_distinct(normalized_key("client")).alias("client_count"),
            F.max(effective_pay_date()).alias("last_paid_on"),
        )
        .filter(F.isnotnull("goods"))
    )
    count = F.col("operation_count")
    ranked = apply_group_windows(
        backlog,
        [],
        [-count, "goods"],
        rank_no=RowNumber(),
        so_far=RunningSum(count),
        overall=GroupSum(count),
    )
    return ranked.withColumn(
        "cumulative_share", F.col("so_far") / F.col("overall")
    ).drop("so_far", "overall")


def misspelled_goods_matches(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match descriptions missing from the catalog to the nearest entry by edit distance."""
    operations, entries, catalog = read_tables(
        spark, data_dir, "operations", "entry_references", "goods_catalog"
    )
    raw_goods = operations.select("goods").unionByName(entries.select("goods"))
    goods_counts = raw_goods.groupBy(non_placeholder_key("goods").alias("goods")).agg(
        F.count("*").alias("row_count")
    )
    catalog_descriptions = catalog.groupBy(
        non_placeholder_key("description").alias("description")
    ).agg(F.sort_array(F.collect_set("list_name")).alias("list_names"))
    unmatched_goods = lookup(
        goods_counts, catalog_descriptions, {"description": "goods"}, "left_anti"
    )
    matches = join_nearest_match(
        unmatched_goods, "goods", catalog_descriptions, "description", max_distance
    )
    return matches.select("goods", "description", "distance", "list_names", "row_count")


def frequent_goods(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find frequent descriptions in the entry references and flag whether each is in the catalog."""
    entries, catalog = read_tables(spark, data_dir, "entry_references", "goods_catalog")
    frequent = find_frequent_values(
        entries.select(non_placeholder_key("goods").alias("goods")), "goods", min_share
    )
    catalog_goods = catalog.select(
        normalize_text("description").alias("goods"), F.lit(True).alias("in_catalog")
    ).distinct()
    return frequent.join(catalog_goods, "goods", "left").fillna(False)
