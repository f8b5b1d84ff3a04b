"""Scalability tests that inspect query plans and the distribution of rows across partitions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.jobs import JOBS
from quayside.operators.filters import DateRange
from quayside.operators.joins import lookup
from quayside.operators.ordering import RowNumber, apply_group_windows
from quayside.operators.prefilter import MAX_BROADCAST_KEYS, bloom_prefilter
from quayside.operators.skew import HotKeys, find_hot_keys
from quayside.operators.substrings import (
    find_rarest_ngrams,
    substring_join,
    explode_ngrams,
)
from quayside.plans.clearance import paid_operations
from quayside.plans.ledger import ledger_from_tables
from quayside.session import MIN_SPLIT_ROWS_SETTING
from quayside.sources.tables import read_table
from quayside.streaming.payments import find_new_matches
from tests.comparison import assert_same_rows
from tests.shuffles import measure_shuffle_bytes

ROW_COUNT = 60_000
# Spark's size thresholds, scaled down in proportion to the test data.
SCALED_DOWN_SETTINGS = {
    MIN_SPLIT_ROWS_SETTING: "1000",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, settings):
    """Yield a skewed DataFrame in which half of the rows have key 0."""
    with settings(SCALED_DOWN_SETTINGS):
        row_id = F.col("id")
        yield spark.range(0, ROW_COUNT, numPartitions=16).select(
            row_id, (row_id * (row_id % 2)).alias("key"), F.xxhash64(row_id)
        )


def get_max_partition_share(df: DataFrame) -> float:
    partition_counts = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].value_counts()
    )
    return max(partition_counts.field("counts").to_pylist()) / ROW_COUNT


def test_hot_key_is_split_when_joined_to_its_own_aggregate(skewed):
    totals = skewed.groupBy("key").count()
    assert get_max_partition_share(skewed.join(totals, "key", "left")) >= 0.5
    assert get_max_partition_share(lookup(skewed, totals, ["key"])) < 0.15


def test_salting_splits_hot_key_on_right_side_of_left_join(spark, skewed):
    keys = spark.range(ROW_COUNT).toDF("key")
    assert get_max_partition_share(lookup(keys, skewed, ["key"])) >= 0.5
    assert get_max_partition_share(lookup(keys, skewed, ["key"], salt="table")) < 0.25


def test_salting_does_not_depend_on_adaptive_execution(spark, settings, skewed):
    keys = spark.range(ROW_COUNT).toDF("key")
    with settings({"spark.sql.adaptive.enabled": "false"}):
        assert get_max_partition_share(lookup(skewed, keys, ["key"])) >= 0.5
        assert (
            get_max_partition_share(lookup(skewed, keys, ["key"], salt="rows")) < 0.25
        )


def test_hot_key_is_split_regardless_of_file_size(spark, settings, plan_of, output):
    spark.range(0, ROW_COUNT, numPartitions=1).selectExpr(
        "id DIV 59000 AS key", "id % 500 AS kind"
    ).write.parquet(output)
    with settings(SCALED_DOWN_SETTINGS | {"spark.sql.adaptive.enabled": "false"}):
        joined = lookup(
            spark.range(2).toDF("key"),
            spark.read.parquet(output),
            ["key"],
            salt="table",
        )
        assert get_max_partition_share(joined) < 0.3 and "to_json" not in plan_of(
            joined
        )


def test_hot_key_task_count_is_proportional_to_row_share(spark, settings):
    df = spark.range(ROW_COUNT).selectExpr(
        "CASE WHEN id % 10 < 4 THEN -1 WHEN id % 10 = 4 THEN -2 ELSE id END AS key"
    )
    with settings(SCALED_DOWN_SETTINGS):
        task_counts = (
            df.filter("key < 6")
            .distinct()
            .select("key", find_hot_keys(df, ["key"]).tasks_for(["key"]))
        )
        assert_same_rows(task_counts, [(-1, 7), (-2, 2), (5, 1)])


def test_unmatched_row_is_kept_once_on_hot_key_hash_collision(spark, monkeypatch):
    df = spark.range(1).toDF("key")
    colliding_keys = HotKeys(
        {df.select(F.xxhash64(F.lit(0), "key")).first()[0]: 4}, ["another key"]
    )
    monkeypatch.setattr(
        "quayside.operators.joins.find_hot_keys", lambda *_: colliding_keys
    )
    assert_same_rows(
        lookup(
            df, spark.range(5, 6).selectExpr("id AS key", "id"), ["key"], salt="table"
        ),
        [(0, None)],
    )


def test_portal_bill_matching_splits_hot_shipment_across_partitions(
    spark, settings, skewed
):
    shared_cols = (
        "CAST(5 AS decimal(18,2)) AS amount",
        "'2026-03' AS period",
        "0 AS version",
    )
    ts = "TIMESTAMP_NTZ '2026-03-01'"
    bills = skewed.selectExpr(
        "id AS portal_id",
        "key AS reference",
        "key AS invoice",
        f"{ts} AS fetched_at",
        *shared_cols,
    )
    payments = spark.range(ROW_COUNT).selectExpr(
        "id AS payment_id", "id AS invoice", f"{ts} AS recorded_at", *shared_cols
    )
    with settings({"spark.sql.adaptive.enabled": "false"}):
        assert get_max_partition_share(find_new_matches(payments, bills, 0)) < 0.25


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark,
):
    df = spark.range(0, ROW_COUNT, numPartitions=3)
    keys_df = spark.range(0, ROW_COUNT, 20)
    filtered_rows = (
        bloom_prefilter(df, "id", keys_df, "id")
        .select("id", F.spark_partition_id())
        .collect()
    )
    assert (
        set(range(0, ROW_COUNT, 20)) <= dict(filtered_rows).keys()
        and len(filtered_rows) < ROW_COUNT * 0.06
    )
    assert all(
        partition_id == row_id * 3 // ROW_COUNT
        for row_id, partition_id in filtered_rows
    )
    assert bloom_prefilter(df, "id", keys_df.limit(0), "id").isEmpty()


@pytest.mark.parametrize("keys", [1000, 12_000_000])
def test_bloom_prefilter_false_positive_rate_stays_low_as_key_count_grows(spark, keys):
    assert (
        bloom_prefilter(
            spark.range(-ROW_COUNT, 0), "id", spark.range(keys), "id", keys
        ).count()
        < ROW_COUNT * 0.01
    )


def test_bloom_prefilter_falls_back_to_join_above_broadcast_limit(spark, plan_of):
    filtered = bloom_prefilter(
        spark.range(ROW_COUNT),
        "id",
        spark.range(0, ROW_COUNT, 20),
        "id",
        MAX_BROADCAST_KEYS + 1,
    )
    assert (
        filtered.columns == ["id"]
        and filtered.count() == ROW_COUNT // 20
        and "bit_or" not in plan_of(filtered)
    )


def test_rarest_ngrams_avoid_skew_when_needles_share_a_prefix(spark):
    needles = spark.range(1_000_000).selectExpr(
        "concat('MNSI2500', lpad(id, 6, '0')) AS needle"
    )
    ngrams = explode_ngrams(
        needles.selectExpr("concat(needle, '.') AS name"), "name", [8]
    )
    ngram_counts = (
        find_rarest_ngrams(ngrams, needles, "needle")
        .groupBy("_gram", "in_texts")
        .count()
    )
    total, max_needles, max_texts = ngram_counts.agg(
        F.sum("count"), F.max("count"), F.max("in_texts")
    ).first()
    assert total == 1_000_000 and max_needles <= 2 and max_texts <= 200


def test_monthly_ledger_pushes_date_filter_down_to_typed_table(
    spark, small_tables, plan_of, output
):
    JOBS["operations_typed_load"](spark, small_tables, output=output)
    ledger = ledger_from_tables(
        spark, small_tables, dates=DateRange.of_periods("2025-03"), typed_path=output
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(invoiced_on,2025-03-01\)",
        plan_of(ledger),
    )
    assert not ledger.isEmpty()
    assert_same_rows(
        ledger, ledger_from_tables(spark, small_tables).filter("period = '2025-03'")
    )


def test_row_number_splits_hot_group_across_partitions(skewed):
    assert (
        get_max_partition_share(
            apply_group_windows(skewed, ["key"], ["id"], number=RowNumber())
        )
        < 0.15
    )


def test_date_range_is_pushed_down_to_scan(spark, small_tables, plan_of):
    paid = paid_operations(
        read_table(spark, small_tables, "operations"),
        dates=DateRange.of_periods("2025-03"),
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", plan_of(paid))
    assert "GreaterThanOrEqual(pay_date,2025-03-01)" in pushed_filters
    assert "LessThanOrEqual(partner_pay_date,2025-03-31)" in pushed_filters


def test_report_prunes_unused_columns(spark, small_tables, plan_of):
    (read_schema,) = re.findall(
        "ReadSchema: struct<(.*)>", plan_of(JOBS["port_volumes"](spark, small_tables))
    )
    assert (
        read_schema
        == "branch:string,reference:string,pay_date:date,partner_pay_date:date"
    )


@pytest.mark.parametrize(
    "name",
    [
        "clearance_lead_times",
        "lead_time_bands",
        "operation_status",
        "packaging_breakdown",
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, small_tables, plan_of, name):
    assert "Exchange" not in plan_of(JOBS[name](spark, small_tables))


def test_top_k_applies_partial_limit_before_shuffle(spark, small_tables, plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial",
        plan_of(JOBS["top_vendors_by_client"](spark, small_tables)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "goods_classification",
        "rule_hit_audit",
        "misspelled_goods_matches",
        "ledger_gap_report",
    ],
)
def test_matching_avoids_cross_joins_and_python_udfs(
    spark, small_tables, plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", plan_of(JOBS[name](spark, small_tables))
    )


def test_substring_join_prunes_unmatchable_needles_before_shuffle(spark, settings):
    needles = spark.range(ROW_COUNT).selectExpr("id", "md5(string(id)) AS needle")
    texts = spark.range(20).selectExpr(
        "concat('bill ', md5(string(id)), '.pdf') AS name"
    )
    with settings(SCALED_DOWN_SETTINGS):
        matches, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: substring_join(texts, "name", needles, "needle").collect()
        )
    assert sorted(row.id for row in matches) == list(range(20))
    assert shuffle_bytes < 20 * ROW_COUNT
