"""Tests that sketches stay within their error bounds and models beat their baselines on held-out rows."""

from __future__ import annotations

import math
from bisect import bisect_left
from statistics import mean

import pytest

from quayside.models import arrival, goods_class
from quayside.models.training import load_model
from quayside.plans import activity, activity_sql, goods_upkeep, goods_upkeep_sql
from quayside.plans.clearance_sql import OPERATION_STATUS
from quayside.plans.terms_sql import OPERATION_FACTS
from quayside.sources.tables import literal_table
from tests.builders import read_parquet_rows, write_tables
from tests.comparison import assert_same_rows, run_sql

DELIVERY_DAYS = (
    "if(delivered_on - entered_on BETWEEN 0 AND 90, delivered_on - entered_on, NULL)"
)


def test_approx_shipment_volumes_are_within_error_bounds(spark, medium_tables):
    exact = {
        row[:4]: row[4]
        for row in run_sql(medium_tables, activity_sql.EXACT_REFERENCE_VOLUMES)
    }
    estimates = {
        row[:4]: row[4]
        for row in activity.approx_reference_volumes(spark, medium_tables).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.03)


def test_approx_percentiles_are_within_rank_error_bounds(spark, medium_tables):
    sorted_lead_times = {
        row[:2]: row[2]
        for row in run_sql(medium_tables, activity_sql.ORDERED_LEAD_TIMES)
    }
    rows = activity.approx_lead_time_percentiles(spark, medium_tables).collect()
    assert {row[:2]: row.value_count for row in rows} == {
        group: len(days) for group, days in sorted_lead_times.items()
    }
    for row in rows:
        days = sorted_lead_times[row[:2]]
        for name, quantile in activity.PERCENTILES.items():
            min_rank = math.floor((quantile - 0.005) * len(days))
            max_rank = math.ceil((quantile + 0.005) * len(days))
            assert row[name] in days[max(min_rank, 1) - 1 : max_rank]


def test_frequent_goods_finds_heavy_hitters_within_error_bounds(spark, medium_tables):
    exact = {
        goods: rest
        for goods, *rest in run_sql(medium_tables, goods_upkeep_sql.INTAKE_GOODS_COUNTS)
    }
    total = sum(count for count, _ in exact.values())
    estimates = goods_upkeep.frequent_goods(spark, medium_tables).collect()
    heavy_hitters = {
        goods for goods, (count, _) in exact.items() if count >= 0.005 * total
    }
    assert heavy_hitters and heavy_hitters <= {row.goods for row in estimates}
    for row in estimates:
        count, in_catalog = exact[row.goods]
        assert (
            count >= 0.004 * total and abs(row.count_estimate - count) <= 0.001 * total
        )
        assert (row.total_rows, row.in_catalog) == (total, in_catalog)


def test_goods_classifier_is_accurate_on_held_out_descriptions(
    spark, medium_tables, output
):
    rows = goods_class.goods_class_model(spark, medium_tables, output=output).collect()
    for row in rows:
        assert row.split == (
            "unlabelled"
            if not row.actual_class
            else "train" if len(row.goods) % 5 else "test"
        )
        assert (
            row.predicted_class in ("PRODUCTIVO", "NO PRODUCTIVO")
            and 0.5 <= row.confidence <= 1
        )
    accuracy = mean(
        row.predicted_class == row.actual_class for row in rows if row.split == "test"
    )
    assert accuracy >= 0.88
    assert read_parquet_rows(f"{output}/quality")[0]["accuracy"] == pytest.approx(
        accuracy
    )
    unseen_goods = literal_table(spark, "goods string", [("nuevamina 5 mg tabletas",)])
    assert (
        goods_class.predict_classes(load_model(output), unseen_goods)
        .first()
        .predicted_class
        == "PRODUCTIVO"
    )


def test_delay_risk_ranks_late_operations_above_on_time_ones(
    spark, medium_tables, output
):
    rows = arrival.delay_risk_model(spark, medium_tables, output=output).collect()
    labels_sql = f"""SELECT operation_id, if(crossing_date IS NULL, NULL, target_status = 'DELAYED')
        FROM ({OPERATION_FACTS}) JOIN ({OPERATION_STATUS}) USING (operation_id) WHERE entered_on >= '2026-01-01'"""
    assert_same_rows([row[:2] for row in rows], run_sql(medium_tables, labels_sql))
    assert all(0 <= row.risk <= 1 for row in rows)
    on_time_risks = sorted(row.risk for row in rows if row.late is False)
    auc = mean(
        bisect_left(on_time_risks, row.risk) / len(on_time_risks)
        for row in rows
        if row.late
    )
    assert auc >= 0.70
    assert read_parquet_rows(f"{output}/quality")[0]["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )


def test_delivery_days_model_beats_median_baseline(spark, medium_tables, output):
    rows = arrival.delivery_days_model(spark, medium_tables, output=output).collect()
    labels_sql = f"SELECT operation_id, {DELIVERY_DAYS} FROM ({OPERATION_FACTS}) WHERE entered_on >= '2026-01-01'"
    assert_same_rows([row[:2] for row in rows], run_sql(medium_tables, labels_sql))
    assert all(0 <= row.predicted_days <= 90 for row in rows)
    baseline_sql = f"SELECT median({DELIVERY_DAYS}) FROM ({OPERATION_FACTS}) WHERE delivered_on < '2026-01-01'"
    [(median,)] = run_sql(medium_tables, baseline_sql)
    labelled_rows = [row for row in rows if row.actual_days is not None]
    model_mae = mean(abs(row.actual_days - row.predicted_days) for row in labelled_rows)
    baseline_mae = mean(abs(row.actual_days - median) for row in labelled_rows)
    assert model_mae <= 0.85 * baseline_mae
    expected_metrics = {
        "known_rows": len(labelled_rows),
        "mean_absolute_error": model_mae,
        "median_error": baseline_mae,
    }
    assert read_parquet_rows(f"{output}/quality") == [pytest.approx(expected_metrics)]


def test_models_return_defaults_without_training_data(spark, tmp_path):
    data = write_tables(
        tmp_path, operations=[{"entry_date": "5/3/2026", "goods": "gasa"}]
    )
    assert_same_rows(arrival.delay_risk_model(spark, data), [(1, None, 0.5)])
    assert_same_rows(arrival.delivery_days_model(spark, data), [(1, None, 0.0)])
    assert_same_rows(
        goods_class.goods_class_model(spark, data),
        [("GASA", "unlabelled", None, None, None)],
    )
