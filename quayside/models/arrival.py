"""Models that predict, on the day a shipment arrives, whether it will cross late and when it will be delivered.

Models train only on outcomes known before a cut-off and score the operations that entered on or
after it, so the reported metrics reflect true out-of-time performance.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.customs import DELAYED
from quayside.functions.dates import calendar_days
from quayside.functions.text import normalize_text, is_blank
from quayside.models.training import fit_and_reload, report_metrics
from quayside.plans.clearance import with_dates, with_target_status
from quayside.plans.defaults import TRAINING_CUT_OFF
from quayside.sources.tables import read_table
from quayside.workspace import materialize, new_shared_path

log = logging.getLogger(__name__)

NUM_HASHED_FEATURES = 1 << 10
# Longer or negative durations come from mistyped dates.
MAX_DELIVERY_DAYS = 90


def build_arrival_features() -> Column:
    """Build an array of ``name=value`` strings from the features known when an operation arrives.

    Feature hashing means that null and unseen values need no special handling.
    """
    reference_prefix = F.regexp_extract(normalize_text("reference"), "^[A-Z]*", 0)
    features = {
        "branch": normalize_text("branch"),
        "lane": F.concat_ws("/", normalize_text("branch"), reference_prefix),
        "direction": F.substring(normalize_text("operation_type"), 1, 3),
        "refrigerated": normalize_text("refrigerated"),
        "needs_permits": ~is_blank("permits"),
        "in_containers": ~is_blank("containers"),
        "origin": normalize_text("origin_country"),
        "weekday": F.weekday("entered_on"),
        "month": F.month("entered_on"),
    }
    return F.array(
        *(
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )


def predict_delay_risk(model: PipelineModel, arrivals: DataFrame) -> DataFrame:
    """Add ``risk``, the probability of missing the crossing target, predicted from the ``traits`` column."""
    return model.transform(arrivals).select(
        *arrivals.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def predict_delivery_days(model: PipelineModel, arrivals: DataFrame) -> DataFrame:
    """Add ``predicted_days``, the time from entry to delivery, predicted from the ``traits`` column."""
    days = F.least(
        F.greatest(F.expm1("prediction"), F.lit(0.0)), F.lit(float(MAX_DELIVERY_DAYS))
    )
    return model.transform(arrivals).select(
        *arrivals.columns, days.alias("predicted_days")
    )


def _fit(estimator: Estimator, train_df: DataFrame, output: str) -> PipelineModel:
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return fit_and_reload(Pipeline(stages=[hashing_tf, estimator]), train_df, output)


def _split_train_test(
    arrivals: DataFrame, outcome: Column, outcome_date_col: str, cut_off: date
) -> tuple[DataFrame, DataFrame]:
    """Split operations into training (outcome known before the cut-off) and test (entered on or after it) sets."""
    entered_on = F.col("entered_on")
    is_train = (
        (entered_on < cut_off)
        & (F.col(outcome_date_col) < cut_off)
        & outcome.isNotNull()
    )
    split = F.when(is_train, "past").when(entered_on >= cut_off, "recent")
    dataset = materialize(
        arrivals.select(
            "operation_id",
            build_arrival_features().alias("traits"),
            outcome,
            split.alias("era"),
        )
    )
    train_df, test_df = (
        dataset.filter(F.col("era") == name).drop("era") for name in ("past", "recent")
    )
    return train_df, test_df


def delay_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_off: date = TRAINING_CUT_OFF,
    output: str | None = None,
) -> DataFrame:
    """Train a model and predict, as of arrival, each test operation's probability of missing its crossing target."""
    output = output or new_shared_path(spark, "delay-risk-model")
    is_late = F.when(
        F.isnotnull("crossing_date"), F.col("target_status") == DELAYED
    ).alias("late")
    train_df, test_df = _split_train_test(
        with_target_status(read_table(spark, data_dir, "operations")),
        is_late,
        "crossing_date",
        cut_off,
    )
    late_rate = train_df.agg(F.avg(F.col("late").cast("int"))).first()[0]
    if late_rate in (None, 0, 1):
        log.warning("the past holds no mix of late and timely operations to learn from")
        return test_df.select(
            "operation_id",
            "late",
            F.lit(0.5 if late_rate is None else late_rate).alias("risk"),
        )

    labelled_df = train_df.withColumn("label", F.col("late").cast("double"))
    predictions = predict_delay_risk(
        _fit(LogisticRegression(regParam=0.01, maxIter=15), labelled_df, output),
        test_df,
    )
    eval_df = predictions.filter(F.isnotnull("late")).select(
        F.col("late").cast("double").alias("label"), "risk"
    )
    eval_count = eval_df.count()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(eval_df)
        if eval_count
        else None
    )
    report_metrics(spark, output, known_rows=eval_count, area_under_roc=auc)
    return predictions.drop("traits")


def delivery_days_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_off: date = TRAINING_CUT_OFF,
    output: str | None = None,
) -> DataFrame:
    """Train a model and predict, as of arrival, each test operation's days to delivery.

    Delays are multiplicative rather than additive, so the target is log-transformed. This also
    makes the regression fit the typical case instead of being skewed by rare long delays.
    """
    output = output or new_shared_path(spark, "delivery-days-model")
    arrivals = with_dates(
        read_table(spark, data_dir, "operations"), "entered_on", "delivered_on"
    )
    days = calendar_days("entered_on", "delivered_on")
    actual_days = F.when(days.between(0, MAX_DELIVERY_DAYS), days).alias("actual_days")
    train_df, test_df = _split_train_test(
        arrivals, actual_days, "delivered_on", cut_off
    )
    # The exact median is cheap here: it keeps a count for each of the few distinct values.
    median_days = train_df.agg(F.median("actual_days")).first()[0]
    if median_days is None:
        log.warning("the past holds no deliveries to learn from")
        return test_df.select(
            "operation_id", "actual_days", F.lit(0.0).alias("predicted_days")
        )

    labelled_df = train_df.withColumn("label", F.log1p("actual_days"))
    predictions = predict_delivery_days(
        _fit(LinearRegression(regParam=0.01, solver="normal"), labelled_df, output),
        test_df,
    )
    eval_count, model_mae, baseline_mae = predictions.agg(
        F.count("actual_days"),
        F.avg(F.abs(F.col("actual_days") - F.col("predicted_days"))),
        F.avg(F.abs(F.col("actual_days") - median_days)),
    ).first()
    report_metrics(
        spark,
        output,
        known_rows=eval_count,
        mean_absolute_error=model_mae,
        median_error=baseline_mae,
    )
    return predictions.drop("traits")
