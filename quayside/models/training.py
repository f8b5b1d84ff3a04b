"""Training, persistence and metrics helpers shared by all models."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from quayside.sources.sinks import write_table
from quayside.sources.tables import literal_table

log = logging.getLogger(__name__)


def fit_and_reload(
    pipeline: Pipeline, train_df: DataFrame, output: str
) -> PipelineModel:
    """Fit a pipeline, save it under ``output`` and return the model reloaded as a downstream job would load it."""
    pipeline.fit(train_df).write().overwrite().save(f"{output}/model")
    return load_model(output)


def load_model(output: str) -> PipelineModel:
    """Load the model that a training job saved under ``output``."""
    return PipelineModel.load(f"{output}/model")


def report_metrics(spark: SparkSession, output: str, **metrics: float | None) -> None:
    """Log a model's test set metrics and write them alongside the model."""
    log.info("quality of the model at %s: %s", output, metrics)
    schema = ", ".join(f"{name} double" for name in metrics)
    write_table(
        literal_table(spark, schema, [tuple(metrics.values())]), f"{output}/quality"
    )
