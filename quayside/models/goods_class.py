"""Classifier that predicts a catalog list for goods descriptions missing from the catalog."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.keys import non_placeholder_key
from quayside.models.training import fit_and_reload, report_metrics
from quayside.operators.columns import union_by_name
from quayside.sources.tables import read_tables
from quayside.workspace import materialize, new_shared_path

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
# Labelled texts whose length is a multiple of this form the test set, so the split needs no seed
# and stays stable as the catalog grows.
HOLD_OUT_LENGTH = 5
NUM_HASHED_FEATURES = 1 << 13


def build_labelled_texts(catalog: DataFrame, operations: DataFrame) -> DataFrame:
    """Return distinct ``goods`` texts with their ``split`` and, if in exactly one list, their ``actual_class``."""
    catalog_texts = catalog.select(F.col("description").alias("goods"), "list_name")
    unambiguous_label = F.when(
        F.min("list_name") == F.max("list_name"), F.min("list_name")
    )
    texts = (
        union_by_name([catalog_texts, operations.select("goods").distinct()])
        .groupBy(non_placeholder_key("goods").alias("goods"))
        .agg(unambiguous_label.alias("actual_class"))
        .filter(F.isnotnull("goods"))
    )
    split = F.when(F.isnull("actual_class"), UNLABELLED).when(
        F.length("goods") % HOLD_OUT_LENGTH == 0, TEST
    )
    return texts.select("goods", split.otherwise(TRAIN).alias("split"), "actual_class")


def train_goods_classifier(train_df: DataFrame, output: str) -> PipelineModel:
    """Fit a bag-of-words naive Bayes classifier on ``(goods, actual_class)``. Naive Bayes trains in one pass."""
    stages = [
        StringIndexer(inputCol="actual_class", outputCol="label"),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
            binary=True,
        ),
        NaiveBayes(),
    ]
    return fit_and_reload(
        Pipeline(stages=stages),
        train_df.withColumn("terms", _tokenize_description()),
        output,
    )


def predict_classes(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Add the ``predicted_class`` of each ``goods`` text and its probability as ``confidence``."""
    indexer, *scoring_stages = model.stages
    predictions = PipelineModel(scoring_stages).transform(
        texts.withColumn("terms", _tokenize_description())
    )
    return predictions.select(
        *texts.columns,
        F.get(F.lit(list(indexer.labels)), F.col("prediction").cast("int")).alias(
            "predicted_class"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def _tokenize_description() -> Column:
    """Tokenize ``goods`` into uppercase words. Digits are dropped, as doses and model numbers carry little signal."""
    return F.regexp_extract_all(F.upper("goods"), F.lit(r"\p{L}+"), 0)


def goods_class_model(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train a classifier on catalog descriptions and predict a catalog list for every distinct description."""
    output = output or new_shared_path(spark, "goods-class-model")
    texts = materialize(
        build_labelled_texts(
            *read_tables(spark, data_dir, "goods_catalog", "operations")
        )
    )
    train_df = texts.filter(F.col("split") == TRAIN)
    if train_df.isEmpty():
        return texts.withColumns(
            {
                "predicted_class": F.lit(None).cast("string"),
                "confidence": F.lit(None).cast("double"),
            }
        )
    predictions = predict_classes(train_goods_classifier(train_df, output), texts)
    is_correct = (F.col("predicted_class") == F.col("actual_class")).cast("int")
    test_rows, accuracy = (
        predictions.filter(F.col("split") == TEST)
        .agg(F.count("*"), F.avg(is_correct))
        .first()
    )
    report_metrics(spark, output, test_rows=test_rows, accuracy=accuracy)
    return predictions
