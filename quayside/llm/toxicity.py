"""Score whole documents for toxicity with a bidirectional GRU over word and character features.

Spark measures how strongly each word and character n-gram in the training sample is associated with
toxicity, which determines the vocabulary and initial embeddings. The network is then trained in NumPy,
broadcast, and applied to all sliding windows of every text without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import any_of
from quayside.llm.arrays import (
    iter_chunks,
    concat_ranges,
    reduce_rows,
    bounds_to_row_indices,
    run_bounds,
)
from quayside.llm.columns import long_id_column, clean_text_column, unique_column_name
from quayside.llm.toxicity_model import HashedFeatures, ToxicityModel
from quayside.llm.words import TokenizedTexts
from quayside.llm.workers import map_batches, with_computed_columns
from quayside.operators.columns import quoted
from quayside.operators.dedup import keep_first
from quayside.workspace import stage_table

THRESHOLD = 0.5
# Minimum document frequency for a feature to get a dedicated embedding.
MIN_DOCUMENTS = 3
# Among n features, a few reach a log-likelihood ratio of about this value times log n by chance alone.
CHANCE_SURPRISE = 0.7
# Exponent that sharply reduces the evidence score of features that also occur in non-toxic texts.
PURITY_POWER = 8


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 4 << 20,
    max_features: int = 100_000,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks 1 (toxic) or 0, using only their text as input.

    The vocabulary is built from up to ``max_rows`` labelled documents per class. From these, whole texts
    totalling up to ``max_bytes`` per class are collected for training. Both are sampled by a hash of the id,
    so the result is independent of partitioning. The ``max_features`` most informative features get dedicated
    embeddings. The rest are hashed into shared embeddings, which are also trained.

    Rows with a null id or label are ignored, and documents with conflicting labels are treated as toxic.
    Exact duplicates and most near-duplicates are removed. If only one class is present, the model always
    predicts that class; with no training data, it predicts non-toxic.
    """
    texts = docs.select(
        long_id_column(id_col).alias("doc_id"),
        clean_text_column(text_col).alias("text"),
    )
    binary_labels = labels.select(
        long_id_column(id_col).alias("doc_id"),
        (F.col(quoted(label_col)).cast("int") > 0).alias("toxic"),
    )
    examples = stage_table(
        _sample_examples(texts, binary_labels, max_rows, seed), "toxicity-examples"
    )
    features, evidence = _build_vocabulary(examples, max_features)

    eligible = examples.filter(F.octet_length("text") <= max_bytes)
    within_budget = (
        (F.col("toxic") == toxic) & (F.col("lot") <= cutoff)
        for toxic, cutoff in _find_sample_cutoffs(eligible, max_bytes)
    )
    sample = eligible.filter(any_of(within_budget)).toArrow().sort_by("lot")

    rng = np.random.default_rng(seed)
    model = ToxicityModel.untrained(features, evidence, rng)
    model.fit(sample["text"], sample["toxic"].to_numpy(), rng)
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add a column with the maximum toxicity probability (0 to 1) across each text's windows.

    Null texts and texts without words score 0. Every window is scored, regardless of text length. All rows are
    kept, including duplicates, and empty input produces empty output. An existing ``output_col`` is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        clean_text_column(text_col),
        lambda texts: {output_col: broadcast_model.value.score(texts)},
        f"`{output_col}` double",
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input schema."""
    score_col = unique_column_name(docs, "toxicity")
    return (
        score_toxicity(docs, model, text_col, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    labelled = (
        labels.dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts, "doc_id", "semi")
    )
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    class_samples = [
        labelled.filter(F.col("toxic") == label).orderBy(sample_key).limit(max_rows)
        for label in (False, True)
    ]
    # Broadcast the sampled ids (at most 2 * max_rows) to avoid shuffling the corpus.
    sampled = texts.join(
        F.broadcast(class_samples[0].union(class_samples[1])), "doc_id"
    ).withColumn("lot", F.xxhash64(sample_key, "text"))
    examples = with_computed_columns(
        sampled, F.col("text"), _fingerprints, "least long, greatest long"
    )
    # Deduplicate, or every rare word in a toxic text with many near-duplicates would look predictive.
    for fingerprint in ("least", "greatest"):
        examples = keep_first(examples, ["toxic", fingerprint], ["lot"])
    return examples.select("text", "toxic", "lot")


def _find_sample_cutoffs(
    examples: DataFrame, max_bytes: int
) -> Iterable[tuple[bool, int]]:
    """Return, per class, the largest sampling key (``lot``) that keeps the total text size within ``max_bytes``."""
    remaining_bytes = dict.fromkeys((False, True), max_bytes)
    cutoffs = {}
    for toxic, sample_key, size in sorted(
        examples.select("toxic", "lot", F.octet_length("text")).collect()
    ):
        remaining_bytes[toxic] -= size
        if remaining_bytes[toxic] >= 0:
            cutoffs[toxic] = sample_key
    return cutoffs.items()


def _fingerprints(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return each text's minimum and maximum shingle hash, each of which near-duplicates are likely to share."""
    hashes, bounds = TokenizedTexts.of(texts).shingles(3)
    reducers = {"least": np.minimum, "greatest": np.maximum}
    return {
        name: reduce_rows(reducer, hashes.view(np.int64), bounds)
        for name, reducer in reducers.items()
    }


def _build_vocabulary(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that get dedicated embeddings, and their toxicity evidence scores (0 to 1).

    The score reflects how far a feature's toxic rate exceeds the base rate. It is weighted by a
    likelihood-ratio significance measure, corrected for the number of features tested.
    """
    partial_counts = map_batches(
        examples, _count_features, "feature long, toxic long, documents long"
    )
    counts = partial_counts.rollup("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents")
    )
    frequent = counts.filter(
        F.isnull("feature") | (F.col("documents") >= MIN_DOCUMENTS)
    )
    sort_keys = [
        F.isnotnull("feature"),
        F.desc(F.col("toxic") ** 2 / F.col("documents")),
        "feature",
    ]
    table = frequent.orderBy(*sort_keys).limit(max_features + 1).toArrow()
    toxic_counts = table["toxic"].to_numpy()
    doc_counts = table["documents"].to_numpy()

    base_rate = (toxic_counts[:1].sum() + 1) / (doc_counts[:1].sum() + 2)
    rates = toxic_counts[1:] / doc_counts[1:]
    rates = rates.clip(1e-9, 1 - 1e-9)
    log_likelihood_ratio = doc_counts[1:] * (
        rates * np.log(rates / base_rate)
        + (1 - rates) * np.log((1 - rates) / (1 - base_rate))
    )
    confidence = (
        log_likelihood_ratio / math.log(len(rates) + 2) - CHANCE_SURPRISE
    ).clip(0, 1)
    return (
        table["feature"][1:].to_numpy(),
        confidence * ((rates - base_rate) / (1 - base_rate)).clip(0) ** PURITY_POWER,
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and total document counts of each feature, per chunk."""
    for chunk in iter_chunks(batches, "text", 1 << 20):
        words = TokenizedTexts.of(chunk["text"])
        hashed, is_toxic = HashedFeatures.of(words), chunk["toxic"].to_numpy(
            zero_copy_only=False
        )
        encoded = pc.dictionary_encode(
            pa.array(np.concatenate([hashed.words, hashed.grams]))
        )
        word_features, gram_features = np.split(
            encoded.indices.to_numpy(), [len(hashed.words)]
        )

        text_indices, codes = _distinct_pairs(
            bounds_to_row_indices(words.bounds), words.codes
        )
        gram_counts = np.diff(hashed.gram_bounds)[codes]
        text_indices, features = _distinct_pairs(
            np.concatenate([text_indices, np.repeat(text_indices, gram_counts)]),
            np.concatenate(
                [
                    word_features[codes],
                    gram_features[
                        concat_ranges(hashed.gram_bounds[codes], gram_counts)
                    ],
                ]
            ),
        )
        counts = [
            np.bincount(subset, minlength=len(encoded.dictionary))
            for subset in (features[is_toxic[text_indices]], features)
        ]
        yield pa.record_batch(
            [encoded.dictionary, *counts], ["feature", "toxic", "documents"]
        )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second)
    pairs = pairs[run_bounds(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF
