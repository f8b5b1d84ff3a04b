"""Queries that run each operator on a full table in a data directory, with production parameters.

The directory contains ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, toxic) and
``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.bpe import round_trip
from quayside.llm.jaccard import jaccard_groups
from quayside.llm.kmeans_tree import approximate_neighbours
from quayside.llm.language_model import score_texts, train_language_model
from quayside.llm.packing import pack_mixture
from quayside.llm.pseudonyms import pseudonymise
from quayside.llm.token_shards import (
    fetch_documents,
    read_token_shards,
    write_token_shards,
)
from quayside.llm.tokens import tokenize, resolve_vocabulary_path
from quayside.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from quayside.llm.toxicity_model import ToxicityModel
from quayside.llm.voronoi_join import top_inner_products
from quayside.sources.files import require_path
from quayside.sources.tables import table_path
from quayside.workspace import new_shared_path

log = logging.getLogger(__name__)

KEY_SETTING = "spark.quayside.pseudonymSecret"
TRIAL_KEY = "a public key for trial runs"
NEIGHBOURS = 10
QUERY_SPACING = 100
QUANTISATION_SCALE = 1024
TOXICITY_FOLDS, LANGUAGE_MODEL_FOLDS = 5, 10
SEQUENCE_TOKENS, RAISED_SHARE = 2048, 0.25
PACKING_END_ID, SHARD_END_ID = 1, 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory with its stored schema."""
    return spark.read.parquet(require_path(spark, table_path(data_dir, name), name))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of every hundredth embedding using a k-means tree."""
    return approximate_neighbours(
        *_load_embeddings_and_queries(spark, data_dir), NEIGHBOURS
    )


def best_matching_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top ten matches for every hundredth embedding by inner product of the quantised vectors."""
    return top_inner_products(
        *_load_embeddings_and_queries(spark, data_dir), NEIGHBOURS, QUANTISATION_SCALE
    )


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold out of ``n_folds`` that is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 0


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` with the labels in ``data_dir``, excluding the held-out fold."""
    return train_toxicity(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(~held_out(TOXICITY_FOLDS)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label. Use the ``held_out`` rows for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, and its number of direct matches."""
    groups = jaccard_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's secret key. If unset, fall back to a public key that lets anyone reverse the pseudonyms."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so these pseudonyms are fit for trials only", KEY_SETTING
        )
    return key or TRIAL_KEY


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text, with the count and kinds of PII replaced."""
    pseudonymised = pseudonymise(
        read_corpus_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymised.select(
        "doc_id", "text", F.size("pii_kinds").alias("n_pseudonyms"), "pii_kinds"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model of the corpus and a unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and checksums of its token ids, decoded text and offsets."""
    ranks_path = resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return round_trip(
        read_corpus_table(spark, data_dir, "documents"), ranks_path
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.crc32("token_offsets").alias("offsets_crc32"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return all document pieces, packed into training sequences that each match the corpus's source mixture."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    shares: Mapping[str, float] | None = None,
) -> DataFrame:
    """Tokenise documents with the word-level vocabulary and pack them; see ``pack_mixture``."""
    tokenized = tokenize(
        docs,
        resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir),
        PACKING_END_ID,
    )
    return pack_mixture(tokenized, SEQUENCE_TOKENS, shares=shares)


def raised_source_mixture(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens by sequence and source, weighting the source with the fewest documents at 25% until exhausted."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rarest = (
        docs.filter(F.isnotnull("source"))
        .groupBy("source")
        .count()
        .orderBy("count", "source")
        .take(1)
    )
    shares = {row.source: RAISED_SHARE for row in rarest}
    grouped = pack_documents(docs, tokenizer_dir, shares).groupBy(
        "sequence_id", "source"
    )
    target_share = F.when(F.col("source").isin(list(shares)), RAISED_SHARE)
    return grouped.agg(F.sum("length").alias("n_tokens")).withColumn(
        "target_share", target_share
    )


def token_shard_contents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as seekable token shards, then read them back and return one row per document."""
    shard_dir = _write_shards(
        read_corpus_table(spark, data_dir, "documents"), output, tokenizer_dir
    )
    stored = read_token_shards(spark, shard_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def corpus_shard_lookup(
    spark: SparkSession,
    data_dir: str,
    requested_docs: DataFrame | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token shards and fetch ``requested_docs``, decompressing only their frames.

    Defaults to documents containing ``@``, as a privacy review would request.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    requested_docs = (
        docs.filter(F.col("text").contains("@"))
        if requested_docs is None
        else requested_docs
    )
    return fetch_documents(_write_shards(docs, None, tokenizer_dir), requested_docs)


def _write_shards(
    docs: DataFrame, output: str | None, tokenizer_dir: str | None
) -> str:
    output = output or new_shared_path(docs.sparkSession, "token-shards")
    write_token_shards(
        docs,
        output,
        resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir),
        SHARD_END_ID,
        id_bytes=2,
    )
    return output


def _load_embeddings_and_queries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embeddings, embeddings.filter(F.col("vec_id") % QUERY_SPACING == 0)
