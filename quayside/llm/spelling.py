"""Group spelling variants in a corpus under their most frequent form.

Neighbours (words at edit distance 1) are found with a sharded frequency-vector trie. Every task has
the top of the trie, so a word is routed only to the shards its search reaches, and the search is
completed there. Neither the vocabulary nor the matching pairs are collected: each shard returns a
neighbour count and the best neighbour for each query word.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import iter_chunks, iter_batch_groups
from quayside.llm.columns import long_id_column, clean_text_column
from quayside.llm.frequency_trie import (
    LetterGroups,
    TrieShards,
    Subtrie,
    EncodedWords,
    get_sort_keys,
)
from quayside.llm.workers import map_batches
from quayside.operators.joins import lookup
from quayside.session import get_shuffle_partitions
from quayside.workspace import stage_table

# The letters of ASCII and of the Latin-1 Supplement block.
LATIN_LETTERS = "[A-Za-zÀ-ÿ]"
MIN_LENGTH, MIN_COUNT, DOMINANCE = 6, 5, 5
WORDS_PER_SHARD, BYTES_PER_CHUNK = 50_000, 1 << 20
# The driver collects the most frequent letters and a sample of at most 4 million keys to partition the trie.
WEIGHED_LETTERS = 256
KEYS_PER_SHARD = 64
MAX_SHARDS = 1 << 16


def extract_words(
    docs: DataFrame,
    min_length: int = 1,
    letters: str = LATIN_LETTERS,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_length`` ``letters``, lowercasing A to Z.

    Texts are never truncated. Null and empty texts produce no rows, duplicate input rows produce
    duplicate words, and other columns are dropped.
    """
    matches = F.regexp_extract_all(
        clean_text_column(text_col), F.lit(f"{letters}{{{min_length},}}"), 0
    )
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(
        long_id_column(id_col).alias("doc_id"), F.explode(matches).alias("word")
    )
    return words.withColumn(
        "word",
        F.when(F.col("word").rlike("[A-Z]"), lowercased).otherwise(F.col("word")),
    )


def count_words(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return ``(word, n)`` for non-null words with at least ``min_length`` code points and ``n >= min_count``."""
    word_counts = (
        words.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return word_counts.filter(F.col("n") >= min_count)


def group_spellings(
    vocabulary: DataFrame,
    dominance: float = DOMINANCE,
    words_per_shard: int = WORDS_PER_SHARD,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each word in a ``(word, n)`` table.

    ``n_near`` counts the word's neighbours: words that differ by one inserted, deleted or substituted code
    point. ``form`` is the most frequent neighbour, with ties broken by code point order, provided its count
    ``form_n`` is at least ``dominance`` times the word's own; otherwise both are null. ``root`` is the end
    of the ``form`` chain, or the word itself if it has no form. ``words_per_shard`` does not affect the result.

    Counts of duplicate words are summed. Null or empty words and rows without a positive count are
    ignored. Words are compared in full, regardless of length. Other columns are dropped whatever their
    names, and empty input produces empty output.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, or they could be forms of each other"
        )
    valid = vocabulary.select(
        clean_text_column("word").alias("word"), F.col("n").cast("long")
    ).filter("word <> '' AND n > 0")
    words = stage_table(valid.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    vocab_size, min_count, max_count = words.agg(
        F.count("*"), F.min("n"), F.max("n")
    ).first()

    groups = _build_letter_groups(words)
    shards = _partition_trie(words, vocab_size, groups, words_per_shard)
    routed = map_batches(
        words,
        partial(_route_to_shards, groups, shards),
        "word string, n long, shard int, is_guest int",
    )
    partitioned = routed.repartitionById(len(shards), "shard").sortWithinPartitions(
        "shard", "is_guest", -routed.n, "word"
    )
    result_schema = "word string, n long, n_near long, best string, best_n long"
    shard_results = map_batches(
        partitioned, partial(_search_shards, groups, shards), result_schema
    )

    best = F.min(
        F.when(
            F.col("n_near") > 0,
            F.struct((-F.col("best_n")).alias("rarity"), "best", "best_n"),
        )
    )
    totals = shard_results.groupBy("word", "n").agg(
        F.sum("n_near").alias("n_near"), best.alias("near")
    )
    form = F.when(F.col("near.best_n") >= F.col("n") * dominance, F.col("near"))
    forms = stage_table(
        totals.withColumns({"form": form["best"], "form_n": form["best_n"]}).drop(
            "near"
        ),
        "forms",
    )
    max_chain_length = math.log(max_count / min_count, dominance) if vocab_size else 0
    with_roots = forms.join(
        _resolve_roots(forms, math.ceil(max_chain_length)), "word", "left"
    )
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _build_letter_groups(words: DataFrame) -> LetterGroups:
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).filter(
        "letter <> ''"
    )
    return LetterGroups(
        dict(
            letters.groupBy("letter")
            .count()
            .orderBy(F.desc("count"))
            .take(WEIGHED_LETTERS)
        )
    )


def _partition_trie(
    words: DataFrame, size: int, groups: LetterGroups, words_per_shard: int
) -> TrieShards:
    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "word", BYTES_PER_CHUNK):
            encoded = EncodedWords(batch["word"], groups)
            yield pa.record_batch(
                {"key": get_sort_keys(encoded.paths(), encoded.halves()[0])}
            )

    min_shards = min(
        get_shuffle_partitions(words.sparkSession), size // (4 * KEYS_PER_SHARD)
    )
    n_shards = min(MAX_SHARDS, max(min_shards, math.ceil(size / words_per_shard)))
    if n_shards <= 1:
        return TrieShards(np.empty(0, np.int64))
    sample = words.sample(min(1.0, n_shards * KEYS_PER_SHARD / size), seed=0)
    sorted_keys = np.sort(
        map_batches(sample, compute_keys, "key long").toArrow()["key"].to_numpy()
    )
    return TrieShards(
        np.unique(sorted_keys[np.arange(1, n_shards) * len(sorted_keys) // n_shards])
    )


def _route_to_shards(
    groups: LetterGroups, shards: TrieShards, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each word to every shard its search reaches, setting ``is_guest`` where it is not indexed."""
    for batch in iter_chunks(batches, "word", BYTES_PER_CHUNK):
        words = EncodedWords(batch["word"], groups)
        rows, shard_ids = shards.visits(words)
        first_owner, second_owner = (
            shards.holding(get_sort_keys(words.paths(), half))[rows]
            for half in words.halves()
        )
        is_query_only = (shard_ids != first_owner) & (shard_ids != second_owner)
        replicated = batch.take(rows).append_column(
            "shard", pa.array(shard_ids, pa.int32())
        )
        yield replicated.append_column(
            "is_guest", pa.array(is_query_only.astype(np.int32))
        )


def _search_shards(
    groups: LetterGroups, shards: TrieShards, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each shard. Indexed words arrive first, in rank order, and stay in memory; the rest are streamed."""
    for shard, shard_batches in iter_batch_groups(batches, "shard"):
        trie = None
        for is_query_only, queries in iter_batch_groups(shard_batches, "is_guest"):
            if not is_query_only:
                indexed = pa.concat_batches(list(queries))
                trie, queries = Subtrie(
                    EncodedWords(indexed["word"], groups), shards, shard
                ), [indexed]
            if trie:
                yield from (
                    _find_neighbours(trie, indexed, groups, chunk)
                    for chunk in iter_chunks(queries, "word", BYTES_PER_CHUNK)
                )


def _find_neighbours(
    trie: Subtrie,
    indexed: pa.RecordBatch,
    groups: LetterGroups,
    queries: pa.RecordBatch,
) -> pa.RecordBatch:
    n_near = np.zeros(len(queries), np.int64)
    best_indices = np.full(len(queries), len(indexed) - 1)
    for query_indices, match_indices in trie.near(
        EncodedWords(queries["word"], groups)
    ):
        np.add.at(n_near, query_indices, 1)
        np.minimum.at(best_indices, query_indices, match_indices)
    best_matches = indexed.take(pa.array(best_indices, mask=n_near == 0))
    columns = {"word": queries["word"], "n": queries["n"], "n_near": n_near}
    columns |= {"best": best_matches["word"], "best_n": best_matches["n"]}
    return pa.record_batch(columns).filter(
        (n_near > 0) | (queries["is_guest"].to_numpy() == 0)
    )


def _resolve_roots(forms: DataFrame, max_chain_length: int) -> DataFrame:
    """Resolve the ``root`` of each word that has a form by pointer jumping, doubling the hop count on each pass."""
    roots = forms.filter(F.isnotnull("form")).select(
        "word", F.col("form").alias("root")
    )
    hops = 1
    while hops < max_chain_length:
        joined = lookup(
            roots, roots.toDF("via", "beyond"), {"via": "root"}, salt="rows"
        )
        roots = stage_table(
            joined.select("word", F.coalesce("beyond", "root").alias("root")), "roots"
        )
        hops *= 2
    return roots
