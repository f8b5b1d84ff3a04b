"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Training counts every n-gram without pruning: counts are pre-aggregated per chunk, and a single
shuffle sends each n-gram to the task that builds its filter segment. Scoring broadcasts the filter
and shuffles no text. A filter above the broadcast limit stays distributed. Each chunk then sends its
distinct n-grams to the segments in packed blocks and receives one byte per n-gram, giving the same scores.

A text's tokens are its ``words`` followed by an end token, which also serves as the context of a first word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    CHUNK_BYTES,
    pack_by_bucket,
    lengths_to_bounds,
    bucket_order,
    iter_chunks,
    pack,
    concat_ranges,
    reduce_rows,
    run_bounds,
    splitmix64,
    unpack,
)
from quayside.llm.bloom import (
    LEVEL_COUNTS,
    LogFrequencyFilter,
    build_segment,
    get_segment_ids,
)
from quayside.llm.columns import long_id_column, clean_text_column
from quayside.llm.words import TokenizedTexts, hash_values
from quayside.llm.workers import (
    map_batches,
    estimate_text_bucket_count,
    with_computed_columns,
)
from quayside.operators.columns import union_by_name
from quayside.operators.joins import lookup
from quayside.workspace import stage_shuffled, stage_table

# Words are never empty, so the empty string is safe to use as the end token.
END_TOKEN_HASH = hash_values(pa.array([b""]))[0]
# Additive smoothing for every token count. All out-of-vocabulary tokens share one pseudo-count.
PSEUDO_COUNT = 0.1
# A context's interpolation weight approaches MAX_TRUST, reaching half of it at HALF_TRUST_COUNT occurrences.
MAX_TRUST, HALF_TRUST_COUNT = 0.8, 200
# Scoring uses smaller chunks than usual because workers also hold the filter in memory.
SCORING_CHUNK_BYTES = 1 << 20
# The segment count determines which n-grams collide in the filter, so it must not depend on session settings.
MIN_SEGMENTS = 32
# Distributed lookups run in this many sequential waves, each reusing the previous wave's disk space.
WAVES = 4
MODEL_SCHEMA = "segment long, bits binary, words array<long>, counts array<long>"
# The ``TokenizedTexts`` fields needed to reconstruct a chunk's n-grams, and their dtypes.
ENCODED_WORD_DTYPES = {"hashes": np.uint64, "codes": np.int32, "bounds": np.int64}


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``table`` has one row per non-empty segment: filter ``bits``, ``words`` and exact ``counts``."""

    table: DataFrame
    order: int
    segments: int
    tokens: int
    distinct_tokens: int
    filter_bytes: int

    @property
    def smoothed_total(self) -> float:
        """The denominator of the smoothed unigram probabilities."""
        return self.tokens + PSEUDO_COUNT * (self.distinct_tokens + 1)

    @property
    def vocabulary(self) -> DataFrame:
        """One ``(word, count)`` row per distinct training token."""
        return self.table.select(F.inline(F.arrays_zip("words", "counts"))).toDF(
            "word", "count"
        )


def train_language_model(
    docs: DataFrame, order: int = 2, text_col: str = "text"
) -> LanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens.

    A null text is treated as empty and contributes only an end token. Duplicate rows are each counted.
    Empty input produces a model for which every token is out of vocabulary.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    texts = docs.select(clean_text_column(text_col).alias("text"))
    n_segments = estimate_text_bucket_count(
        texts, entries_per_word=max(1, order - 1), at_least=MIN_SEGMENTS
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            keys, bounds = _ngram_keys(_encode_words(chunk["text"]), order)
            for n, (all_keys, is_valid) in enumerate(
                zip(keys, _valid_ngram_mask(bounds, order)), 1
            ):
                ngrams, counts = np.unique(all_keys[is_valid], return_counts=True)
                blocks = pack_by_bucket(
                    get_segment_ids(ngrams, n_segments),
                    keys=ngrams,
                    counts=counts.astype(np.uint32),
                )
                yield pa.record_batch(
                    {**blocks, "are_words": np.full(len(blocks["bucket"]), n == 1)}
                )

    blocks = map_batches(
        texts,
        count_ngrams,
        "bucket long, keys binary, counts binary, are_words boolean",
    )
    table = stage_shuffled(
        blocks.groupBy("bucket").applyInArrow(_build_segment_row, MODEL_SCHEMA),
        "language-model",
    )
    segment_tokens = F.aggregate(
        "counts", F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    totals = table.agg(
        F.sum(segment_tokens), F.sum(F.size("counts")), F.sum(F.length("bits"))
    ).first()
    n_tokens, vocab_size, stored_bytes = (total or 0 for total in totals)
    # Empty segments are not stored, but each occupies one 64-bit word in the filter.
    return LanguageModel(
        table, order, n_segments, n_tokens, vocab_size, stored_bytes + 8 * n_segments
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = 256 << 20,
    max_broadcast_words: int = 1 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the text's log10 probability from the filter's counts, interpolated from short
    contexts to long ones. ``base_score`` is a baseline computed from exact unigram counts, and
    ``n_known`` counts the tokens seen in training. Exact counts for the ``max_broadcast_words``
    most frequent words are broadcast; the rest are looked up with a join.

    A null text is treated as empty, so only its end token is scored. Very long texts, duplicate rows and
    rows with a null id are all scored in full. Other columns are ignored, and empty input returns no rows.
    """
    sc = docs.sparkSession.sparkContext
    order = model.order
    smoothed_total = model.smoothed_total
    broadcast_words = sc.broadcast(_collect_top_words(model, max_broadcast_words))
    broadcast_filter = (
        sc.broadcast(_collect_filter(model))
        if model.filter_bytes <= max_broadcast_bytes
        else None
    )

    def score_chunk(texts: pa.Array) -> dict:
        encoded = _encode_words(texts)
        keys, bounds = _ngram_keys(encoded, order)
        counts = _lookup_deduplicated(
            keys[0],
            lambda unique_keys: _lookup_exact_counts(
                unique_keys, *broadcast_words.value
            ),
        )
        columns = {
            "n_tokens": np.diff(bounds),
            "n_known": reduce_rows(np.add, np.sign(counts), bounds),
            "base_score": reduce_rows(
                np.add, np.log10((counts + PSEUDO_COUNT) / smoothed_total), bounds
            ),
            "rare_words": pa.ListArray.from_arrays(
                lengths_to_bounds(counts == 0)[bounds], keys[0, counts == 0]
            ),
        }
        if broadcast_filter is None:
            first_row_bounds = np.sign(np.arange(len(bounds)))
            return columns | {
                name: pack(values, first_row_bounds * len(values))
                for name, values in encoded.items()
            }
        ngram_counts = np.stack(
            [
                _lookup_deduplicated(ngrams, broadcast_filter.value.counts)
                for ngrams in keys
            ]
        )
        return columns | {
            "score": _log_probabilities(ngram_counts, bounds, smoothed_total)
        }

    schema = "n_tokens long, n_known long, base_score double, rare_words array<long>, "
    schema += (
        ", ".join(f"{name} binary" for name in ENCODED_WORD_DTYPES)
        if broadcast_filter is None
        else "score double"
    )
    chunk_bytes = CHUNK_BYTES if broadcast_filter is None else SCORING_CHUNK_BYTES
    texts = docs.select(
        long_id_column(id_col).alias("doc_id"),
        clean_text_column(text_col).alias("text"),
    )
    rows = with_computed_columns(
        texts, F.col("text"), score_chunk, schema, chunk_bytes
    ).drop("text")
    rows = stage_table(
        rows.withColumn("row", F.monotonically_increasing_id()), "text-scores", "zstd"
    )

    # Words missing from the broadcast were scored as out of vocabulary. Correct them using the full vocabulary.
    rare_words = rows.select("row", F.explode("rare_words").alias("word"))
    corrections = lookup(
        rare_words, model.vocabulary, ["word"], "inner", salt="rows"
    ).groupBy("row")
    corrections = corrections.agg(
        F.count("*").alias("known"),
        F.sum(F.log10(1 + F.col("count") / PSEUDO_COUNT)).alias("gain"),
    )
    scored = (
        rows.join(_score_without_broadcast(rows, model), "row")
        if broadcast_filter is None
        else rows
    )
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("known")).alias("n_known"),
        (F.col("base_score") + F.zeroifnull("gain")).alias("base_score"),
        "score",
    )


def _encode_words(texts: pa.Array) -> dict[str, np.ndarray]:
    tokenized = TokenizedTexts.of(texts)
    return {
        name: np.asarray(getattr(tokenized, name), dtype)
        for name, dtype in ENCODED_WORD_DTYPES.items()
    }


def _ngram_keys(
    encoded: dict[str, np.ndarray], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash keys, indexed by n-gram size and last token, and the token bounds of each text."""
    bounds = encoded["bounds"]
    tokens = np.insert(encoded["hashes"][encoded["codes"]], bounds[1:], END_TOKEN_HASH)
    keys = [splitmix64(tokens)]
    for _ in range(1, order):
        keys.append(splitmix64(np.roll(keys[-1], 1) + tokens))
    return np.stack(keys).view(np.int64), bounds + np.arange(len(bounds))


def _valid_ngram_mask(bounds: np.ndarray, order: int) -> np.ndarray:
    """Return a mask, by n-gram size and token, of n-grams starting no earlier than the end token before their text."""
    return concat_ranges(0, np.diff(bounds)) >= np.arange(-1, order - 1)[:, None]


def _log_probabilities(
    counts: np.ndarray, bounds: np.ndarray, smoothed_total: float
) -> np.ndarray:
    """Compute each text's log10 probability from filter counts indexed by n-gram size and token."""
    ngram_counts = counts[0]
    probability = np.minimum((ngram_counts + PSEUDO_COUNT) / smoothed_total, 1)
    for raw_counts, is_valid in zip(
        counts[1:], _valid_ngram_mask(bounds, len(counts))[1:]
    ):
        context_counts = np.roll(ngram_counts, 1) * is_valid
        # An n-gram cannot be more frequent than its prefix or suffix. Capping it corrects many false positives.
        ngram_counts = np.minimum(raw_counts, np.minimum(context_counts, ngram_counts))
        probability += (
            MAX_TRUST
            * (ngram_counts - context_counts * probability)
            / (context_counts + HALF_TRUST_COUNT)
        )
    return reduce_rows(np.add, np.log10(probability), bounds)


def _build_segment_row(blocks: pa.Table) -> pa.Table:
    def sum_counts_by_key(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = unpack(table["keys"], np.int64)[0]
        counts = unpack(table["counts"], np.uint32)[0]
        sort_order = np.argsort(keys)
        runs = run_bounds(keys[sort_order])
        return keys[sort_order[runs[:-1]]], reduce_rows(
            np.add, counts[sort_order].astype(np.int64), runs
        )

    unigrams, higher_order = (
        sum_counts_by_key(blocks.filter(pc.equal(blocks["are_words"], flag)))
        for flag in (True, False)
    )
    bits = build_segment(*map(np.concatenate, zip(unigrams, higher_order))).tobytes()
    return pa.table(
        {
            "segment": blocks["bucket"][:1],
            "bits": [bits],
            "words": [unigrams[0]],
            "counts": [unigrams[1]],
        }
    )


def _collect_filter(model: LanguageModel) -> LogFrequencyFilter:
    sizes = np.ones(model.segments, np.int64)
    for segment, n_bytes in model.table.select("segment", F.length("bits")).collect():
        sizes[segment] = n_bytes // 8
    bloom_filter = LogFrequencyFilter(
        np.zeros(sizes.sum(), np.uint64), lengths_to_bounds(sizes)
    )
    for segment, bits in model.table.select("segment", "bits").toLocalIterator():
        bloom_filter.words[
            bloom_filter.bounds[segment] : bloom_filter.bounds[segment + 1]
        ] = np.frombuffer(bits, np.uint64)
    return bloom_filter


def _collect_top_words(
    model: LanguageModel, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect up to ``limit`` of the most frequent words, sorted by key, and their counts."""
    # N tokens have fewer than sqrt(2 N) distinct counts, so this unpartitioned window stays small.
    histogram = model.vocabulary.groupBy("count").agg(F.count("*").alias("words"))
    over_limit = histogram.withColumn(
        "beyond", F.sum("words").over(Window.orderBy(F.desc("count"))) > limit
    ).filter("beyond")
    cutoff = over_limit.agg(F.max("count")).first()[0] or 0
    top_words = (
        model.vocabulary.filter(F.col("count") > cutoff).toArrow().sort_by("word")
    )
    return top_words["word"].to_numpy(), top_words["count"].to_numpy()


def _lookup_exact_counts(
    keys: np.ndarray, words: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    if not len(words):
        return np.zeros_like(keys)
    indices = np.searchsorted(words, keys).clip(max=len(words) - 1)
    return np.where(words[indices] == keys, counts[indices], 0)


def _lookup_deduplicated(
    keys: np.ndarray, lookup_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    encoded = pc.dictionary_encode(pa.array(keys))
    return lookup_fn(encoded.dictionary.to_numpy())[encoded.indices.to_numpy()]


def _score_without_broadcast(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute ``(row, score)`` with distributed filter lookups, deduplicating n-grams per chunk to avoid hot keys.

    Rows in a chunk have consecutive ids. The first row identifies the chunk and holds its ``ENCODED_WORD_DTYPES``
    columns. Responses preserve request order, so neither needs to carry an n-gram's position in the text.
    """
    order = model.order
    n_segments = model.segments
    smoothed_total = model.smoothed_total

    def extract_ngrams(
        chunk: pa.RecordBatch | pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, bounds = _ngram_keys(
            {
                name: unpack(chunk[name], dtype)[0]
                for name, dtype in ENCODED_WORD_DTYPES.items()
            },
            order,
        )
        encoded = pc.dictionary_encode(pa.array(keys.ravel()))
        return (
            encoded.dictionary.to_numpy(),
            encoded.indices.to_numpy().reshape(keys.shape),
            bounds,
        )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            ngrams = extract_ngrams(chunk)[0]
            blocks = pack_by_bucket(get_segment_ids(ngrams, n_segments), keys=ngrams)
            yield pa.record_batch(
                {**blocks, "chunk": pa.repeat(chunk["chunk"][0], len(blocks["bucket"]))}
            )

    def probe_segment(requests: pa.Table, segment: pa.Table) -> pa.Table:
        if not len(requests):
            return requests.select(["chunk", "bucket"]).append_column(
                "levels", pa.array([], pa.binary())
            )
        filter_words = (
            unpack(segment["bits"], np.uint64)[0]
            if len(segment)
            else np.zeros(1, np.uint64)
        )
        keys, bounds = unpack(requests["keys"], np.int64)
        levels = _lookup_deduplicated(
            keys,
            LogFrequencyFilter(
                filter_words, lengths_to_bounds([len(filter_words)])
            ).levels,
        )
        return requests.select(["chunk", "bucket"]).append_column(
            "levels", pack(levels, bounds)
        )

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams, indices, bounds = extract_ngrams(chunk)
        counts = np.empty(len(ngrams))
        levels = unpack(responses.sort_by("bucket")["levels"], np.uint8)[0]
        counts[bucket_order(get_segment_ids(ngrams, n_segments))] = LEVEL_COUNTS[levels]
        scores = _log_probabilities(counts[indices], bounds, smoothed_total)
        return pa.table(
            {"row": chunk["chunk"][0].as_py() + np.arange(len(scores)), "score": scores}
        )

    def score_wave(start_exclusive: int, end_inclusive: int) -> DataFrame:
        chunks = rows.filter(
            is_chunk_start & F.col("row").between(start_exclusive + 1, end_inclusive)
        )
        chunks = chunks.select(F.col("row").alias("chunk"), *ENCODED_WORD_DTYPES)
        requests = map_batches(
            chunks, build_requests, "bucket long, keys binary, chunk long"
        )
        requests = requests.withColumn("part", F.pmod(F.xxhash64("chunk"), n_salts))
        cogrouped = requests.groupBy("bucket", "part").cogroup(
            salted_segments.groupBy("segment", "part")
        )
        responses = cogrouped.applyInArrow(
            probe_segment, "chunk long, bucket long, levels binary"
        )
        responses = stage_shuffled(responses, "levels", "zstd")
        scores = (
            chunks.groupBy("chunk")
            .cogroup(responses.groupBy("chunk"))
            .applyInArrow(score_chunk, "row long, score double")
        )
        return stage_shuffled(scores, "model-scores")

    is_chunk_start = F.length("bounds") > 0
    quantiles = [i / WAVES for i in range(1, WAVES)]
    n_tokens, split_points = rows.agg(
        F.sum("n_tokens"),
        F.percentile_approx(F.when(is_chunk_start, F.col("row")), quantiles),
    ).first()
    # If a wave is larger than the training set, salt its requests so each group is about the size of its segment.
    n_salts = 1 + (n_tokens or 0) // WAVES // max(model.tokens, 1 << 20)
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_salts - 1)))
    salted_segments = model.table.select("segment", "bits", salts.alias("part"))
    wave_bounds = sorted({-1, *(split_points or ()), np.iinfo(np.int64).max})
    return union_by_name(score_wave(start, end) for start, end in pairwise(wave_bounds))
