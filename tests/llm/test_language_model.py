"""Test the Bloom filter's error bounds and compare the language model against exact n-gram counts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quayside.llm.arrays import lengths_to_bounds
from quayside.llm.bloom import (
    LEVEL_BASE,
    LogFrequencyFilter,
    build_segment,
    get_segment_ids,
)
from quayside.llm.language_model import (
    HALF_TRUST_COUNT,
    MAX_TRUST,
    score_texts,
    train_language_model,
)
from tests.llm.corpus import (
    documents,
    generate_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.shuffles import measure_shuffle_bytes


def tokens(text: str | None) -> list[bytes]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b""]


def compute_exact_scores(
    training_rows: list[tuple], rows: list[tuple], order: int
) -> list[tuple]:
    """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for each row using exact n-gram counts."""

    def extract_ngrams(text):
        padded = (b"", *tokens(text))
        return [
            [padded[end - n : end] for n in range(1, min(order, end) + 1)]
            for end in range(2, len(padded) + 1)
        ]

    counts = Counter(
        ngram
        for _, text, _ in training_rows
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    result = []
    for doc_id, text, _ in rows:
        base_score = score = 0
        for unigram, *higher_order_ngrams in extract_ngrams(text):
            probability = (counts[unigram] + 0.1) / (
                sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
            )
            base_score += math.log10(probability)
            for ngram in higher_order_ngrams:
                weight = (
                    MAX_TRUST
                    * counts[ngram[:-1]]
                    / (counts[ngram[:-1]] + HALF_TRUST_COUNT)
                )
                probability = (
                    weight * counts[ngram] / max(counts[ngram[:-1]], 1)
                    + (1 - weight) * probability
                )
            score += math.log10(probability)
        result.append(
            (
                doc_id,
                len(tokens(text)),
                sum((word,) in counts for word in tokens(text)),
                base_score,
                score,
            )
        )
    return result


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: (str(row[0]), row[1]))


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys = rng.integers(-(2**63), 2**63, 60_000)
    counts = rng.zipf(1.6, 30_000).clip(max=10**12)
    inserted, absent = np.split(keys, 2)
    segments = [
        build_segment(
            inserted[get_segment_ids(inserted, 3) == i],
            counts[get_segment_ids(inserted, 3) == i],
        )
        for i in range(3)
    ]
    bloom_filter = LogFrequencyFilter(
        np.concatenate(segments), lengths_to_bounds(list(map(len, segments)))
    )
    ratios = bloom_filter.counts(inserted) / counts
    assert ratios.min() >= LEVEL_BASE**-0.5
    assert (ratios > LEVEL_BASE**0.5).mean() < 0.02 and (
        bloom_filter.counts(absent) > 0
    ).mean() < 0.02


@pytest.mark.parametrize("order", [2, 3])
def test_base_scores_are_exact_and_model_scores_within_tolerance_with_or_without_broadcast(
    spark, order
):
    rows = make_edge_case_rows()
    training_rows = rows[::2]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "score", "row", "n_tokens"
    )
    model = train_language_model(documents(spark, training_rows), order)
    expected = compute_exact_scores(training_rows, rows, order)
    broadcast_rows = sort_rows(score_texts(docs_df, model).collect())
    joined_rows = sort_rows(
        score_texts(
            docs_df, model, max_broadcast_bytes=0, max_broadcast_words=20
        ).collect()
    )

    assert model.tokens == sum(len(tokens(text)) for _, text, _ in training_rows)
    for broadcast_row, joined_row, expected_row in zip(
        broadcast_rows, joined_rows, sort_rows(expected), strict=True
    ):
        assert broadcast_row[:3] == joined_row[:3] == expected_row[:3]
        assert broadcast_row[3:] == pytest.approx(joined_row[3:], rel=1e-9)
        assert broadcast_row[3] == pytest.approx(expected_row[3], rel=1e-9)
        assert abs(broadcast_row[4] - expected_row[4]) <= 1.1 + 0.1 * broadcast_row[1]


def test_training_word_order_scores_higher_than_shuffled_order(spark):
    phrase = generate_words(40, 1)
    training_rows = [
        (seed, f"{generate_text(30, seed)} {' '.join(phrase)}", None)
        for seed in range(100)
    ]
    rows = [
        (0, " ".join(phrase), None),
        (1, " ".join(random.Random(0).sample(phrase, 40)), None),
    ]
    model = train_language_model(documents(spark, training_rows))
    original, shuffled = sorted(score_texts(documents(spark, rows), model).collect())
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < shuffled.base_score < original.score - 30


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    model = train_language_model(empty_df)
    assert score_texts(empty_df, model).collect() == []
    assert sort_rows(
        score_texts(documents(spark, [(1, "two words", None)]), model).collect()
    ) == [(1, 3, 0, 0, 0)]


def test_scores_do_not_depend_on_the_number_of_shuffle_partitions(spark, settings):
    def compute_scores(num_partitions: str) -> list:
        with settings({"spark.sql.shuffle.partitions": num_partitions}):
            return sorted(
                score_texts(docs_df, train_language_model(docs_df))
                .select("doc_id", "score")
                .collect()
            )

    docs_df = documents(
        spark, [(seed, generate_text(200, seed), None) for seed in range(100)]
    )
    assert compute_scores("4") == compute_scores("16")


def test_filter_over_broadcast_limit_gives_same_scores_with_bounded_shuffle(
    spark, output
):
    documents(
        spark, [(seed, generate_text(500, seed), None) for seed in range(200)]
    ).repartition(9).write.parquet(output)
    docs_df = spark.read.parquet(output)

    def compute_scores(**limits) -> dict:
        return dict(
            score_texts(docs_df, train_language_model(docs_df), **limits)
            .select("doc_id", "score")
            .collect()
        )

    non_broadcast_scores, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: compute_scores(max_broadcast_bytes=0)
    )
    assert non_broadcast_scores == pytest.approx(compute_scores(), rel=1e-12)
    assert shuffle_bytes < 3 * 500 * 200
