"""The toxicity model's gradients and held-out accuracy. Its insults are nonsense words made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm import gru
from quayside.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from quayside.llm.toxicity_model import STRIDE_WORDS, WINDOW_WORDS, SlidingWindows
from quayside.llm.words import TokenizedTexts
from quayside.sources.tables import literal_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    TOXIC_WORDS,
    documents,
    make_labelled_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = make_labelled_rows(1000, 1400)
    edge_case_labels = [
        (None, 1),
        (0, None),
        (99_999, 1),
        labels[0],
        *((row[0], 0) for row in make_edge_case_rows()[1:-1]),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + make_edge_case_rows()), "toxic", "lot"
    )
    return train_toxicity(
        docs, literal_table(spark, LABEL_SCHEMA, labels + edge_case_labels)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in gru.init_weights(3, 2, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    d_logits = rng.normal(size=4)
    d_weights, d_inputs = gru.BatchPass(weights, inputs, mask, training=True).gradients(
        d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], d_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = gru.BatchPass(weights, inputs, mask).logits @ d_logits
            values[index] += 1e-7
            after = gru.BatchPass(weights, inputs, mask).logits @ d_logits
            values[index] -= 1e-7
            assert (after - before) / 1e-7 == pytest.approx(gradient[index], abs=1e-4)


def test_batched_forward_pass_matches_per_sequence_reference():
    def compute_hidden_states(direction: str, sequence: np.ndarray) -> list[np.ndarray]:
        states = [np.zeros(2)]
        for step in sequence:
            input_proj = np.split(
                weights[f"{direction}_input"] @ step
                + weights[f"{direction}_bias"][:, 0],
                3,
            )
            hidden_proj = np.split(weights[f"{direction}_state"] @ states[-1], 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            states.append(
                update * states[-1]
                + (1 - update) * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        return states[1:]

    def compute_logit(sequence: np.ndarray, length: int) -> float:
        """Return the logit for one sequence. Both GRU directions process the padding; only attention masks it."""
        states = np.hstack(
            [
                compute_hidden_states("forward", sequence),
                compute_hidden_states("backward", sequence[::-1])[::-1],
            ]
        )[:length]
        attention = np.exp(
            [
                weights["focus"] @ np.tanh(weights["attention"] @ state)
                for state in states
            ]
        )
        return (
            weights["output"] @ np.average(states, axis=0, weights=attention)
            + weights["output_bias"][0]
        )

    rng = np.random.default_rng(1)
    lengths = [5, 3, 1, 4]
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in gru.init_weights(3, 2, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    expected = [
        compute_logit(inputs[:, :, index], length)
        for index, length in enumerate(lengths)
    ]
    assert gru.BatchPass(
        weights, inputs, np.arange(5)[:, None] < lengths
    ).logits == pytest.approx(expected)


def test_out_of_vocabulary_features_have_nonzero_embeddings(spark):
    rows, labels = make_labelled_rows(1000, 1400)
    model = train_toxicity(
        documents(spark, rows),
        literal_table(spark, LABEL_SCHEMA, labels),
        max_features=1,
    )
    vectors = model.vectors[model.prepare(pa.array([" ".join(TOXIC_WORDS)])).word_rows]
    assert len(model.features) == 1 and vectors.any(axis=1).all()


def test_windows_overlap_and_cover_all_words_within_text_boundaries():
    words = TokenizedTexts.of(
        pa.array([generate_text(length, length) for length in range(100)])
    )
    windows = SlidingWindows.of(words)
    for text_index in range(100):
        window_slice = slice(*windows.bounds[text_index : text_index + 2])
        positions, mask = windows.places(window_slice)
        assert set(positions[mask]) == set(
            range(*words.bounds[text_index : text_index + 2])
        )
        assert (
            np.diff(windows.starts[window_slice]) <= STRIDE_WORDS
        ).all() and STRIDE_WORDS < WINDOW_WORDS


def test_classifies_held_out_documents_accurately(spark, model):
    rows, labels = make_labelled_rows(2000, 2400)
    scores = dict(
        score_toxicity(documents(spark, rows), model)
        .select("doc_id", "score")
        .collect()
    )
    assert sum(
        (scores[doc_id] >= 0.5) == toxic for doc_id, toxic in labels
    ) >= 0.98 * len(labels)


def test_detects_toxic_words_in_long_texts_and_unseen_variants(model):
    long_text = generate_text(30_000, 1)
    toxic_texts = [
        f"{TOXIC_WORDS[0]} {long_text}",
        f"{long_text} {TOXIC_WORDS[1].upper()}!",
        f"ba de {TOXIC_WORDS[2]}s fi {TOXIC_WORDS[3]}y",
    ]
    assert (model.score(pa.array([long_text, *toxic_texts])) >= 0.5).tolist() == [
        False,
        True,
        True,
        True,
    ]


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (-1, TOXIC_WORDS[0], None)]),
        "score",
        "toxicity",
    )
    scored = score_toxicity(docs, model).collect()
    assert all(0 <= row.score <= 1 for row in scored)
    assert {row.score for row in scored if not (row.text or "").strip()} == {0}
    non_toxic_docs = drop_toxic(docs, model)
    assert non_toxic_docs.columns == docs.columns
    assert_same_rows(non_toxic_docs, docs.filter(~F.col("doc_id").eqNullSafe(-1)))


def test_empty_or_single_class_training_data_gives_constant_prediction(spark):
    docs = documents(spark, [(1, "ba de", None), (2, "fi go", None)])
    empty_docs = documents(spark, [])
    for training_docs, labels, expected_count in (
        (empty_docs, [], 2),
        (docs, [(1, 1)], 0),
    ):
        model = train_toxicity(
            training_docs, literal_table(spark, LABEL_SCHEMA, labels)
        )
        assert drop_toxic(docs, model).count() == expected_count
    assert score_toxicity(empty_docs, model).collect() == []
