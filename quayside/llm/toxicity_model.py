"""Feature encoding, windowing and training for the toxicity model, on one chunk of texts or the training sample.

The GRU input for a word is its embedding concatenated with the mean embedding of its character 4-grams, so
unseen inflections of an insult still get similar inputs. A text's score is the maximum over its windows.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm import gru
from quayside.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    reduce_rows,
    bounds_to_row_indices,
    run_bounds,
    splitmix64,
    unpack,
)
from quayside.llm.words import TokenizedTexts, hash_values

WINDOW_WORDS, STRIDE_WORDS = 32, 24
VECTOR_SIZE = 8
HIDDEN_SIZE = 16
ATTENTION_SIZE = 8
CHAR_NGRAM_BYTES = 4
NUM_HASH_BUCKETS = 1 << 16
WINDOWS_PER_BATCH = 512
# Each epoch reselects every text's highest-scoring window, then trains for STEPS_PER_EPOCH steps.
EPOCHS = 4
STEPS_PER_EPOCH = 60
WINDOWS_PER_CLASS = 32
WEIGHT_RATE = 0.01
WORD_DROPOUT = 0.25
INPUT_NOISE = 0.1
# Texts in a small training set are sampled often, so scale the embedding learning rate down to avoid overfitting.
EMBEDDING_LR_PER_TEXT = 5e-5


@dataclass(frozen=True)
class HashedFeatures:
    """Hashes of a chunk's distinct words, stripped of surrounding punctuation, and of their character n-grams."""

    words: np.ndarray
    grams: np.ndarray
    gram_bounds: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts) -> HashedFeatures:
        """Extract features, padding each word with spaces so that its n-grams capture word boundaries."""
        normalized = pc.utf8_lower(
            pc.ascii_trim(words.distinct.view(pa.string()), string.punctuation)
        )
        data, bounds = unpack(
            pc.binary_join_element_wise(" ", normalized, " ", ""), np.uint8
        )
        counts = np.maximum(np.diff(bounds) - CHAR_NGRAM_BYTES + 1, 0)
        sliding_view = np.ndarray(
            max(len(data) - CHAR_NGRAM_BYTES + 1, 0), "<u4", data, strides=1
        )
        grams = sliding_view[concat_ranges(bounds[:-1], counts)].astype(np.int64)
        return cls(
            hash_values(normalized.view(pa.binary())).view(np.int64),
            grams,
            lengths_to_bounds(counts),
        )


@dataclass(frozen=True)
class SlidingWindows:
    """Overlapping windows that cover every word. Text i has the windows at ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts) -> SlidingWindows:
        """Build the windows. A text's last window is aligned to its end, so only short texts need padding."""
        lengths = np.diff(words.bounds)
        max_offsets = np.maximum(lengths - WINDOW_WORDS, 0)
        counts = np.where(lengths > 0, 1 - (-max_offsets // STRIDE_WORDS), 0)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        starts = words.bounds[text_indices] + np.minimum(
            concat_ranges(0, counts) * STRIDE_WORDS, max_offsets[text_indices]
        )
        return cls(starts, words.bounds[text_indices + 1], lengths_to_bounds(counts))

    def places(
        self, window_indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word positions and a mask that is false for padding, both shaped (step, window)."""
        positions = self.starts[window_indices] + np.arange(WINDOW_WORDS)[:, None]
        return (
            np.minimum(positions, self.ends[window_indices] - 1),
            positions < self.ends[window_indices],
        )


@dataclass(frozen=True)
class EncodedChunk:
    """Texts encoded as model input, with the embedding row indices of each distinct word."""

    codes: np.ndarray
    windows: SlidingWindows
    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_bounds: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """GRU toxicity classifier. ``vectors`` holds one embedding per feature, then shared hash buckets and a zero row."""

    features: np.ndarray
    vectors: np.ndarray
    weights: gru.Weights

    @classmethod
    def untrained(
        cls, features: np.ndarray, evidence: np.ndarray, rng: np.random.Generator
    ) -> ToxicityModel:
        """Initialize embeddings from each feature's toxicity ``evidence`` (0 to 1), so training needs fewer labels."""
        embeddings = np.tile(
            np.pad(evidence, (0, NUM_HASH_BUCKETS + 1)).astype(np.float32)[:, None],
            VECTOR_SIZE,
        )
        return cls(
            features,
            embeddings,
            gru.init_weights(2 * VECTOR_SIZE, HIDDEN_SIZE, ATTENTION_SIZE, rng),
        )

    def prepare(self, texts: pa.Array) -> EncodedChunk:
        """Split texts into words and windows, and map their features to embedding rows."""
        words = TokenizedTexts.of(texts)
        hashed = HashedFeatures.of(words)
        vocabulary = pa.array(self.features)
        features = np.concatenate([hashed.words, hashed.grams])
        bucket_rows = len(vocabulary) + (
            splitmix64(features) % NUM_HASH_BUCKETS
        ).astype(np.int32)
        rows = pc.coalesce(pc.index_in(features, vocabulary), bucket_rows).to_numpy()
        return EncodedChunk(
            words.codes,
            SlidingWindows.of(words),
            *np.split(rows, [len(hashed.words)]),
            hashed.gram_bounds,
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability, or 0 for texts without words."""
        chunk = self.prepare(texts)
        logits = reduce_rows(
            np.maximum, self._window_logits(chunk), chunk.windows.bounds, -np.inf
        )
        return gru.sigmoid(logits.astype(np.float64))

    def fit(
        self, texts: pa.Array, is_toxic: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train on whole texts. Labels are document-level, so each text is represented by its highest-scoring window.

        If only one class has texts with words, the model always predicts that class.
        """
        chunk = self.prepare(texts)
        text_indices = bounds_to_row_indices(chunk.windows.bounds)
        if is_toxic[text_indices].all() or not is_toxic[text_indices].any():
            self.weights["output"][:] = 0
            self.weights["output_bias"][:] = 4 if is_toxic[text_indices].any() else -4
            return
        optimizer = gru.Adam(self.weights, WEIGHT_RATE)
        negative_windows = np.flatnonzero(~is_toxic[text_indices])
        targets = np.repeat(np.float32([1, 0, 0]), WINDOWS_PER_CLASS)
        evidence = self._word_vectors(chunk).sum(axis=1)
        logits = evidence[chunk.codes[chunk.windows.places(slice(None))[0]]].max(axis=0)
        for epoch in range(EPOCHS):
            logits = self._window_logits(chunk) if epoch else logits
            top_windows = np.lexsort((-logits, text_indices))[
                run_bounds(text_indices)[:-1]
            ]
            pools = (
                top_windows[is_toxic[text_indices[top_windows]]],
                top_windows[~is_toxic[text_indices[top_windows]]],
                negative_windows,
            )
            embedding_lr = EMBEDDING_LR_PER_TEXT * min(map(len, pools))
            for _ in range(STEPS_PER_EPOCH):
                window_indices = np.concatenate(
                    [rng.choice(pool, WINDOWS_PER_CLASS) for pool in pools]
                )
                optimizer.step(
                    self._learn(chunk, window_indices, targets, embedding_lr, rng)
                )

    def _word_vectors(self, chunk: EncodedChunk) -> np.ndarray:
        sums = reduce_rows(
            np.add, self.vectors.take(chunk.gram_rows, axis=0), chunk.gram_bounds
        )
        counts = np.maximum(np.diff(chunk.gram_bounds), 1).astype(np.float32)
        return np.hstack(
            [self.vectors.take(chunk.word_rows, axis=0), sums / counts[:, None]]
        )

    def _window_logits(self, chunk: EncodedChunk) -> np.ndarray:
        embeddings = self._word_vectors(chunk)
        logits = np.empty(len(chunk.windows.starts), np.float32)
        for start in range(0, len(logits), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            positions, mask = chunk.windows.places(batch)
            logits[batch] = gru.BatchPass(
                self.weights, _inputs(embeddings, chunk.codes[positions], mask), mask
            ).logits
        return logits

    def _learn(
        self,
        chunk: EncodedChunk,
        window_indices: np.ndarray,
        targets: np.ndarray,
        embedding_lr: float,
        rng: np.random.Generator,
    ) -> gru.Weights:
        """Apply one SGD step to the embeddings for a batch of windows, and return the weight gradients.

        Word dropout leaves some words with only their character n-grams, simulating out-of-vocabulary words.
        Input noise keeps the network from amplifying insignificant differences between embeddings.
        """
        positions, mask = chunk.windows.places(window_indices)
        unique_codes, codes = np.unique(chunk.codes[positions], return_inverse=True)
        counts = chunk.gram_bounds[unique_codes + 1] - chunk.gram_bounds[unique_codes]
        word_rows = np.where(
            rng.random(len(unique_codes)) < WORD_DROPOUT,
            len(self.vectors) - 1,
            chunk.word_rows[unique_codes],
        )
        gram_rows = chunk.gram_rows[
            concat_ranges(chunk.gram_bounds[unique_codes], counts)
        ]
        embeddings = self._word_vectors(
            EncodedChunk(
                codes, chunk.windows, word_rows, gram_rows, lengths_to_bounds(counts)
            )
        )

        inputs = _inputs(embeddings, codes, mask)
        inputs += INPUT_NOISE * rng.standard_normal(inputs.shape, np.float32)
        forward = gru.BatchPass(self.weights, inputs, mask, training=True)
        d_weights, d_inputs = forward.gradients(
            (gru.sigmoid(forward.logits) - targets) / len(targets)
        )
        updates = np.zeros_like(embeddings)
        np.add.at(
            updates, codes[mask], -embedding_lr * d_inputs.transpose(0, 2, 1)[mask]
        )
        np.add.at(self.vectors, word_rows, updates[:, :VECTOR_SIZE])
        np.add.at(
            self.vectors,
            gram_rows,
            np.repeat(
                updates[:, VECTOR_SIZE:] / counts.clip(1)[:, None], counts, axis=0
            ),
        )
        self.vectors[-1] = 0
        return d_weights


def _inputs(embeddings: np.ndarray, codes: np.ndarray, mask: np.ndarray) -> np.ndarray:
    inputs = embeddings.take(codes, axis=0)
    inputs[~mask] = 0
    return inputs.transpose(0, 2, 1)
