"""Tokenisation of a chunk of texts into words and word n-grams, represented as 64-bit hashes.

Words are split on ASCII whitespace, with A-Z lower-cased. Two different words or
n-grams have a hash collision probability of 2^-64.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from quayside.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    concat_ranges,
    splitmix64,
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text i are ``distinct.take(codes[bounds[i]:bounds[i + 1]])``."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts into words. A null text has no words."""
        tokens = pc.ascii_split_whitespace(
            pc.ascii_lower(to_binary_array(texts).view(pa.string()))
        )
        encoded = pc.dictionary_encode(tokens.values.view(pa.binary()))
        codes = encoded.indices.to_numpy()
        bounds = tokens.offsets.to_numpy().astype(np.int64)
        # Drop the empty tokens produced by leading or trailing whitespace.
        empty_idx = np.flatnonzero(codes == encoded.dictionary.index(b"").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_idx),
            bounds - np.searchsorted(empty_idx, bounds),
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each distinct word."""
        return hash_values(self.distinct)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(hashes, bounds)`` of all ``size``-word shingles. A shorter, non-empty text yields one shingle."""
        lengths = np.diff(self.bounds)
        word_hashes = self.hashes[self.codes]
        shingle_counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
        ngram_hashes = splitmix64(word_hashes)
        short_text_shingles = []
        for width in range(1, size):
            short_text_idx = np.flatnonzero(lengths == width)
            short_text_shingles.append(
                (short_text_idx, ngram_hashes[self.bounds[short_text_idx]])
            )
            ngram_hashes[:-width] = splitmix64(
                ngram_hashes[:-width] + word_hashes[width:]
            )
        shingles = ngram_hashes[concat_ranges(self.bounds[:-1], shingle_counts)]
        bounds = lengths_to_bounds(shingle_counts)
        for short_text_idx, hashes in short_text_shingles:
            shingles[bounds[short_text_idx]] = hashes
        return shingles, bounds


def hash_values(values: pa.BinaryArray) -> np.ndarray:
    """Return a 64-bit hash of each value."""
    return np.fromiter(
        map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )
