"""Encode texts as token ids.

Ids are stored in a binary column, ``token_ids``, as little-endian unsigned 32-bit integers. Training
data loaders read this format directly, and Spark moves it without per-element overhead.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import AddedToken, Tokenizer

from quayside.errors import MissingInputError
from quayside.llm.arrays import lengths_to_bounds, pack, unpack
from quayside.llm.columns import clean_text_column
from quayside.llm.workers import with_computed_columns

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHED_PIECES = 1 << 20
PIECES_PER_CALL = 128
SEPARATOR = "\x01"
# Synthetic text with every kind of word boundary, used to check whether splitting there changes a tokenizer's output.
WORD_BOUNDARY_PROBE = (
    "One two  three\nfour \n five,\tsix's 'll 78 9 \xa0é é ́x.\nAnd,so...\r\n\r\n. "
)

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            f"give the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` using a ``tokenizers`` file, appending ``end_id`` to each text if given.

    No special tokens are added, and special-token strings in the input are encoded as ordinary text. Null
    texts are treated as empty. All rows are kept, and existing columns with the output names are replaced.
    """
    encoder = make_shared_encoder(docs.sparkSession, tokenizer_path, end_id)

    def encode(texts: pa.Array) -> dict:
        ids, bounds = encoder(texts)
        return {"token_ids": pack(ids, bounds), "n_tokens": np.diff(bounds)}

    return with_computed_columns(
        docs, clean_text_column(text_col), encode, "token_ids binary, n_tokens long"
    )


def make_shared_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int | None = None
) -> Encoder:
    """Return a function that encodes texts to ``(ids, bounds)``. The file is broadcast, so only the driver needs it."""
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, bounds = _load_tokenizer(definition.value).encode(texts)
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    return encode


class PieceCache:
    """Cache of token ids by text piece, so a worker does not re-encode a word on every occurrence.

    When the cache outgrows ``capacity``, the least frequently used pieces are evicted down to half capacity.
    """

    def __init__(
        self,
        encode_pieces: Callable[[pa.BinaryArray], pa.BinaryArray],
        capacity: int = CACHED_PIECES,
    ):
        self._encode_pieces = encode_pieces
        self._capacity = capacity
        self._pieces = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def encode(
        self, data: np.ndarray, piece_bounds: np.ndarray, text_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts to ``(ids, bounds)``, given their bytes and piece boundaries."""
        pieces = pc.dictionary_encode(pack(data, piece_bounds))
        ids, id_bounds = unpack(
            self._ids_of(pieces.dictionary).take(pieces.indices), TOKEN_ID_DTYPE
        )
        return ids, id_bounds[np.searchsorted(piece_bounds, text_bounds)]

    def _ids_of(self, distinct_pieces: pa.BinaryArray) -> pa.BinaryArray:
        input_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[hits]] = hits
        self._uses[hits] += 1
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            new_pieces = distinct_pieces.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encode_pieces(new_pieces)])
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._uses = np.concatenate(
                [self._uses, np.zeros(len(new_pieces), np.int32)]
            )
        ids = self._ids.take(cache_indices)
        self._trim()
        return ids

    def _trim(self) -> None:
        # Each piece costs one unit of capacity, plus one more for every 32 bytes.
        if len(self._pieces) + self._pieces.nbytes // 32 > self._capacity * 3 // 2:
            order = np.argsort(-self._uses, kind="stable")
            cumulative_cost = np.cumsum(
                1 + pc.binary_length(self._pieces).to_numpy()[order] // 32
            )
            retained = order[cumulative_cost <= self._capacity // 2]
            self._pieces, self._ids, self._uses = (
                self._pieces.take(retained),
                self._ids.take(retained),
                self._uses[retained] // 2,
            )


class WordwiseTokenizer:
    """Applies a ``tokenizers`` model to distinct words, or to whole texts if tokenization depends on context."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = definition
        self._joining = _build_plain_tokenizer(definition)
        expected_ids = self._joining.encode(
            WORD_BOUNDARY_PROBE, add_special_tokens=False
        ).ids
        self._joining.add_tokens([AddedToken(SEPARATOR, normalized=True)])
        self._by_words, self._cache = True, PieceCache(self._encode_pieces)
        if self.encode(pa.array([WORD_BOUNDARY_PROBE]))[0].tolist() != expected_ids:
            self._by_words, self._cache = False, PieceCache(self._encode_pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts to ``(ids, bounds)``."""
        data, bounds = unpack(texts, np.uint8)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[bounds] = True
        return self._cache.encode(data, np.flatnonzero(is_boundary), bounds)

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        batches = batched(
            pieces.cast(pa.string()).to_numpy(zero_copy_only=False), PIECES_PER_CALL
        )
        ids, lengths = zip(
            *map(self._encode_joined if self._by_words else self._encode_each, batches)
        )
        return pack(np.concatenate(ids), lengths_to_bounds(np.concatenate(lengths)))

    def _encode_joined(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces as one text joined by a separator token, to amortize the library's per-text overhead."""
        (encoded,) = self._joining.encode_batch_fast(
            [SEPARATOR.join(pieces)], add_special_tokens=False
        )
        ids = np.array(encoded.ids, TOKEN_ID_DTYPE)
        separator_indices = np.flatnonzero(ids == self._joining.token_to_id(SEPARATOR))
        if len(separator_indices) != len(pieces) - 1:
            return self._encode_each(pieces)
        return (
            np.delete(ids, separator_indices),
            np.diff(separator_indices, prepend=-1, append=len(ids)) - 1,
        )

    def _encode_each(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoded.ids
            for encoded in self._unchanged.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), np.array(
            list(map(len, ids))
        )

    @cached_property
    def _unchanged(self) -> Tokenizer:
        return _build_plain_tokenizer(self._definition)


def _build_plain_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> WordwiseTokenizer:
    return WordwiseTokenizer(definition)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where splitting does not change tokenization, based only on ASCII bytes.

    Boundaries fall after a word, before a word's leading space, after a single line break between
    words, and between a lowercase letter and a full stop or comma.
    """
    visible = (data > ord(" ")) & (data < 0x7F)
    space = data == ord(" ")
    line_break = data == ord("\n")
    letter = (data >= ord("a")) & (data <= ord("z"))
    punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        visible[:-1] & (space[1:] | line_break[1:]) | letter[:-1] & punctuation[1:]
    )
    is_boundary[:-2] |= space[:-1] & visible[1:]
    is_boundary[2:-1] |= visible[:-2] & line_break[1:-1] & visible[2:]
    return is_boundary
