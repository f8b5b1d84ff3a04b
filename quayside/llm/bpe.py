"""Byte-level BPE tokenizer. Each line of its ranks file holds a base64 token and its rank, which is also its id.

Texts are split into pieces by ``pretokenizer``. Each distinct piece is merged once per worker, and the
uncached pieces of a batch are merged together with vectorized matrix operations. No shuffle is needed.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import ColumnOrName
from quayside.llm.arrays import lengths_to_bounds, pack, concat_ranges, unpack
from quayside.llm.columns import clean_text_column
from quayside.llm.pretokenizer import piece_bounds
from quayside.llm.tokens import TOKEN_ID_DTYPE, PieceCache
from quayside.llm.workers import prepare_workers, with_computed_columns

NO_MERGE = np.iinfo(np.int32).max
# Vectorized merging is quadratic in the piece length, so longer pieces are merged individually.
MATRIX_WIDTH = 48


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``token_offsets``, without any special tokens.

    ``token_offsets`` is packed like the ids and holds each token's byte offset in the UTF-8 text, so a
    slice of ids decodes to a known span. Null text is treated as empty and has no ids. Long texts and
    words are never truncated. All rows are kept, including duplicates, and empty input gives empty
    output. Existing columns with the output names are overwritten.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def encode(texts: pa.Array) -> dict:
        codec = _load_codec(ranks.value)
        ids, bounds = codec.encode(texts)
        offsets = pack(codec.offsets(ids, bounds), bounds)
        return {
            "token_ids": pack(ids, bounds),
            "n_tokens": np.diff(bounds),
            "token_offsets": offsets,
        }

    return with_computed_columns(
        docs,
        clean_text_column(text_col),
        encode,
        "token_ids binary, n_tokens long, token_offsets binary",
    )


def decode_ids(token_ids: ColumnOrName, ranks_path: str) -> Column:
    """Decode packed token ids to bytes. The result is binary because a slice of ids may end mid-character.

    Null decodes to empty bytes. An id outside the vocabulary raises an error.
    """
    spark = SparkSession.active()
    prepare_workers(spark)
    ranks = spark.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def decode(ids: pa.Array) -> pa.Array:
        return _load_codec(ranks.value).decode(*unpack(ids, TOKEN_ID_DTYPE))

    return F.arrow_udf(decode, "binary")(token_ids)


def round_trip(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Encode and decode in one pass to audit a vocabulary, adding an ``ids`` array and its ``decoded`` bytes.

    ``token_offsets`` holds each token's byte offset in ``decoded``. Rows are handled as in ``encode_texts``.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def encode_and_decode(texts: pa.Array) -> dict:
        codec = _load_codec(ranks.value)
        ids, bounds = codec.encode(texts)
        id_lists = pa.ListArray.from_arrays(bounds, ids.view(np.int32))
        offsets = codec.offsets(ids, bounds)
        return {
            "ids": id_lists,
            "decoded": codec.decode(ids, bounds),
            "token_offsets": pack(offsets, bounds),
        }

    schema = "ids array<int>, decoded binary, token_offsets binary"
    return with_computed_columns(
        docs, clean_text_column(text_col), encode_and_decode, schema
    )


class BytePairCodec:
    """Encodes and decodes the batches of one task."""

    def __init__(self, ranks_file: bytes):
        lines = (line.rpartition(b" ") for line in ranks_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self._lengths = pc.binary_length(self._tokens).to_numpy()
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._cache = PieceCache(self._merge_pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the texts and return ``(ids, bounds)``."""
        data, bounds = unpack(texts, np.uint8)
        return self._cache.encode(data, piece_bounds(data, bounds), bounds)

    def offsets(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each token's byte offset within its text."""
        starts = lengths_to_bounds(self._lengths[ids])
        return (starts[:-1] - np.repeat(starts[bounds[:-1]], np.diff(bounds))).astype(
            TOKEN_ID_DTYPE
        )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
        """Decode each row of ids to bytes."""
        data, token_bounds = unpack(self._tokens.take(ids), np.uint8)
        return pack(data, token_bounds[bounds])

    def _merge_pieces(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Apply BPE merges, writing each piece's ids over the start of its range. Single-token pieces skip merging."""
        data, bounds = unpack(pieces, np.uint8)
        ids = self._byte_ids[data]
        starts = bounds[:-1]
        counts = np.diff(bounds)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_ids >= 0]], counts[vocab_ids >= 0] = (
            vocab_ids[vocab_ids >= 0],
            1,
        )
        long_indices = np.flatnonzero(counts > MATRIX_WIDTH)
        self._merge_short(ids, starts, counts)
        for index in long_indices:
            merged = self._merge_long(pieces[index].as_py())
            ids[starts[index] : starts[index] + len(merged)], counts[index] = (
                merged,
                len(merged),
            )
        return pack(
            ids[concat_ranges(starts, counts)].astype(TOKEN_ID_DTYPE),
            lengths_to_bounds(counts),
        )

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Merge in place by descending width. Merging its lowest-rank pair moves a piece to the next width's batch."""
        pair_ranks = np.append(self._rank_of_pairs(ids[:-1], ids[1:]), NO_MERGE)
        for width in range(MATRIX_WIDTH, 1, -1):
            pieces = np.flatnonzero(counts == width)
            best_pos = starts[pieces] + pair_ranks[
                starts[pieces, None] + np.arange(width - 1)
            ].argmin(axis=1)
            can_merge = pair_ranks[best_pos] != NO_MERGE
            pieces = pieces[can_merge]
            best_pos = best_pos[can_merge]
            counts[pieces] -= 1
            ids[best_pos] = pair_ranks[best_pos]
            n_trailing = starts[pieces] + width - 2 - best_pos
            shifted = concat_ranges(best_pos + 1, n_trailing)
            ids[shifted], pair_ranks[shifted] = (
                ids[shifted + 1],
                pair_ranks[shifted + 1],
            )
            changed = np.concatenate(
                [best_pos[best_pos > starts[pieces]] - 1, best_pos[n_trailing > 0]]
            )
            pair_ranks[changed] = self._rank_of_pairs(ids[changed], ids[changed + 1])

    def _merge_long(self, piece: bytes) -> array:
        """Merge the lowest-rank pair, leftmost first, until none remain. Uses integer arrays as a piece may be huge.

        Candidate pairs are bucketed by rank, and each bucket is merged from left to right. Occasionally a
        merge creates a pair at or below the current rank; such pairs go on a heap and are merged first.
        """
        size, current_rank = len(piece), -1
        end_of = array("i", range(1, size + 1))
        start_of = array("i", range(-1, size))
        starts_by_rank: dict[int, array] = {}
        pending_ranks: list[int] = []
        priority_pairs: list[tuple[int, int]] = []

        def get_pair_rank(start: int) -> int | None:
            middle = end_of[start] if start >= 0 else 0
            return (
                self._ranks.get(piece[start : end_of[middle]])
                if 0 < middle < size
                else None
            )

        def enqueue_pair(start: int) -> None:
            if (rank := get_pair_rank(start)) is None:
                return
            if rank <= current_rank:
                heapq.heappush(priority_pairs, (rank, start))
            elif rank in starts_by_rank:
                starts_by_rank[rank].append(start)
            else:
                starts_by_rank[rank] = array("i", [start])
                heapq.heappush(pending_ranks, rank)

        def merge_pair(rank: int, start: int) -> None:
            if get_pair_rank(start) == rank:
                middle = end_of[start]
                end_of[start], end_of[middle] = end_of[middle], 0
                start_of[end_of[start]] = start
                enqueue_pair(start_of[start])
                enqueue_pair(start)

        for start in range(size):
            enqueue_pair(start)
        while pending_ranks:
            starts = starts_by_rank.pop(current_rank := heapq.heappop(pending_ranks))
            np.frombuffer(starts, np.intc).sort()
            for start in starts:
                merge_pair(current_rank, start)
                while priority_pairs:
                    merge_pair(*heapq.heappop(priority_pairs))
        return array(
            "i",
            (self._ranks[piece[start:end]] for start, end in enumerate(end_of) if end),
        )

    def _rank_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, ranks = self._pairs
        query_keys = pc.dictionary_encode(pa.array(left.astype(np.int64) << 32 | right))
        distinct_keys = query_keys.dictionary.to_numpy()
        positions = np.searchsorted(keys, distinct_keys)
        return np.where(keys[positions] == distinct_keys, ranks[positions], NO_MERGE)[
            query_keys.indices.to_numpy()
        ]

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The merge table: sorted keys of all id pairs that concatenate to a token, and those tokens' ranks."""
        merges = {np.iinfo(np.int64).max: NO_MERGE}
        for token, rank in self._ranks.items():
            for split in range(1, len(token)):
                if token[:split] in self._ranks and token[split:] in self._ranks:
                    merges[
                        self._ranks[token[:split]] << 32 | self._ranks[token[split:]]
                    ] = rank
        keys = sorted(merges)
        return np.array(keys), np.array([merges[key] for key in keys], np.int32)


@lru_cache(maxsize=1)
def _load_codec(ranks_file: bytes) -> BytePairCodec:
    return BytePairCodec(ranks_file)
