"""Tests for byte-level BPE, using the pre-tokenization regex and tiktoken as references."""

from __future__ import annotations

import base64
import tracemalloc
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.llm.arrays import unpack
from quayside.llm.bpe import BytePairCodec, decode_ids, encode_texts, round_trip
from quayside.llm.pretokenizer import piece_bounds
from quayside.llm.tokens import TOKEN_ID_DTYPE, resolve_vocabulary_path
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TRICKY_TEXTS = st.lists(st.text(" \n\t ''strevmldSé1½.東", max_size=24), max_size=6)


@cache
def library_encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_vocabulary_path(RANKS_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def codec() -> BytePairCodec:
    return BytePairCodec(Path(resolve_vocabulary_path(RANKS_FILE)).read_bytes())


@settings(max_examples=1500, deadline=None, database=None)
@given(TRICKY_TEXTS)
def test_pretokenizer_matches_regex_and_respects_text_boundaries(texts):
    data, bounds = unpack(pa.array(texts, pa.string()), np.uint8)
    pieces = [
        data[start:end].tobytes().decode()
        for start, end in pairwise(piece_bounds(data, bounds))
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    TRICKY_TEXTS
    | st.lists(st.text(), max_size=4)
    | st.lists(st.text("aeht", min_size=30, max_size=90), max_size=3)
)
def test_token_ids_match_tiktoken_and_round_trip(texts):
    ids, bounds = codec().encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == [
        library_encoding().encode_ordinary(text) for text in texts
    ]
    assert codec().decode(ids, bounds).to_pylist() == [text.encode() for text in texts]


def test_recent_unicode_letters_and_digits_match_tiktoken():
    text = "a\U00010d4a's \U00010d40's Ᲊ'll \U000e0080's"
    assert codec().encode(pa.array([text]))[
        0
    ].tolist() == library_encoding().encode_ordinary(text)


def test_edge_case_rows_round_trip_with_ids_offsets_and_extra_columns(spark):
    rows = make_edge_case_rows()
    vocab_path = resolve_vocabulary_path(RANKS_FILE)
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, rows), "token_ids", "N_TOKENS"),
        vocab_path,
    )
    result = (
        round_trip(encoded_df, vocab_path)
        .withColumn("unpacked", decode_ids("token_ids", vocab_path))
        .collect()
    )
    assert len(result) == len(rows)
    for row in result:
        expected = library_encoding().encode_ordinary(row.text or "")
        lengths = map(len, library_encoding().decode_tokens_bytes(expected))
        assert (
            np.frombuffer(row.token_ids, TOKEN_ID_DTYPE).tolist() == row.ids == expected
        )
        assert (
            np.frombuffer(row.token_offsets, TOKEN_ID_DTYPE).tolist()
            == list(accumulate(lengths, initial=0))[:-1]
        )
        assert (row.n_tokens, row.decoded.decode()) == (len(expected), row.text or "")
        assert row.unpacked == row.decoded and row.scratch == row["odd.name"] == "extra"


def test_handles_invalid_utf8_null_ids_and_empty_input(spark):
    vocab_path = resolve_vocabulary_path(RANKS_FILE)
    # The text is deliberately malformed: 0xFF is not valid UTF-8.
    malformed_df = encode_texts(
        spark.sql("SELECT CAST(X'61FF62' AS string) AS text"), vocab_path
    )
    row = malformed_df.select(
        decode_ids("token_ids", vocab_path),
        decode_ids(F.lit(None).cast("binary"), vocab_path),
    ).first()
    assert tuple(row) == ("a�b".encode(), b"")
    assert (
        encode_texts(documents(spark, []), vocab_path)
        .select(decode_ids("token_ids", vocab_path))
        .collect()
        == []
    )


def test_long_words_match_tiktoken_with_bounded_memory_per_byte():
    codec = BytePairCodec(Path(resolve_vocabulary_path(RANKS_FILE)).read_bytes())
    rng = np.random.default_rng(0)
    for alphabet in ("a", "ab", "etaoinshr", "=-*", "é東я"):
        word = "".join(rng.choice(list(alphabet), 20_000))
        tracemalloc.start()
        ids, (_, peak_bytes) = (
            codec._merge_long(word.encode()),
            tracemalloc.get_traced_memory(),
        )
        tracemalloc.stop()
        assert list(ids) == library_encoding().encode_ordinary(
            word
        ) and peak_bytes < 30 * len(word.encode())
