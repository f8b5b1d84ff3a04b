"""Tokenising by cached words, and the round trip through seekable shards. Damaged files are made up for the tests."""

from __future__ import annotations

import io
import json
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm.arrays import pack, unpack
from quayside.llm.token_shards import (
    CorruptShardError,
    ShardReader,
    fetch_documents,
    read_token_shards,
    write_shard,
    write_token_shards,
)
from quayside.llm.tokens import (
    TOKEN_ID_DTYPE,
    PieceCache,
    WordwiseTokenizer,
    tokenize,
    resolve_vocabulary_path,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


@cache
def both_tokenizers(
    name: str, prefix_space: bool = False
) -> tuple[Tokenizer, WordwiseTokenizer]:
    definition = json.loads(
        Path(resolve_vocabulary_path(name)).read_text(encoding="utf-8")
    )
    if prefix_space:
        definition["pre_tokenizer"]["add_prefix_space"] = True
    reference = Tokenizer.from_str(json.dumps(definition))
    reference.encode_special_tokens = True
    return reference, WordwiseTokenizer(json.dumps(definition))


def encode_with_reference_tokenizer(
    name: str, text: str | None, *extra_ids: int
) -> bytes:
    ids = both_tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *extra_ids], TOKEN_ID_DTYPE).tobytes()


@pytest.mark.parametrize("kind", [(BYTES,), (WORDS,), (BYTES, True)])
@trials(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("   \n\r\t  \x01\x1c\x85,'slaZΣé́1.東", max_size=20), max_size=5)
)
def test_wordwise_encoding_matches_reference_tokenizer(kind, texts):
    reference, wordwise = both_tokenizers(*kind)
    ids, offsets = wordwise.encode(pa.array(texts, pa.string()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_full_cache_evicts_rare_pieces_and_retains_frequent_ones():
    cache_misses = []

    def encode_bytes(pieces: pa.BinaryArray) -> pa.BinaryArray:
        cache_misses.extend(pieces.to_pylist())
        data, offsets = unpack(pieces, np.uint8)
        return pack(data.astype(TOKEN_ID_DTYPE), offsets)

    piece_cache = PieceCache(encode_bytes, capacity=8)
    for rare_byte in [*range(1, 100), 50]:
        ids, _ = piece_cache.encode(
            np.uint8([0, rare_byte, 0]), np.arange(4), np.array([0, 3])
        )
        assert ids.tolist() == [0, rare_byte, 0]
    assert (cache_misses.count(b"\x00"), cache_misses.count(bytes([50]))) == (1, 2)


def test_tokenize_matches_reference_on_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "token_ids", "n_tokens"
    )
    tokenized = tokenize(docs, resolve_vocabulary_path(WORDS), end_id=1)
    expected = [
        (doc_id, encode_with_reference_tokenizer(WORDS, text, 1), True)
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert tokenized.columns == docs.columns
    assert_same_rows(
        tokenized.selectExpr("doc_id", "token_ids", "n_tokens * 4 = length(token_ids)"),
        expected,
    )


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_shards_round_trip_in_order_and_filter_by_doc_id(
    spark, settings, tmp_path, id_bytes
):
    rows = make_edge_case_rows()
    output_dir = tmp_path / "token shards"
    docs = with_conflicting_columns(documents(spark, rows), "start", "shard")
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = write_token_shards(
            docs,
            str(output_dir),
            resolve_vocabulary_path(BYTES),
            2,
            id_bytes,
            documents_per_shard=4,
        )
    # Simulate a partial shard left behind by a lost executor.
    (output_dir / "shards" / "unlisted.tokens.zst").write_bytes(b"half a shard")

    stored = sorted(
        read_token_shards(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, encode_with_reference_tokenizer(BYTES, text, 2))
        for doc_id, text, _ in rows
    ]
    assert_same_rows([(row.doc_id, row.token_ids) for row in stored], expected)
    assert [row.doc_id for row in stored] == [
        *sorted(row[0] for row in rows[:-1]),
        None,
    ]
    assert [row.start for row in stored] == list(
        accumulate((row.n_tokens for row in stored[:-1]), initial=0)
    )
    filtered = read_token_shards(spark, str(output_dir), doc_ids=[6, 45, 46])
    assert_same_rows(filtered, [row for row in stored if row.doc_id in (6, 45)])

    compressed = b"".join(
        (output_dir / "shards" / row.shard).read_bytes()
        for row in manifest.orderBy("shard_no").collect()
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, f"<u{id_bytes}").astype(
        TOKEN_ID_DTYPE
    ).tobytes() == b"".join(row.token_ids for row in stored)


def test_empty_input_writes_no_shards(spark, output):
    assert write_token_shards(
        documents(spark, []), output, resolve_vocabulary_path(BYTES)
    ).isEmpty()
    assert read_token_shards(spark, output).isEmpty()


def test_corruption_is_detected_and_isolated_to_its_frame():
    sink = io.BytesIO()
    random_bytes = np.random.default_rng(0).bytes(4000)
    write_shard(
        sink,
        [(10, random_bytes), (20, b""), (30, random_bytes[:40])],
        id_bytes=4,
        level=1,
    )
    shard = sink.getvalue()
    reader = ShardReader(
        pa.BufferReader(shard[:100] + bytes([shard[100] ^ 1]) + shard[101:])
    )
    (intact,) = reader.documents(np.array([20, 30]))
    assert (intact["token_ids"].to_pylist(), intact["start"].to_pylist()) == (
        [b"", random_bytes[:40]],
        [1000, 1000],
    )
    with pytest.raises(CorruptShardError):
        list(reader.documents(np.array([10])))
    for truncated in (shard[:-1], shard[1:], b""):
        with pytest.raises(CorruptShardError):
            ShardReader(pa.BufferReader(truncated))


def test_fetch_documents_opens_only_shards_with_requested_ids(spark, output):
    rows = make_edge_case_rows()
    manifest = write_token_shards(
        documents(spark, rows),
        output,
        resolve_vocabulary_path(BYTES),
        documents_per_shard=1,
    )
    for shard in manifest.filter(
        "first_doc_id IS NULL OR first_doc_id NOT IN (3, 6, 30)"
    ).collect():
        Path(output, "shards", shard.shard).write_bytes(b"damaged")
    requested_ids = spark.sql(
        "SELECT explode(array(3, 3, 4, 6, 30, NULL, -5, 99999)) AS doc_id"
    )
    expected = [
        (doc_id, encode_with_reference_tokenizer(BYTES, text))
        for doc_id, text, _ in rows
        if doc_id in (3, 6, 30)
    ]
    assert_same_rows(
        fetch_documents(
            output, with_conflicting_columns(requested_ids, "shard")
        ).select("doc_id", "token_ids"),
        expected,
    )
    assert fetch_documents(output, requested_ids.limit(0)).collect() == []
