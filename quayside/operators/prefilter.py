"""Bloom filter pre-filtering that drops rows with no possible match before a join shuffles them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import ColumnOrName
from quayside.operators.joins import lookup

# Allocating one 64-bit word per few keys gives a false positive rate of about 0.5% at any filter size.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4
WORDS_PER_BLOCK = 16
# A Bloom filter for this many keys takes 128 MB.
MAX_BROADCAST_KEYS = 1 << 26


def bloom_prefilter(
    rows: DataFrame,
    key: ColumnOrName,
    other_df: DataFrame,
    other_key: ColumnOrName,
    key_count: int | None = None,
) -> DataFrame:
    """Return all rows whose key occurs in ``other_df``, plus a few false positives. Key types must match.

    ``rows`` is filtered without a shuffle, using a Bloom filter with one block per key hash bucket. The blocks
    are built in parallel and broadcast. Above ``MAX_BROADCAST_KEYS``, this falls back to a semi join on key hashes.
    Pass an approximate ``key_count``, if known, to save a scan of ``other_df``.
    """
    hashes, key_count = _hash_keys(other_df, other_key, key_count)
    if key_count > MAX_BROADCAST_KEYS:
        return lookup(
            rows,
            hashes.distinct(),
            {"_hash": F.xxhash64(key)},
            "left_semi",
            salt="rows",
        )
    return rows.join(*_build_bloom_filter(hashes, key_count, key), "left_semi")


def split_by_bloom_filter(
    rows: DataFrame, key: ColumnOrName, other_df: DataFrame, other_key: ColumnOrName
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``other_df`` and non-matches, which an outer join need not shuffle.

    Each output scans ``rows``. If there are too many keys to broadcast a filter, all rows go to the first output.
    """
    hashes, key_count = _hash_keys(other_df, other_key)
    if key_count > MAX_BROADCAST_KEYS:
        return rows, rows.limit(0)
    blocks, might_contain = _build_bloom_filter(hashes, key_count, key)
    return rows.join(blocks, might_contain, "left_semi"), rows.join(
        blocks, might_contain, "left_anti"
    )


def _hash_keys(
    df: DataFrame, key: ColumnOrName, key_count: int | None = None
) -> tuple[DataFrame, int]:
    hashes = df.filter(F.isnotnull(key)).select(F.xxhash64(key).alias("_hash"))
    return hashes, (
        hashes.agg(F.approx_count_distinct("_hash")).first()[0]
        if key_count is None
        else key_count
    )


def _build_bloom_filter(
    hashes: DataFrame, key_count: int, key: ColumnOrName
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter blocks and the join condition that tests ``key`` for membership."""
    build_hash = F.col("_hash")
    probe_hash = F.xxhash64(key)

    def block_index(key_hash: Column) -> Column:
        return F.shiftrightunsigned(key_hash, 32) % (
            1 + key_count // (KEYS_PER_WORD * WORDS_PER_BLOCK)
        )

    masks = hashes.select(
        block_index(build_hash).alias("_block"),
        _word_index(build_hash).alias("word"),
        _bit_mask(build_hash).alias("bits"),
    )
    words_sql = ", ".join(
        f"bit_or(if(word = {word}, bits, 0L))" for word in range(WORDS_PER_BLOCK)
    )
    blocks = masks.groupBy("_block").agg(F.expr(f"array({words_sql})").alias("_words"))
    all_bits_set = (
        F.bitwise_not(F.get("_words", _word_index(probe_hash))).bitwiseAND(
            _bit_mask(probe_hash)
        )
        == 0
    )
    return (
        F.broadcast(blocks),
        (block_index(probe_hash) == F.col("_block")) & all_bits_set,
    )


def bloom_semi_join(
    rows: DataFrame, other_df: DataFrame, key: str, key_count: int | None = None
) -> DataFrame:
    """Semi join ``rows`` to ``other_df`` on ``key``, dropping most non-matching rows before the shuffle."""
    return bloom_prefilter(rows, key, other_df, key, key_count).join(
        other_df.select(key), key, "left_semi"
    )


def _word_index(key_hash: Column) -> Column:
    return (
        F.shiftright(key_hash, 6 * BITS_PER_KEY)
        .bitwiseAND(WORDS_PER_BLOCK - 1)
        .cast("int")
    )


def _bit_mask(key_hash: Column) -> Column:
    """Build a mask that sets one bit for each of the hash's lowest ``BITS_PER_KEY`` 6-bit chunks."""
    shifts = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
