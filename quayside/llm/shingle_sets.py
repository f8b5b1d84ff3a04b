"""Compact per-document shingle sets for similarity joins.

A shingle unique to one document only contributes to the set size. Shingles that occur in exactly the
same documents are merged into one ``token`` whose ``weight`` is the shingle count. The intersection
size of two sets is then the total weight of their shared tokens, so the text is no longer needed.

Shingles are shuffled once, in packed blocks. Those repeated within a chunk are pre-aggregated to limit
skew, so a shingle that occurs in every document sends only one entry per chunk to its reduce task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    pack_by_bucket,
    iter_chunks,
    reduce_rows,
    bounds_to_row_indices,
    run_bounds,
    splitmix64,
    unpack,
)
from quayside.llm.words import TokenizedTexts
from quayside.llm.workers import map_batches, map_buckets, estimate_text_bucket_count
from quayside.operators.joins import lookup
from quayside.workspace import stage_table

# Entry kinds and the contents of their three numeric fields:
KIND_SINGLE = 0  # shingle, document: a shingle found in only one document of a chunk
KIND_COUNT = 1  # shingle, sum of document hashes, document count: partial aggregate of a shingle repeated in a chunk
KIND_REPEAT = 2  # shingle, document: one occurrence included in a partial aggregate
KIND_SIZE = 3  # set size, document, text hash
KIND_NAME = 4  # doc_id, document
KIND_SHARE = 5  # token, document, frequency; also has a weight
KIND_DEFINITION = 6  # shingle, token, frequency: final result for a pre-aggregated shingle across all chunks
NUMBERS = ("first", "second", "third")
BLOCK_SCHEMA = "bucket long, first binary, second binary, third binary, kind long"
ENTRY_SCHEMA = "kind long, first long, second long, third long, weight long"


def build_shingle_sets(texts: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Build two staged tables from ``(doc_id, text)``, identifying each input row by a surrogate key ``document``.

    The first has each row's ``doc_id``, ``text_hash`` and ``n_shingles``. The second has ``token``,
    its document ``frequency``, and ``weight``, which callers must sum per document and token.
    """
    # Sort deterministically so that a retried task produces the same surrogate keys and chunks.
    sorted_df = texts.withColumn("text_hash", F.xxhash64("text")).sortWithinPartitions(
        "doc_id", "text_hash"
    )
    keyed_df = sorted_df.withColumn("document", F.monotonically_increasing_id())
    blocks = map_batches(
        keyed_df,
        partial(
            _emit_shingle_blocks, size=size, buckets=estimate_text_bucket_count(texts)
        ),
        BLOCK_SCHEMA,
    )
    aggregated_df = map_buckets(blocks, _aggregate_bucket, ENTRY_SCHEMA)
    entries = stage_table(aggregated_df, "shingle-counts", compression="zstd")

    def select_entries(kind: int, *aliases: str) -> DataFrame:
        columns = (
            F.col(field).alias(alias)
            for field, alias in zip((*NUMBERS, "weight"), aliases)
        )
        return entries.filter(F.col("kind") == kind).select(*columns)

    set_sizes = select_entries(KIND_SIZE, "n_shingles", "document", "text_hash")
    doc_ids = select_entries(KIND_NAME, "doc_id", "document")
    repeats = select_entries(KIND_REPEAT, "shingle", "document")
    token_mapping = select_entries(KIND_DEFINITION, "shingle", "token", "frequency")
    repeat_tokens = lookup(
        repeats, token_mapping, ["shingle"], "inner", salt="rows"
    ).withColumn("weight", F.lit(1))
    token_weights = select_entries(
        KIND_SHARE, "token", "document", "frequency", "weight"
    ).unionByName(repeat_tokens.drop("shingle"))
    return set_sizes.join(doc_ids, "document", "left"), token_weights


def _emit_shingle_blocks(
    batches: Iterator[pa.RecordBatch], size: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    def pack_blocks(
        kind: int, bucket_keys: np.ndarray, *fields: np.ndarray
    ) -> pa.RecordBatch:
        columns = pack_by_bucket(
            bucket_keys % np.uint64(buckets), **dict(zip(NUMBERS, fields))
        )
        n_rows = len(columns["bucket"])
        columns.setdefault("third", pa.nulls(n_rows, pa.binary()))
        return pa.record_batch({**columns, "kind": np.full(n_rows, kind)})

    for chunk in iter_chunks(batches, "text"):
        doc_keys = chunk["document"].to_numpy()
        doc_hashes = splitmix64(chunk["document"].to_numpy())
        shingles, bounds = TokenizedTexts.of(chunk["text"]).shingles(size)
        rows = bounds_to_row_indices(bounds)
        single_idx, repeat_idx = _find_occurrences(shingles, rows)
        repeat_bounds = run_bounds(shingles[repeat_idx])
        repeated_shingles = shingles[repeat_idx[repeat_bounds[:-1]]]
        set_sizes = np.bincount(
            rows[np.concatenate([single_idx, repeat_idx])], minlength=len(doc_keys)
        )
        has_doc_id = chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        yield pa.concat_batches(
            [
                pack_blocks(
                    KIND_SINGLE,
                    shingles[single_idx],
                    shingles[single_idx],
                    doc_keys[rows[single_idx]],
                ),
                pack_blocks(
                    KIND_COUNT,
                    repeated_shingles,
                    repeated_shingles,
                    reduce_rows(np.add, doc_hashes[rows[repeat_idx]], repeat_bounds),
                    np.diff(repeat_bounds),
                ),
                pack_blocks(
                    KIND_REPEAT,
                    doc_hashes[rows[repeat_idx]],
                    shingles[repeat_idx],
                    doc_keys[rows[repeat_idx]],
                ),
                pack_blocks(
                    KIND_SIZE,
                    doc_hashes,
                    set_sizes,
                    doc_keys,
                    chunk["text_hash"].to_numpy(),
                ),
                pack_blocks(
                    KIND_NAME,
                    doc_hashes[has_doc_id],
                    chunk["doc_id"].drop_null().to_numpy(),
                    doc_keys[has_doc_id],
                ),
            ]
        )


def _find_occurrences(
    shingles: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct (shingle, row): single-row shingles by position, and multi-row ones by shingle."""
    order = np.argsort(shingles)
    counts = np.diff(run_bounds(shingles[order]))
    repeat_idx = order[np.repeat(counts > 1, counts)]
    is_single = np.ones(len(shingles), bool)
    is_single[repeat_idx] = False

    repeat_idx = repeat_idx[np.lexsort((rows[repeat_idx], shingles[repeat_idx]))]
    repeat_idx = repeat_idx[run_bounds(shingles[repeat_idx], rows[repeat_idx])[:-1]]
    counts = np.diff(run_bounds(shingles[repeat_idx]))
    is_multi_row = np.repeat(counts > 1, counts)
    is_single[repeat_idx[~is_multi_row]] = True
    return np.flatnonzero(is_single), repeat_idx[is_multi_row]


def _aggregate_bucket(blocks: pa.Table) -> pa.Table:
    """Merge one bucket's single occurrences and partial aggregates into tokens. Other entries pass through."""

    def unpack_entries(kind: int) -> list[np.ndarray]:
        kind_blocks = blocks.filter(pc.equal(blocks["kind"], kind))
        return [unpack(kind_blocks[field], np.int64)[0] for field in NUMBERS]

    (single_shingles, doc_keys, _), (repeated_shingles, hash_sums, counts) = (
        unpack_entries(KIND_SINGLE),
        unpack_entries(KIND_COUNT),
    )
    shingles = np.concatenate([single_shingles, repeated_shingles])
    order = np.argsort(shingles)
    shingle_bounds = run_bounds(shingles[order])
    frequencies = reduce_rows(
        np.add,
        np.concatenate([np.ones_like(single_shingles), counts])[order],
        shingle_bounds,
    )
    tokens = reduce_rows(
        np.add,
        np.concatenate([splitmix64(doc_keys).view(np.int64), hash_sums])[order],
        shingle_bounds,
    )
    group_idx = bounds_to_row_indices(shingle_bounds)

    is_shared = (order < len(single_shingles)) & (frequencies[group_idx] > 1)
    shared_doc_keys = doc_keys[order[is_shared]]
    shared_groups = group_idx[is_shared]
    pair_order = np.lexsort((tokens[shared_groups], shared_doc_keys))
    pair_bounds = run_bounds(
        shared_doc_keys[pair_order], tokens[shared_groups[pair_order]]
    )
    shared_doc_keys = shared_doc_keys[pair_order[pair_bounds[:-1]]]
    shared_groups = shared_groups[pair_order[pair_bounds[:-1]]]
    repeated_groups = np.unique(group_idx[order >= len(single_shingles)])
    columns_by_kind = {
        KIND_SHARE: [
            tokens[shared_groups],
            shared_doc_keys,
            frequencies[shared_groups],
            np.diff(pair_bounds),
        ],
        KIND_DEFINITION: [
            shingles[order[shingle_bounds[repeated_groups]]],
            tokens[repeated_groups],
            frequencies[repeated_groups],
        ],
        **{kind: unpack_entries(kind) for kind in (KIND_REPEAT, KIND_SIZE, KIND_NAME)},
    }
    return pa.concat_tables(
        _to_entry_table(kind, columns) for kind, columns in columns_by_kind.items()
    )


def _to_entry_table(kind: int, columns: list[np.ndarray]) -> pa.Table:
    zeros = np.zeros_like(columns[0])
    padded_columns = [column if len(column) else zeros for column in (*columns, zeros)]
    return pa.table(
        {"kind": zeros + kind, **dict(zip((*NUMBERS, "weight"), padded_columns))}
    )
