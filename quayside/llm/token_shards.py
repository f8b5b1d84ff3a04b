"""Compressed token shards with random access to individual documents.

Shards use the Zstandard seekable format, so ``zstd -d`` decompresses one to its raw token ids::

    frame, frame, ...     one independent frame per document: little-endian unsigned token ids
    skippable frame       bytes per token id (u32), then the document ids (i64), sorted and compressed
    skippable frame       the seek table: compressed size, uncompressed size and checksum (u32 each)
                          of every preceding frame, then a footer with the frame count

An output folder contains ``shards/`` and a Parquet ``manifest``. Each task attempt writes uniquely
named shards, and the manifest lists only those from attempts that Spark committed. A lost executor
may leave orphaned files behind, but the manifest never lists an incomplete shard.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.errors import QuaysideError
from quayside.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_bounds,
    iter_chunks,
    iter_batch_groups,
    pack,
    concat_ranges,
    run_bounds,
)
from quayside.llm.columns import long_id_column, clean_text_column
from quayside.llm.tokens import TOKEN_ID_DTYPE, Encoder, make_shared_encoder
from quayside.llm.workers import map_batches
from quayside.session import get_shuffle_partitions
from quayside.sources.files import as_uri

INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
SKIPPABLE_HEADER = struct.Struct("<II")
ID_WIDTH = struct.Struct("<I")
FOOTER = struct.Struct("<IBI")
SEEK_ENTRY_DTYPE = np.dtype(
    [("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")]
)
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"
SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        **dict.fromkeys(
            ("first_doc_id", "last_doc_id", "n_documents", "n_tokens"), pa.int64()
        ),
    }
)


class CorruptShardError(QuaysideError):
    """Raised when a shard is truncated or a frame fails checksum validation."""


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int | None = None,
    id_bytes: int = 4,
    documents_per_shard: int = 250_000,
    level: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents into shards in a new ``folder``, sorted by id, and return the manifest.

    Texts are range-partitioned by id in a single shuffle and tokenized on write. ``id_bytes`` may
    be 2 if every token id fits. Null texts are treated as empty, duplicate rows are kept, ties on id
    are ordered by text hash, and null ids sort last. Empty input produces an empty manifest.
    Each text is one frame, regardless of length. Other columns are ignored. The folder may be on any
    filesystem that both Spark and PyArrow can access.
    """
    if id_bytes not in (2, 4):
        raise ValueError("ids take 2 or 4 bytes")
    spark = docs.sparkSession
    shards_uri = as_uri(spark, f"{folder}/shards")
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts = docs.select(
        long_id_column(id_col).alias("doc_id"),
        clean_text_column(text_col).alias("text"),
    )
    encoder = make_shared_encoder(spark, tokenizer_path, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(shards_uri)
        documents = chain.from_iterable(
            _encode_documents(chunk, encoder, id_bytes)
            for chunk in iter_chunks(batches, "text")
        )
        for first_doc in documents:
            fs.create_dir(root)
            filename = f"{uuid.uuid4().hex}.tokens.zst"
            with fs.open_output_stream(
                f"{root}/{filename}", compression=None, buffer_size=CHUNK_BYTES
            ) as sink:
                stats = write_shard(
                    sink,
                    chain([first_doc], islice(documents, documents_per_shard - 1)),
                    id_bytes,
                    level,
                )
            yield pa.RecordBatch.from_pylist(
                [{"shard": filename, **stats}], SHARD_SCHEMA
            )

    schema = "shard string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
    shards = map_batches(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        write_partition,
        schema,
    )
    # An unpartitioned window is safe here: there is only one small row per file.
    cumulative = Window.orderBy("shard_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    manifest = shards.withColumn(
        "shard_no", F.monotonically_increasing_id()
    ).withColumns(
        {
            "shard_no": F.count("*").over(cumulative) - 1,
            "start": F.sum("n_tokens").over(cumulative) - F.col("n_tokens"),
        }
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's name, number, document id range, counts and global token offset (``start``)."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_shards(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, token_ids)`` for all documents, or only those matching ``doc_ids``.

    ``start`` is the document's global token offset. Only the requested frames are fetched and
    decompressed, and each is validated against its checksum.
    """
    shards_uri = as_uri(spark, f"{folder}/shards")
    manifest = read_manifest(spark, folder)
    requested_ids = None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))

    def should_read_shard(min_id: int | None, max_id: int | None) -> bool:
        return (
            requested_ids is None
            or min_id is not None
            and bool(((min_id <= requested_ids) & (requested_ids <= max_id)).any())
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(shards_uri)
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            if should_read_shard(row["first_doc_id"], row["last_doc_id"]):
                with fs.open_input_file(f"{root}/{row['shard']}") as source:
                    yield from ShardReader(source).documents(
                        requested_ids, row["start"]
                    )

    partitioned = manifest.repartitionByRange(get_shuffle_partitions(spark), "shard_no")
    return map_batches(partitioned, read_partition, DOCUMENT_SCHEMA)


def fetch_documents(
    folder: str, requested_ids: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Read documents like ``read_token_shards``, taking the ids from a DataFrame of any size.

    Each id is routed to the shards whose range covers it, so only those shards are opened and only matching
    frames are decompressed. Requested ids are deduplicated; null and unknown ids produce no rows.
    """
    spark = requested_ids.sparkSession
    shards_uri = as_uri(spark, f"{folder}/shards")
    # Safe to collect: one small row per file, comparable to Spark's own file index.
    manifest_table = (
        read_manifest(spark, folder)
        .filter(F.isnotnull("first_doc_id"))
        .toArrow()
        .sort_by("shard_no")
    )
    manifest = spark.sparkContext.broadcast(manifest_table)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        min_ids, max_ids = (
            manifest.value[name].to_numpy() for name in ("first_doc_id", "last_doc_id")
        )
        for ids in (batch["doc_id"].to_numpy() for batch in batches):
            first_shard = np.searchsorted(max_ids, ids)
            counts = np.searchsorted(min_ids, ids, "right") - first_shard
            yield pa.record_batch(
                {
                    "shard": concat_ranges(first_shard, counts),
                    "doc_id": np.repeat(ids, counts),
                }
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(shards_uri)
        for shard_index, requests in iter_batch_groups(batches, "shard"):
            (shard,) = manifest.value.slice(shard_index, 1).to_pylist()
            with fs.open_input_file(f"{root}/{shard['shard']}") as source:
                reader = ShardReader(source)
                for request in requests:
                    yield from reader.documents(
                        request["doc_id"].to_numpy(), shard["start"]
                    )

    distinct_ids = (
        requested_ids.select(long_id_column(id_col).alias("doc_id")).dropna().distinct()
    )
    routed = map_batches(
        distinct_ids, route_to_shards, "shard long, doc_id long"
    ).repartition(get_shuffle_partitions(spark), "shard")
    return map_batches(
        routed.sortWithinPartitions("shard", "doc_id"), read_partition, DOCUMENT_SCHEMA
    )


def write_shard(
    sink: pa.NativeFile,
    documents: Iterable[tuple[int | None, bytes]],
    id_bytes: int,
    level: int,
) -> dict:
    """Write ``(doc_id, token_bytes)`` pairs and return the shard's statistics. Null ids must come last."""
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    doc_ids, entries = [], []
    for doc_id, token_bytes in documents:
        frame = compressor.compress(token_bytes)
        sink.write(frame)
        entries.append((len(frame), len(token_bytes), _checksum(token_bytes)))
        if doc_id is not None:
            doc_ids.append(doc_id)
    index = _build_skippable_frame(
        INDEX_MAGIC,
        ID_WIDTH.pack(id_bytes)
        + compressor.compress(np.array(doc_ids, "<i8").tobytes()),
    )
    table = np.array([*entries, (len(index), 0, _checksum(b""))], SEEK_ENTRY_DTYPE)
    sink.write(index)
    sink.write(
        _build_skippable_frame(
            SEEK_TABLE_MAGIC,
            table.tobytes() + FOOTER.pack(len(table), CHECKSUM_FLAG, FOOTER_MAGIC),
        )
    )
    return {
        "first_doc_id": min(doc_ids, default=None),
        "last_doc_id": max(doc_ids, default=None),
        "n_documents": len(entries),
        "n_tokens": int(table["plain"].sum(dtype=np.int64)) // id_bytes,
    }


class ShardReader:
    """Random-access reader for an open shard. Initialization reads only the trailing index and seek table."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._table = self._read_seek_table()
        self._offsets = lengths_to_bounds(self._table["compressed"])
        index = self._stored(len(self._table) - 1, len(self._table))[
            SKIPPABLE_HEADER.size :
        ]
        self._id_type = np.dtype(f"<u{ID_WIDTH.unpack_from(index)[0]}")
        self._starts = lengths_to_bounds(self._table["plain"]) // self._id_type.itemsize
        self._decompressor = zstandard.ZstdDecompressor()
        self.doc_ids = np.frombuffer(self._decompress(index[ID_WIDTH.size :]), "<i8")

    def documents(
        self, doc_ids: np.ndarray | None = None, start: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of ``read_token_shards`` rows, where ``start`` is the shard's global token offset."""
        n_docs = len(self._table) - 1
        frames = (
            np.arange(n_docs)
            if doc_ids is None
            else np.flatnonzero(np.isin(self.doc_ids, doc_ids))
        )
        frame_doc_ids = pa.concat_arrays(
            [pa.array(self.doc_ids), pa.nulls(n_docs - len(self.doc_ids), pa.int64())]
        )
        # Coalesce adjacent frames into a single read, up to about one chunk of token ids.
        runs = run_bounds(
            frames - np.arange(len(frames)),
            self._starts[frames] * TOKEN_ID_DTYPE.itemsize // CHUNK_BYTES,
        )
        for first, end in zip(
            frames[runs[:-1]].tolist(), (frames[runs[1:] - 1] + 1).tolist()
        ):
            token_offsets = self._starts[first : end + 1]
            token_ids = pack(self._ids(first, end), token_offsets - token_offsets[0])
            columns = [
                frame_doc_ids[first:end],
                start + token_offsets[:-1],
                np.diff(token_offsets),
                token_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])

    def _ids(self, first: int, end: int) -> np.ndarray:
        compressed = self._stored(first, end)
        offsets = (self._offsets[first : end + 1] - self._offsets[first]).tolist()
        decompressed = [
            self._decompress(compressed[low:high]) for low, high in pairwise(offsets)
        ]
        if [(len(data), _checksum(data)) for data in decompressed] != self._table[
            first:end
        ][["plain", "checksum"]].tolist():
            raise CorruptShardError(
                "a frame does not match its entry in the seek table"
            )
        return np.frombuffer(b"".join(decompressed), self._id_type).astype(
            TOKEN_ID_DTYPE
        )

    def _stored(self, first: int, end: int) -> memoryview:
        return memoryview(
            self._source.read_at(
                self._offsets[end] - self._offsets[first], self._offsets[first]
            )
        )

    def _decompress(self, frame: memoryview) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"a frame cannot be decompressed: {error}"
            ) from error

    def _read_seek_table(self) -> np.ndarray:
        footer_offset = self._source.size() - FOOTER.size
        n_frames, flags, magic = (
            FOOTER.unpack(self._source.read_at(FOOTER.size, footer_offset))
            if footer_offset >= 0
            else (0, 0, 0)
        )
        table_size = n_frames * SEEK_ENTRY_DTYPE.itemsize
        if (flags, magic) != (
            CHECKSUM_FLAG,
            FOOTER_MAGIC,
        ) or not 0 < table_size <= footer_offset:
            raise CorruptShardError("the file does not end with a seek table")
        table = np.frombuffer(
            self._source.read_at(table_size, footer_offset - table_size),
            SEEK_ENTRY_DTYPE,
        )
        if (
            table["compressed"].sum(dtype=np.int64) + SKIPPABLE_HEADER.size + table_size
            != footer_offset
        ):
            raise CorruptShardError("the seek table does not add up to the file")
        return table


def _encode_documents(
    batch: pa.RecordBatch, encoder: Encoder, id_bytes: int
) -> Iterator[tuple[int | None, bytes]]:
    ids, bounds = encoder(batch["text"])
    if int(ids.max(initial=0)) >> 8 * id_bytes:
        raise ValueError(f"id {ids.max()} does not fit {id_bytes} bytes")
    return zip(
        batch["doc_id"].to_pylist(),
        pack(ids.astype(f"<u{id_bytes}"), bounds).to_pylist(),
    )


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
