"""Pack tokenised documents into context windows that each hold a target mixture of sources.

Each source is a token queue, scheduled by deficit round-robin (Shreedhar and Varghese, 1995). Every
round credits each queue with its share of one window. The queue then emits as many whole packets as
its credit covers and carries the remainder over as its deficit. The output is a single stream that
is split into windows, so only the last window can be partially filled.

A queue's emitted token count and deficit depend only on the number of elapsed rounds. Each task can
therefore resume the schedule exactly where the preceding documents left off, and the result matches
a sequential packer regardless of how the table is partitioned.

A schedule serves up to 64 queues. With more sources, schedules form a tree in which each one's output is a queue
of its parent. Every source keeps its own queue and deficit, and a document only needs its ancestor schedules.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import iter_chunks, pack, concat_ranges, run_bounds, unpack
from quayside.llm.columns import long_id_column
from quayside.llm.tokens import TOKEN_ID_DTYPE
from quayside.llm.workers import map_batches
from quayside.operators.columns import quoted
from quayside.operators.joins import lookup
from quayside.operators.ordering import RowNumber, apply_global_windows
from quayside.session import get_shuffle_partitions
from quayside.workspace import stage_table

# Fixed-point credit units per token. This leaves 47 bits for a queue's token count.
CREDIT_UNITS = 1 << 16
# Hash ranges per shuffle partition for each queue, so that a large source is spread evenly across tasks.
RANGES_PER_PARTITION = 8
QUEUES_PER_SCHEDULE = 64
PIECE_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, token_ids binary"
)


@dataclass(frozen=True)
class DeficitRoundRobinSchedule:
    """Deficit round-robin over queues of ``totals`` tokens that receive ``quanta`` credit units per round."""

    totals: np.ndarray
    quanta: np.ndarray
    packet: int

    def sent(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after ``rounds`` rounds. Unspent credit is its deficit."""
        credit = (
            np.minimum(rounds, self.turn_of(queue, self.totals[queue]))
            * self.quanta[queue]
        )
        return np.minimum(
            credit // (self.packet * CREDIT_UNITS) * self.packet, self.totals[queue]
        )

    def turn_of(self, queues: np.ndarray | int, offsets: np.ndarray) -> np.ndarray:
        """Return the first round (1-based) whose credit covers the packet containing each queue offset."""
        required_credit = (offsets // self.packet + 1) * self.packet * CREDIT_UNITS
        return -(-required_credit // self.quanta[queues])

    def stream_place(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Map token offsets within queues to offsets in the interleaved output stream."""
        rounds = self.turn_of(queues, offsets)
        stream_offsets = offsets.copy()
        for other in range(len(self.totals)):
            stream_offsets += np.where(
                queues == other, 0, self.sent(other, rounds - (other > queues))
            )
        return stream_offsets


def pack_mixture(
    tokenized: DataFrame,
    window: int = 2048,
    weights: Mapping[str, float] | None = None,
    shares: Mapping[str, float] | None = None,
    packet: int = 16,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Split each document's ``token_ids`` into pieces and assign them to windows of ``window`` tokens.

    Each output row has the document's ``doc_id``, ``source`` and ``doc_tokens``; the piece's ``start``,
    ``length`` and ``token_ids``; and its ``sequence_id`` and ``offset`` within that sequence. Every token
    appears in exactly one piece.

    ``shares`` assigns sources a fixed fraction of every window, such as 0.3. ``weights`` redistributes the
    combined share of the listed sources among them. Remaining capacity is allocated in proportion to size,
    so by default all sources are exhausted together. An exhausted source's capacity goes to the others.
    A larger ``packet`` produces longer pieces but lets windows deviate more from the target mixture.
    Each queue is shuffled using ``seed``.

    Null is treated as a regular source. Duplicate rows and rows with a null id are packed normally, and
    long documents span multiple windows. Null or empty ``token_ids`` produce no pieces, as does an empty
    table. Other columns are ignored.
    """
    weights, shares = dict(weights or {}), dict(shares or {})
    if min(window, packet) < 1 or not all(
        0 < value < math.inf for value in (*weights.values(), *shares.values())
    ):
        raise ValueError("window, packet, weights and shares must be positive")
    if math.fsum(shares.values()) > 1 or shares.keys() & weights.keys():
        raise ValueError(
            "shares add up to at most 1, and no source has both a share and a weight"
        )
    token_ids = F.coalesce("token_ids", F.lit(b""))
    documents = tokenized.select(
        long_id_column(id_col).alias("doc_id"),
        F.col(quoted(source_col)).cast("string").alias("source"),
        (F.length(token_ids) / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("doc_tokens"),
        token_ids.alias("token_ids"),
    )
    documents = stage_table(documents, "tokens", compression="zstd")
    queues, root_schedule = _build_schedule_tree(
        _build_source_queues(documents, weights, shares, window)
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "token_ids"):
            for start, end in pairwise(
                run_bounds(chunk["queue"].to_numpy() // QUEUES_PER_SCHEDULE)
            ):
                schedule_specs = (*chunk["wheels"][start].as_py(), root_schedule)
                yield _pieces(
                    chunk[start:end],
                    [
                        DeficitRoundRobinSchedule(*np.array(spec), packet)
                        for spec in schedule_specs
                    ],
                    window,
                )

    return map_batches(
        _add_queue_offsets(documents.filter(F.col("doc_tokens") > 0), queues, seed),
        split_documents,
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one ``(sequence_id, n_tokens, piece_offsets, token_ids)`` row per window, ready for a data loader.

    A partially filled window is padded with ``pad_id``, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(window - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    offsets = F.col("parts.offset").alias("piece_offsets")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        offsets,
        F.concat(token_ids, padding).alias("token_ids"),
    )


def _build_source_queues(
    documents: DataFrame,
    weights: Mapping[str, float],
    shares: Mapping[str, float],
    window: int,
) -> DataFrame:
    """Return each ``source`` with its 0-based ``queue`` index, total ``tokens`` and per-round ``quantum``."""
    source_sizes = stage_table(
        documents.groupBy("source").agg(F.sum("doc_tokens").alias("tokens")), "sources"
    )
    configured_source = F.when(F.col("source").isin(*weights, *shares), F.col("source"))
    token_counts = dict(
        source_sizes.filter("tokens > 0")
        .groupBy(configured_source)
        .sum("tokens")
        .collect()
    )
    targets = {source: shares[source] for source in token_counts.keys() & shares}
    share_per_token = (1 - math.fsum(targets.values())) / max(
        1, sum(token_counts[source] for source in token_counts.keys() - targets)
    )
    active_weights = {
        source: weights[source] for source in token_counts.keys() & weights
    }
    combined_share = share_per_token * sum(
        token_counts[source] for source in active_weights
    )
    targets |= {
        source: combined_share * weight / math.fsum(active_weights.values())
        for source, weight in active_weights.items()
    }

    overrides = (
        F.when(F.col("source") == source, float(share))
        for source, share in targets.items()
    )
    quantum = F.greatest(
        F.rint(
            F.coalesce(*overrides, F.col("tokens") * share_per_token)
            * window
            * CREDIT_UNITS
        ),
        F.lit(1),
    )
    numbered = apply_global_windows(
        source_sizes.filter("tokens > 0"), ["source"], queue=RowNumber()
    )
    return stage_table(
        numbered.withColumns(
            {"queue": F.col("queue") - 1, "quantum": quantum.cast("long")}
        ),
        "queues",
    )


def _build_schedule_tree(queues: DataFrame) -> tuple[DataFrame, list[list[int]]]:
    """Return the queues with their non-root ancestor schedules in ``wheels``, and the root schedule.

    Each schedule is represented as ``[totals, quanta]``.
    """
    children = F.sort_array(F.collect_list(F.struct("queue", "tokens", "quantum")))
    schedule = F.array(children["tokens"], children["quantum"])
    queue_paths = queues.select(
        "source", "queue", F.array().cast("array<array<array<long>>>").alias("wheels")
    )
    level = queues
    num_queues = queues.count()
    span = QUEUES_PER_SCHEDULE
    while num_queues > span:
        by_parent = level.groupBy(F.expr(f"queue DIV {QUEUES_PER_SCHEDULE}"))
        level = by_parent.agg(F.sum("tokens"), F.sum("quantum"), schedule).toDF(
            "queue", "tokens", "quantum", "wheel"
        )
        queue_paths = lookup(
            queue_paths,
            level.select("queue", "wheel"),
            {"queue": F.expr(f"queue DIV {span}")},
        )
        queue_paths = queue_paths.withColumn(
            "wheels", F.concat("wheels", F.array("wheel"))
        ).drop("wheel")
        span *= QUEUES_PER_SCHEDULE
    return queue_paths, level.agg(schedule).first()[0]


def _add_queue_offsets(documents: DataFrame, queues: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``queue``, schedules (``wheels``) and token offset within the queue (``ahead``).

    Each queue is ordered by a hash whose leading bits split it into ranges. Running totals are computed
    within each range and across the range totals, so no task has to process an entire source.
    """
    range_bits = (
        get_shuffle_partitions(documents.sparkSession) * RANGES_PER_PARTITION
    ).bit_length()
    sort_hash = F.xxhash64(F.lit(seed), "doc_id", "doc_tokens")
    source_key = F.struct("source")
    hashed = documents.withColumns(
        {
            "owner": source_key,
            "lot": sort_hash,
            "stretch": F.shiftright(sort_hash, 64 - range_bits),
        }
    )

    def exclusive_prefix_sum(
        value_col: str, partition_by: list[str], order_by: list[str]
    ) -> Column:
        frame = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value_col).over(frame) - F.col(value_col)

    range_totals = hashed.groupBy("owner", "stretch").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    range_totals = range_totals.join(
        queues.select(source_key.alias("owner"), "queue", "wheels"), "owner"
    )
    range_offsets = range_totals.withColumn(
        "carried", exclusive_prefix_sum("tokens", ["owner"], ["stretch"])
    )
    local_offset = exclusive_prefix_sum(
        "doc_tokens", ["owner", "stretch"], ["lot", "doc_id", "token_ids"]
    )
    with_offsets = hashed.join(range_offsets, ["owner", "stretch"]).withColumn(
        "ahead", F.col("carried") + local_offset
    )
    return with_offsets.select(
        "doc_id", "source", "queue", "wheels", "ahead", "token_ids"
    )


def _pieces(
    documents: pa.RecordBatch, schedules: list[DeficitRoundRobinSchedule], window: int
) -> pa.RecordBatch:
    """Split documents that share the same ``schedules`` into pieces. The last schedule produces the final stream."""
    token_ids, bounds = unpack(documents["token_ids"], TOKEN_ID_DTYPE)
    queues = documents["queue"].to_numpy()
    stream_offsets = documents["ahead"].to_numpy()
    doc_lengths = np.diff(bounds)
    # Track each contiguous run of tokens by its document row, start within the document and stream offset.
    rows = np.arange(len(doc_lengths))
    starts = np.zeros_like(doc_lengths)
    for schedule in schedules:
        queues, local_queues = np.divmod(queues, QUEUES_PER_SCHEDULE)
        # Split runs into packets, then merge those emitted in the same round or adjacent in the output stream.
        runs, offsets = _split_at_multiples(
            stream_offsets,
            np.diff(bounds[rows] + starts, append=len(token_ids)),
            schedule.packet,
        )
        first_indices = run_bounds(
            runs, schedule.turn_of(local_queues[rows[runs]], offsets)
        )[:-1]
        runs = runs[first_indices]
        offsets = offsets[first_indices]
        output_offsets = schedule.stream_place(local_queues[rows[runs]], offsets)
        first_indices = run_bounds(runs, output_offsets - offsets)[:-1]
        runs = runs[first_indices]
        offsets = offsets[first_indices]
        rows = rows[runs]
        starts = starts[runs] + offsets - stream_offsets[runs]
        stream_offsets = output_offsets[first_indices]

    runs, piece_offsets = _split_at_multiples(
        stream_offsets, np.diff(bounds[rows] + starts, append=len(token_ids)), window
    )
    rows = rows[runs]
    starts = starts[runs] + piece_offsets - stream_offsets[runs]
    piece_bounds = np.append(bounds[rows] + starts, len(token_ids))
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(rows),
            "source": documents["source"].take(rows),
            "start": starts,
            "length": np.diff(piece_bounds),
            "doc_tokens": doc_lengths[rows],
            "sequence_id": piece_offsets // window,
            "offset": piece_offsets % window,
            "token_ids": pack(token_ids, piece_bounds),
        }
    )


def _split_at_multiples(
    starts: np.ndarray, lengths: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges at every multiple of ``step`` and return each part's range index and start offset."""
    part_counts = (starts + lengths - 1) // step - starts // step + 1
    range_indices = np.repeat(np.arange(len(starts)), part_counts)
    return range_indices, np.maximum(
        concat_ranges(starts // step, part_counts) * step, starts[range_indices]
    )
