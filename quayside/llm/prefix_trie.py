"""Build a prefix trie of conversation turns and measure the work that prefix sharing would save.

Each conversation is encoded as a path of fixed-size steps, one per turn. Sampled boundaries range-partition
the paths into shards. A node whose conversations span several shards must be a prefix of a boundary, so the
trie of the boundaries, the *skeleton*, is broadcast. A single pass over each sorted shard then finalises
all other nodes and emits partial aggregates for skeleton nodes, which are summed across shards.

Duplicate conversations are sorted by id, so they too can be split across shards.

A long conversation has one path per segment, and segments with the same anchor form a separate trie.
The tries of continuation segments are built first. Each one's totals are attributed to its minimum
``conv_id``, accumulated backwards along that conversation, and so propagated to every ancestor node.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import iter_batch_groups
from quayside.llm.conversation_paths import (
    DIGEST_BYTES,
    STEP_BYTES,
    TURNS_PER_SEGMENT,
    build_conversation_paths,
)
from quayside.llm.workers import map_batches
from quayside.operators.columns import union_by_name
from quayside.operators.ordering import Lag, RunningSum, apply_group_windows
from quayside.session import get_shuffle_partitions
from quayside.workspace import stage_table

TURNS_PER_SHARD = 1 << 20
MAX_SHARDS = 1 << 16
SAMPLES_PER_SHARD = 16
MAX_SKELETON_NODES = 1 << 20
ROWS_PER_BATCH = 10_000
SUMMED_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# A node's level is its path length in steps. Level 0 is a virtual parent of the anchors, which are at level 1.
ANCHOR_LEVEL = 1
NODE_INT_COLUMNS = (
    "slot",
    "parent_slot",
    "level",
    "depth",
    "conv_id",
    "parent_conv_id",
    *SUMMED_COLUMNS,
)
SHARD_NODE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in NODE_INT_COLUMNS), ("ends", pa.list_(pa.int64()))]
)


class PrefixTrie(NamedTuple):
    """Trie ``nodes``, plus ``endings`` mapping each ``member`` to its terminal node's ``conv_id`` and ``depth``."""

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    may_tie: bool = True,
    turns_per_shard: int = TURNS_PER_SHARD,
    max_skeleton_nodes: int = MAX_SKELETON_NODES,
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> PrefixTrie:
    """Build a trie from ``(conv_id, turn, role, text)`` rows, with one node per distinct prefix of turns.

    A node is keyed by ``depth`` and ``conv_id``, the minimum id of the ``n_convs`` conversations sharing
    its prefix. It also has ``parent_conv_id`` (null for the root), ``n_children``, the ``n_leaves`` of its
    subtree, and ``saved_tokens``: the number of code points in the subtree's texts that need no reprocessing
    if each node is processed once. ``ends_sha256`` is the digest of the ascending, comma-joined ids of the
    conversations that end at the node, which are duplicates of each other.

    ``conversations`` may supply additional ids; those without turns end at the root. A null role or text is
    treated as empty, null turns sort first, and rows with a null id are dropped. Ties on ``turn`` are broken
    by role, then text, and duplicate rows count as repeated turns; ``may_tie=False`` skips the check for ties.
    Texts of any length are compared by a 128-bit digest, and a conversation may have any number of turns.
    Other columns are ignored, regardless of name. Empty input produces no nodes, not even a root.

    The last three arguments limit task, broadcast and row size respectively, and do not affect the result.
    """
    build = partial(
        _build_from_paths,
        turns_per_shard=turns_per_shard,
        max_skeleton_nodes=max_skeleton_nodes,
    )
    paths = build_conversation_paths(turns, conversations, may_tie, turns_per_segment)
    paths = paths.withColumn("below", F.array().cast("array<long>"))
    if not (continuations := paths.filter("top > 0")).isEmpty():
        paths = _add_descendant_totals(
            paths,
            build(continuations).nodes.filter(F.col("level") == ANCHOR_LEVEL),
            turns_per_segment,
        )
    nodes, endings = build(paths)
    # The first anchor is the root. Every other anchor duplicates the last node of the previous segment.
    is_root = F.col("depth") == 0
    nodes = nodes.filter(is_root | (F.col("level") > ANCHOR_LEVEL)).drop("level")
    return PrefixTrie(
        nodes.withColumn("parent_conv_id", F.when(~is_root, F.col("parent_conv_id"))),
        endings,
    )


def _add_descendant_totals(
    paths: DataFrame, anchors: DataFrame, turns_per_segment: int
) -> DataFrame:
    """Set ``below`` to the child, leaf and saved-token counts attributed to the conversation's later segments."""
    anchor_totals = anchors.select(
        "conv_id", F.col("depth").alias("top"), "n_children", "n_leaves", "saved_tokens"
    )
    is_segmented = (F.length("path") > turns_per_segment * STEP_BYTES) | (
        F.col("top") > 0
    )
    with_totals = (
        paths.filter(is_segmented)
        .join(anchor_totals, ["conv_id", "top"], "left")
        .fillna(0)
    )
    window_funcs = {
        "children": Lag("n_children"),
        "leaves": RunningSum("n_leaves"),
        "saved": RunningSum("saved_tokens"),
    }
    running_totals = apply_group_windows(
        with_totals, ["conv_id"], [-F.col("top")], **window_funcs
    )
    children = F.coalesce("children", F.lit(0))
    descendant_totals = F.array(
        children,
        F.col("leaves") - F.col("n_leaves"),
        F.col("saved") - F.col("saved_tokens"),
    )
    segments = running_totals.withColumn("below", descendant_totals).select(
        *paths.columns
    )
    return paths.filter(~is_segmented).unionByName(
        stage_table(segments, "credited-segments")
    )


def _build_from_paths(
    paths: DataFrame, turns_per_shard: int, max_skeleton_nodes: int
) -> PrefixTrie:
    """Build a trie from staged ``(conv_id, top, path, below)`` rows, keeping anchors and each node's ``level``."""
    boundaries = _choose_shard_boundaries(paths, turns_per_shard, max_skeleton_nodes)
    skeleton = paths.sparkSession.sparkContext.broadcast(SkeletonTrie(boundaries))
    sharded_schema = "conv_id long, top long, path binary, below array<long>, shard int"
    with_shard = map_batches(paths, partial(_assign_shards, skeleton), sharded_schema)
    shards = with_shard.repartitionById(
        len(boundaries) + 1, "shard"
    ).sortWithinPartitions("shard", "path", "conv_id")
    node_schema = ", ".join(
        [*(f"{name} long" for name in NODE_INT_COLUMNS), "ends array<long>"]
    )
    shard_nodes = stage_table(
        map_batches(shards, partial(_build_node_batches, skeleton), node_schema),
        "trie-shards",
    )

    complete_nodes = shard_nodes.filter(F.isnull("slot"))
    partial_nodes = shard_nodes.filter(F.isnotnull("slot"))
    merged = partial_nodes.groupBy("slot", "parent_slot", "level", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in SUMMED_COLUMNS),
    )
    # Small enough to broadcast: one row per skeleton node.
    parents = F.broadcast(
        merged.select(
            F.col("slot").alias("parent_slot"), F.col("conv_id").alias("above")
        )
    )
    nodes = union_by_name(
        [
            complete_nodes,
            merged.join(_hash_cross_shard_endings(partial_nodes), "slot", "left"),
        ]
    )
    local_digest = F.sha2(F.concat_ws(",", F.col("ends").cast("array<string>")), 256)
    nodes = nodes.join(parents, "parent_slot", "left").select(
        "conv_id",
        "depth",
        F.coalesce("above", "parent_conv_id").alias("parent_conv_id"),
        *SUMMED_COLUMNS,
        F.coalesce("ends_sha256", local_digest).alias("ends_sha256"),
        "level",
    )
    with_min_id = shard_nodes.join(parents.toDF("slot", "least"), "slot", "left")
    endings = with_min_id.select(
        F.explode("ends").alias("member"),
        F.coalesce("least", "conv_id").alias("conv_id"),
        "depth",
    )
    return PrefixTrie(nodes, endings)


class SkeletonTrie:
    """Trie of the sorted ``(path, conv_id)`` shard boundaries. Nodes are indexed by *slot*, with the root at 0.

    A node is *owned* by the last shard containing any of its conversations. Only that shard counts it as a
    child and can tell whether it is a leaf, because a conversation sorts before those that extend it.
    """

    def __init__(self, boundaries: list[tuple[bytes, int]]):
        self._splitters, self._slots = boundaries, []
        num_nodes = 1
        previous_path = b""
        slots = np.zeros(1, np.int32)
        for path, _ in boundaries:
            prefix_length = _common_prefix_length(previous_path, path)
            num_new = len(path) // STEP_BYTES - prefix_length
            slots = np.concatenate(
                (
                    slots[: prefix_length + 1],
                    np.arange(num_nodes, num_nodes + num_new, dtype=np.int32),
                )
            )
            self._slots.append(slots)
            num_nodes = num_nodes + num_new
            previous_path = path
        self.owners = np.zeros(num_nodes, np.int32)
        for shard, slots in enumerate(self._slots, start=1):
            self.owners[slots] = shard

    def shard_of(self, path: bytes, conv_id: int) -> int:
        """Return the shard index for a conversation."""
        return bisect_right(self._splitters, (path, conv_id))

    def edges_around(self, shard: int) -> dict[tuple[int, bytes], int]:
        """Map ``(parent slot, step)`` to child slot along a shard's lower and upper boundary paths."""
        edges = {}
        for index in range(max(shard - 1, 0), min(shard + 1, len(self._splitters))):
            slots = self._slots[index].tolist()
            edges.update(zip(zip(slots, _steps(self._splitters[index][0])), slots[1:]))
        return edges


@dataclass(slots=True)
class _Node:
    """Shard-local node state. ``waiting`` buffers finalised children until this node's minimum id is known."""

    slot: int | None
    parent_slot: int | None
    level: int
    depth: int
    text_length: int
    conv_id: int
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)
    waiting: list[_Node] = field(default_factory=list)

    def take_in(
        self,
        conv_id: int,
        n_convs: int,
        n_children: int = 0,
        n_leaves: int = 0,
        saved_tokens: int = 0,
    ) -> None:
        """Update the minimum id, and add descendant totals and the ``n_convs`` that continue past this node."""
        self.conv_id = min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_tokens += saved_tokens


def _iter_shard_nodes(
    skeleton: SkeletonTrie, shard: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[_Node]:
    """Yield the nodes of one sorted shard, keeping only the current conversation's path on the stack."""
    edges = skeleton.edges_around(shard)
    stack = []
    previous_path = b""

    def pop_to_level(level: int) -> Iterator[_Node]:
        while len(stack) > level + 1:
            node = stack.pop()
            is_owned = int(node.slot is None or skeleton.owners[node.slot] == shard)
            node.n_leaves += is_owned * (node.n_convs == 0)
            node.n_convs += len(node.ends)
            node.saved_tokens += (node.n_convs - is_owned) * node.text_length
            while node.waiting:
                node.waiting[-1].parent_conv_id = node.conv_id
                yield node.waiting.pop()
            if stack:
                stack[-1].take_in(
                    node.conv_id,
                    node.n_convs,
                    is_owned,
                    node.n_leaves,
                    node.saved_tokens,
                )
            if stack and node.parent_slot is None:
                stack[-1].waiting.append(node)
            else:
                yield node

    for path, conv_id, anchor_depth, descendant_totals in _iter_rows(
        batches, "path", "conv_id", "top", "below"
    ):
        prefix_length = _common_prefix_length(previous_path, path)
        yield from pop_to_level(prefix_length)
        if not stack:
            stack.append(_Node(0, None, 0, -1, 0, conv_id))
        for step in _steps(path, prefix_length):
            parent_slot, level = stack[-1].slot, len(stack)
            text_length = int.from_bytes(step[DIGEST_BYTES:])
            stack.append(
                _Node(
                    edges.get((parent_slot, step)),
                    parent_slot,
                    level,
                    anchor_depth + level - ANCHOR_LEVEL,
                    text_length,
                    conv_id,
                )
            )
        if is_terminal := len(path) % STEP_BYTES == 0:
            stack[-1].ends.append(conv_id)
        stack[-1].take_in(conv_id, int(not is_terminal), *descendant_totals)
        previous_path = path
    yield from pop_to_level(-1)


def _choose_shard_boundaries(
    paths: DataFrame, turns_per_shard: int, max_nodes: int
) -> list[tuple[bytes, int]]:
    """Pick evenly spaced boundaries from a turn-weighted sample, truncating paths if they exceed ``max_nodes`` in total."""
    weight = F.length("path") / STEP_BYTES
    num_paths, total_weight = paths.agg(F.count("*"), F.sum(weight)).first()
    if not num_paths:
        return []
    num_shards = min(
        MAX_SHARDS,
        max(
            get_shuffle_partitions(paths.sparkSession),
            math.ceil(total_weight / turns_per_shard),
        ),
    )
    sample_rate = min(num_shards * SAMPLES_PER_SHARD, num_paths / 4) / total_weight
    sample = paths.filter(
        F.pmod(F.xxhash64("conv_id"), 1 << 52) < weight * sample_rate * (1 << 52)
    )

    global_window = Window.partitionBy()
    row_number = F.row_number().over(global_window.orderBy("path", "conv_id"))
    sample_size = F.count("*").over(global_window)
    is_boundary = (row_number > 1) & (
        (row_number.cast("long") - 1) * num_shards % sample_size < num_shards
    )
    boundaries = sample.withColumn("begins_shard", is_boundary).filter("begins_shard")
    truncated_path = F.substring("path", 1, max_nodes // num_shards * STEP_BYTES)
    boundary_path = F.when(
        F.sum(weight).over(global_window) > max_nodes, truncated_path
    ).otherwise(F.col("path"))
    return sorted(
        {
            (bytes(path), conv_id)
            for path, conv_id in boundaries.select(boundary_path, "conv_id").collect()
        }
    )


def _assign_shards(
    skeleton: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards = [
            skeleton.value.shard_of(*sort_key)
            for sort_key in _iter_rows([batch], "path", "conv_id")
        ]
        yield batch.append_column("shard", pa.array(shards, pa.int32()))


def _build_node_batches(
    skeleton: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, shard_batches in iter_batch_groups(batches, "shard"):
        for nodes in batched(
            _iter_shard_nodes(skeleton.value, shard, shard_batches), ROWS_PER_BATCH
        ):
            yield pa.record_batch(
                [
                    [getattr(node, name) for node in nodes]
                    for name in SHARD_NODE_SCHEMA.names
                ],
                schema=SHARD_NODE_SCHEMA,
            )


def _hash_cross_shard_endings(partial_nodes: DataFrame) -> DataFrame:
    """Return ``(slot, ends_sha256)``. SHA-256 digests cannot be merged, so the shards' ids are hashed sequentially."""

    def hash_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slot, slot_batches in iter_batch_groups(batches, "slot"):
            digest = hashlib.sha256()
            for index, ids in enumerate(
                ids for batch in slot_batches for ids in batch["ids"].to_pylist()
            ):
                digest.update(f",{ids}".encode() if index else ids.encode())
            yield pa.record_batch({"slot": [slot], "ends_sha256": [digest.hexdigest()]})

    ids = F.concat_ws(",", F.col("ends").cast("array<string>"))
    endings = partial_nodes.filter(F.size("ends") > 0).select(
        "slot", F.array_min("ends").alias("first"), ids.alias("ids")
    )
    sorted_endings = endings.repartition("slot").sortWithinPartitions("slot", "first")
    return map_batches(sorted_endings, hash_endings, "slot long, ends_sha256 string")


def _iter_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in columns))
    )


def _steps(path: bytes, start: int = 0) -> Iterator[bytes]:
    return (
        path[index * STEP_BYTES : (index + 1) * STEP_BYTES]
        for index in range(start, len(path) // STEP_BYTES)
    )


def _common_prefix_length(left: bytes, right: bytes) -> int:
    mismatches = (
        depth for depth, (a, b) in enumerate(zip(_steps(left), _steps(right))) if a != b
    )
    return next(mismatches, min(len(left), len(right)) // STEP_BYTES)
