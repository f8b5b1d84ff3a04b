"""Encode conversations as sortable paths of bounded length, with a fixed-size step for each turn.

A long conversation is split into *segments*, so that no single row or task holds all of it. A segment's path
starts with an *anchor*, a step that hashes all preceding turns. Two segments therefore share a prefix only if
their conversations match from the first turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.chat import clean_turns
from quayside.llm.columns import long_id_column
from quayside.operators.columns import union_by_name
from quayside.operators.joins import lookup
from quayside.operators.ordering import (
    GroupSum,
    RunningSum,
    apply_group_windows,
    apply_stored_group_windows,
)
from quayside.workspace import stage_table

# A step is the truncated SHA-256 of a turn's role and text, followed by the text's length.
DIGEST_BYTES, LENGTH_BYTES = 16, 4
STEP_BYTES = DIGEST_BYTES + LENGTH_BYTES
TURNS_PER_SEGMENT = 1024
FIRST_ANCHOR = bytes(STEP_BYTES)
# Appended to a path that does not end its conversation, so it sorts after otherwise equal paths that do.
OPEN_SEGMENT_MARKER = b"\0"
# Segment digests are cumulatively summed in chunks of PIECE_DIGITS hex digits, so that each sum fits in a decimal.
PIECE_DIGITS, PIECES = 15, 4


def build_conversation_paths(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    may_tie: bool = True,
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Return a staged ``(conv_id, top, path)`` row per segment, where ``top`` is the number of preceding turns.

    A conversation that exactly fills its last segment gets an extra open segment with no turns. This ensures
    that every conversation reaching the start of a segment is found under that segment's anchor.
    """
    steps = stage_table(
        _hash_turns(turns, conversations, may_tie), "conversation-steps"
    )
    is_turn = F.isnotnull("step").cast("long")
    sort_keys = [is_turn, F.isnotnull("turn"), "turn", "tie_break", "step"]
    windowed = apply_stored_group_windows(
        steps,
        ["conv_id"],
        sort_keys,
        depth=RunningSum(is_turn),
        n_turns=GroupSum(is_turn),
    )

    turn_index = F.col("depth") - is_turn
    sorted_steps = F.sort_array(
        F.collect_list(F.struct("depth", F.hex("step").alias("step")))
    )
    grouped = windowed.groupBy(
        "conv_id", "n_turns", (turn_index - turn_index % turns_per_segment).alias("top")
    )
    segments = stage_table(
        grouped.agg(F.unhex(F.array_join(sorted_steps["step"], "")).alias("steps")),
        "segments",
    )

    is_split = F.col("n_turns") >= turns_per_segment
    path = F.concat(F.lit(FIRST_ANCHOR), "steps")
    unsplit_paths = segments.filter(~is_split).select(
        "conv_id", F.lit(0).cast("long").alias("top"), path.alias("path")
    )
    if (split_segments := segments.filter(is_split)).isEmpty():
        return unsplit_paths
    return unsplit_paths.unionByName(
        stage_table(
            _add_anchors(split_segments, turns_per_segment), "anchored-segments"
        )
    )


def _hash_turns(
    turns: DataFrame, conversations: DataFrame | None, may_tie: bool
) -> DataFrame:
    """Hash turns map-side, so that only the texts needed as tie-breakers are shuffled."""
    df = clean_turns(turns)
    tie_break = F.lit(None).cast("int")
    if may_tie:
        turn_key = F.struct("conv_id", "turn")
        duplicate_keys = stage_table(
            df.groupBy(turn_key.alias("place")).count().filter("count > 1"),
            "tied-turns",
        )
        df = lookup(df, duplicate_keys, {"place": turn_key}, salt="rows")
        tie_break = F.when(F.isnotnull("count"), F.struct("role", "text"))
    step = _step(F.concat_ws(":", F.length("role"), "role", "text"), F.length("text"))
    steps = df.select(
        "conv_id", "turn", tie_break.alias("tie_break"), step.alias("step")
    )
    if conversations is not None:
        steps = union_by_name(
            [steps, conversations.select(long_id_column("conv_id").alias("conv_id"))]
        )
    return steps.filter(F.isnotnull("conv_id"))


def _add_anchors(segments: DataFrame, turns_per_segment: int) -> DataFrame:
    """Anchor segments with a running sum of position-tagged digests, which unlike a hash chain can be parallelized."""
    remaining_turns = F.col("n_turns") - F.col("top")
    empty_segments = segments.filter(remaining_turns == turns_per_segment).withColumns(
        {"top": F.col("n_turns"), "steps": F.lit(b"")}
    )
    digest = F.sha2(
        F.concat(F.format_string("%d:", "top").cast("binary"), "steps"), 256
    )
    hashed = segments.unionByName(empty_segments).withColumn("digest", digest)

    starts = range(1, PIECES * PIECE_DIGITS, PIECE_DIGITS)
    chunks = {
        f"sum_{pos}": F.conv(F.substring("digest", pos, PIECE_DIGITS), 16, 10).cast(
            "decimal(28)"
        )
        for pos in starts
    }
    summed = apply_group_windows(
        hashed,
        ["conv_id"],
        ["top"],
        **{name: RunningSum(chunk) for name, chunk in chunks.items()},
    )
    preceding_sums = F.concat_ws(
        ",", *(F.col(name) - chunk for name, chunk in chunks.items())
    )
    anchor = F.when(F.col("top") == 0, F.lit(FIRST_ANCHOR)).otherwise(
        _step(preceding_sums, F.lit(0))
    )
    marker = F.when(
        remaining_turns.between(1, turns_per_segment), F.lit(b"")
    ).otherwise(F.lit(OPEN_SEGMENT_MARKER))
    return summed.select(
        "conv_id", "top", F.concat(anchor, "steps", marker).alias("path")
    )


def _step(content: Column, length: Column) -> Column:
    digest = F.substring(F.sha2(content, 256), 1, 2 * DIGEST_BYTES)
    return F.unhex(F.concat(digest, F.lpad(F.hex(length), 2 * LENGTH_BYTES, "0")))
