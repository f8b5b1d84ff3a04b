"""The conversation trie equals one built in a dictionary. All turns here are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.llm import prefix_trie as tries
from quayside.llm.conversation_paths import (
    STEP_BYTES,
    TURNS_PER_SEGMENT,
    build_conversation_paths,
)
from quayside.llm.prefix_trie import build_prefix_trie
from quayside.session import MIN_SPLIT_ROWS_SETTING
from quayside.sources.tables import literal_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.plain import build_trie_nodes, group_turns_by_conversation


def make_turns_df(spark, rows):
    return literal_table(
        spark, "conv_id long, turn int, role string, text string", rows
    ).repartition(3)


def make_branching_conversations() -> dict[int, list[tuple[str, str]]]:
    """Generate conversations: a third duplicate one conversation, others truncate or extend it, and some are empty."""
    rng = random.Random(0)
    base_turns = [("system", "be kind"), ("user", "héllo"), ("assistant", "hi")]
    candidate_turns = [*base_turns, ("user", "hi"), ("use", "rhi"), ("user", "")]
    conv_ids = rng.sample(range(-300, 3000), 900)
    variants = {
        conv_id: base_turns[: rng.randint(0, 3)]
        + rng.choices(candidate_turns, k=rng.randint(0, 3))
        for conv_id in conv_ids[300:]
    }
    return dict.fromkeys(conv_ids[:300], base_turns) | variants


def to_turn_rows(conversations) -> list[tuple]:
    return [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"turns_per_shard": 100},
        {"turns_per_shard": 200, "max_skeleton_nodes": 40},
        {"turns_per_segment": 1},
        {"turns_per_segment": 3, "turns_per_shard": 300, "max_skeleton_nodes": 40},
    ],
    ids=str,
)
def test_matches_brute_force_regardless_of_sharding(spark, limits):
    conversations = make_branching_conversations()
    conv_ids_df = literal_table(
        spark, "conv_id long", [(conv_id,) for conv_id in conversations]
    )
    nodes_df, endings_df = build_prefix_trie(
        make_turns_df(spark, to_turn_rows(conversations)),
        conv_ids_df,
        may_tie=False,
        **limits,
    )
    assert_same_rows(nodes_df, build_trie_nodes(conversations))

    def find_min_id_with_prefix(prefix: list) -> int:
        return min(
            conv_id
            for conv_id, turns in conversations.items()
            if turns[: len(prefix)] == prefix
        )

    assert_same_rows(
        endings_df,
        [
            (conv_id, find_min_id_with_prefix(turns), len(turns))
            for conv_id, turns in conversations.items()
        ],
    )


def test_duplicate_conversations_are_distributed_across_shards(spark):
    paths_df = build_conversation_paths(
        make_turns_df(spark, to_turn_rows(make_branching_conversations())),
        None,
        may_tie=False,
    ).cache()
    skeleton = tries.SkeletonTrie(tries._choose_shard_boundaries(paths_df, 300, 1000))
    shard_sizes = Counter(
        skeleton.shard_of(bytes(row.path), row.conv_id) for row in paths_df.collect()
    )
    assert len(shard_sizes) > 8 and max(shard_sizes.values()) < 200


def test_identical_segments_with_different_prefix_or_order_are_not_merged(
    spark, settings
):
    texts = [
        "aabbcc",
        "bbaacc",
        "aabbcc",
        "aabb",
        "xabbcc",
        "aabbc",
        "ab" * 60,
        "ab" * 59 + "c",
        "ab" * 30,
    ]
    conversations = {
        -i: [("user", letter) for letter in text] for i, text in enumerate(texts)
    }
    with settings({MIN_SPLIT_ROWS_SETTING: "40", "spark.sql.shuffle.partitions": "4"}):
        nodes_df = build_prefix_trie(
            make_turns_df(spark, to_turn_rows(conversations)),
            may_tie=False,
            turns_per_segment=2,
        ).nodes
        assert_same_rows(nodes_df, build_trie_nodes(conversations))


def test_row_and_shard_sizes_are_bounded_with_skewed_conversation_lengths(spark):
    message_exprs = "'user' AS role", "string(id) AS text"
    turns_df = spark.range(300_000).selectExpr(
        "if(id < 100000, 0, id DIV 10) AS conv_id", "id AS turn", *message_exprs
    )
    paths_df = build_conversation_paths(turns_df, may_tie=False)
    assert (
        paths_df.agg(F.max(F.length("path"))).first()[0] // STEP_BYTES
        == TURNS_PER_SEGMENT + 1
    )
    skeleton = tries.SkeletonTrie(
        tries._choose_shard_boundaries(paths_df, 20_000, 100_000)
    )
    steps_by_shard = Counter()
    for row in paths_df.collect():
        steps_by_shard[skeleton.shard_of(bytes(row.path), row.conv_id)] += (
            len(row.path) // STEP_BYTES
        )
    assert max(steps_by_shard.values()) < 50_000


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    rows = [(i // 2, 0, "user", text) for i, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += [
        (50, 1, "user", "b"),
        (50, 1, "user", "a"),
        (50, None, None, None),
        (50, 1, "user", "a"),
    ]
    rows += [
        (51, i, *turn)
        for i, turn in enumerate(
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]
        )
    ]
    rows += [
        (conv_id, i, "user", str(i))
        for conv_id in (60, 61)
        for i in range(1500 + conv_id)
    ]
    turns_df = with_conflicting_columns(
        make_turns_df(spark, [*rows, (None, 0, "user", "no id")]),
        "path",
        "count",
        "place",
        "depth",
        "said",
    )
    assert_same_rows(
        build_prefix_trie(turns_df).nodes,
        build_trie_nodes(group_turns_by_conversation(rows)),
    )


def test_empty_input_has_no_root_node(spark):
    assert build_prefix_trie(make_turns_df(spark, [])).nodes.count() == 0
