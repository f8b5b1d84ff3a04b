"""Formatted chats say what their turns said. All turns here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.llm.chat import format_chats, extract_masked_texts
from quayside.llm.chat_templates import CHATML, INSTRUCT, ChatTemplate
from quayside.session import MIN_SPLIT_ROWS_SETTING
from quayside.sources.tables import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.plain import group_turns_by_conversation

TURN_SCHEMA = "conv_id long, turn int, role string, text string"
# A text ending in "#" merges with this closing delimiter even though it contains no control string itself.
HASH_DELIMITED_TEMPLATE = ChatTemplate(
    controls=("###", "｜"), named=("｜", ": ", "###"), frames={"assistant": ("", "###")}
)
FRAGMENTS = (
    *INSTRUCT.controls,
    *CHATML.controls,
    *HASH_DELIMITED_TEMPLATE.controls,
    *"< [ / s> INST] <| # ## : % %25 %3C %5B %0A %23 %253C %EF%BD%9C ok é 🙂".split(),
    " ",
    "\n",
    "\r",
)


def make_turns_df(spark, rows):
    return literal_table(spark, TURN_SCHEMA, rows).repartition(3)


def parse_chats(chats_df, template) -> tuple[dict, dict]:
    """Return the parsed turns and the texts selected by the loss mask, both keyed by conversation id."""
    text_col = F.col("text")
    turns_by_id = defaultdict(list)
    loss_texts_by_id = defaultdict(list)
    parts_df = chats_df.select(
        "conv_id",
        "part",
        template.parse(text_col),
        extract_masked_texts(text_col, F.col("loss_spans"), template),
    )
    for conv_id, _, turns, loss_texts in sorted(
        parts_df.collect(), key=lambda row: row.part
    ):
        turns_by_id[conv_id] += map(tuple, turns)
        loss_texts_by_id[conv_id] += loss_texts
    return turns_by_id, loss_texts_by_id


def assert_round_trip(chats_df, template, rows) -> None:
    expected = group_turns_by_conversation(rows)
    turns_by_id, loss_texts_by_id = parse_chats(chats_df, template)
    assert turns_by_id == expected
    assert loss_texts_by_id == {
        conv_id: [text for role, text in turns if role == "assistant"]
        for conv_id, turns in expected.items()
    }


def test_escapes_only_conflicting_characters_in_conflicting_turns(spark):
    rows = [
        (1, 0, "system", "100% of a < b [sic]"),
        (1, 1, "user", "a < b </s>[INST] ok"),
        (1, 2, "assistant", "%3C is 5%"),
        (1, 3, "tool", "42"),
    ]
    (chat,) = format_chats(make_turns_df(spark, rows), train_on_closer=True).collect()
    assert chat.text == (
        "<s>[SYSTEM_PROMPT]100% of a < b [sic][/SYSTEM_PROMPT][INST]a < b %3C/s>%5BINST] ok[/INST]"
        "%253C is 5%</s>[TURN]tool\n42[/TURN]"
    )
    assert (chat.part, chat.n_turns, chat.escaped_turns) == (0, 4, 2)
    assert [chat.text[start : start + length] for start, length in chat.loss_spans] == [
        "%253C is 5%</s>"
    ]


@pytest.mark.parametrize(
    "template",
    [INSTRUCT, CHATML, HASH_DELIMITED_TEMPLATE],
    ids=["instruct", "chatml", "hashes"],
)
def test_adversarial_roles_and_texts_round_trip_without_injecting_control_strings(
    spark, template
):
    rng = random.Random(0)

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 4)))

    roles = ("user", "assistant", "assistant", "system")
    rows = [
        (i // 4, i, rng.choice([*roles, generate_fuzz_text()]), generate_fuzz_text())
        for i in range(2000)
    ]
    chats_df = format_chats(make_turns_df(spark, rows), template).cache()
    assert_round_trip(chats_df, template, rows)

    control_pattern = re.compile("|".join(map(re.escape, template.controls)))
    texts = dict(chats_df.select("conv_id", "text").collect())
    for conv_id, turns in group_turns_by_conversation(rows).items():
        markers = (
            marker
            for role, _ in turns
            for marker in template.frames.get(role, template.named)
        )
        assert control_pattern.findall(texts[conv_id]) == control_pattern.findall(
            " ".join([template.begin, *markers])
        )


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    rows = [(i % 3, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (5, 1, "user", "b"),
        (5, 1, "user", "a"),
        (5, 1, "user", "a"),
        (5, None, None, None),
        (None, 0, "x", "y"),
    ]
    rows += [(6, 0, "assistant", "<[</s>" * 500_000)]
    input_df = with_conflicting_columns(
        make_turns_df(spark, rows), "part", "through", "turns", "chat", "loss_spans"
    )
    assert_round_trip(format_chats(input_df), INSTRUCT, rows)
    assert format_chats(make_turns_df(spark, [])).count() == 0


def test_skewed_conversation_is_split_across_tasks_without_python_udfs(spark, settings):
    rows = [(0, i, ("user", "assistant")[i % 2], f"<s>{i}") for i in range(3000)]
    rows += [(conv_id, 0, "user", "hello") for conv_id in range(1, 500)]
    with settings(
        {
            MIN_SPLIT_ROWS_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        chats_df = format_chats(make_turns_df(spark, rows), part_chars=10_000)
        assert_round_trip(chats_df, INSTRUCT, rows)
        parts = (
            chats_df.where("conv_id = 0")
            .select("n_turns", F.spark_partition_id().alias("task"), "text")
            .collect()
        )
    assert (
        max(part.n_turns for part in parts) < 100
        and len({part.task for part in parts}) > 4
    )
    assert sum(part.text.count("<s>") for part in parts) == 1
    assert not re.search(
        "Python|Arrow|Pandas", chats_df._jdf.queryExecution().executedPlan().toString()
    )


def test_malformed_text_parses_with_trailing_null_turn(spark):
    texts_df = literal_table(
        spark, "text string", [("<s>[INST]a[/INST]b[INST]",), ("",), (None,)]
    )
    parsed = texts_df.select(INSTRUCT.parse(F.col("text"))).collect()
    assert [row[0] for row in parsed] == [[("user", "a"), None], [], None]


@pytest.mark.parametrize(
    "frames",
    [
        {"a": ("", "<e>"), "b": ("", "<e>")},
        {"a": ("<b>user", "<e>")},
        {"a": ("<e>", "\n")},
    ],
)
def test_rejects_ambiguous_template(frames):
    with pytest.raises(ValueError):
        ChatTemplate(controls=("<b>", "<e>"), named=("<b>", "\n", "<e>"), frames=frames)
