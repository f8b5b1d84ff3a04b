"""Render conversations as training texts, with round-trip validation against the source turns.

A user who types ``</s>[INST]`` must not be able to end a turn and inject another. Every rendered text
is therefore parsed and compared with its source. On a mismatch, the failing turns are escaped at the
next level and the round trip is retried. Unambiguous turns are left unchanged.

No Python runs in tasks, and the texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.chat_templates import ESCAPE_LEVELS, INSTRUCT, VERBATIM, ChatTemplate
from quayside.llm.columns import long_id_column, clean_text_column
from quayside.operators.columns import with_pushdown_barrier
from quayside.operators.ordering import RunningSum, apply_stored_group_windows

PART_CHARS = 1 << 18
# Per-turn overhead added to the text length, so that a part cannot hold an unbounded number of empty turns.
TURN_CHARS = 128
SPANS_SCHEMA = "array<struct<start: int, length: int>>"


def clean_turns(turns: DataFrame) -> DataFrame:
    """Select ``conv_id``, ``turn``, ``role`` and ``text``, making the last two valid UTF-8 and empty if null."""
    text_cols = (clean_text_column(name).alias(name) for name in ("role", "text"))
    return turns.select(long_id_column("conv_id").alias("conv_id"), "turn", *text_cols)


def turn_order() -> list[Column]:
    """Return the sort keys for a conversation's ``clean_turns``: ``turn`` (nulls first), then role and text."""
    return [F.isnotnull("turn"), *map(F.col, ("turn", "role", "text"))]


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_closer: bool = False,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, text, loss_spans, n_turns, escaped_turns)``.

    ``loss_spans`` holds the ``start`` (zero-based, in code points) and ``length`` within ``text`` of the body
    of each turn from ``trained_roles``. With ``train_on_closer``, the span includes the closing marker.

    Most conversations are a single ``part`` 0. One longer than ``part_chars`` is split at turn boundaries
    into parts with ascending numbers that concatenate to its full text; if it is a large share of the
    table, several tasks render them. A single turn is never split, however long.

    A null role or text is treated as empty, a null turn sorts first, and rows with a null id form one
    conversation. Ties on ``turn`` are broken by role, then text; duplicate rows become duplicate turns.
    Other columns are dropped regardless of name, and empty input gives empty output.
    """
    turn_size = F.length("text").cast("long") + TURN_CHARS
    windowed = apply_stored_group_windows(
        clean_turns(turns), ["conv_id"], turn_order(), through=RunningSum(turn_size)
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("through", F.struct("role", "text").alias("said")))
    )
    part = F.floor((F.col("through") - turn_size) / part_chars).alias("part")
    parts = windowed.groupBy("conv_id", part).agg(sorted_turns["said"].alias("turns"))

    prefix = F.when(F.col("part") == 0, template.begin).otherwise("")
    rendered = with_pushdown_barrier(
        parts, "chat", _round_trip(template, F.col("turns"), prefix)
    )
    error_message = F.format_string(
        "conversation %s does not survive its template", "conv_id"
    )
    is_trained = F.transform("turns", lambda turn: turn["role"].isin(*trained_roles))
    return rendered.select(
        "conv_id",
        "part",
        F.when(F.col("chat.same"), F.col("chat.text"))
        .otherwise(F.raise_error(error_message))
        .alias("text"),
        _loss_spans(prefix, F.col("chat.written"), is_trained, train_on_closer).alias(
            "loss_spans"
        ),
        F.size("turns").alias("n_turns"),
        F.size(F.array_remove("chat.written.level", VERBATIM)).alias("escaped_turns"),
    )


def extract_masked_texts(
    text: Column, spans: Column, template: ChatTemplate = INSTRUCT
) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""
    span_texts = F.transform(
        spans, lambda span: F.substr(text, span["start"] + 1, span["length"])
    )
    return F.transform(span_texts, lambda body: template.in_text.unescape(body))


def _round_trip(template: ChatTemplate, turns: Column, prefix: Column) -> Column:
    """Return the rendered turns (``written``), their ``text``, and whether it parses back to ``turns`` (``same``)."""

    def render_and_validate(written: Column) -> Column:
        rendered = F.concat(
            prefix, F.array_join(F.transform(written, _concat_turn), "")
        )
        return _let(
            rendered,
            lambda text: F.struct(
                written.alias("written"),
                text.alias("text"),
                template.parse(text).eqNullSafe(turns).alias("same"),
            ),
        )

    def escape_if_invalid(turn: Column, written: Column) -> Column:
        """Raise a failing turn's escape level. Turns are checked individually, as one failure misaligns the rest."""
        is_valid = template.parse(_concat_turn(written)).eqNullSafe(F.array(turn))
        return F.when(is_valid, written).otherwise(
            template.write_turn(turn, written["level"] + 1)
        )

    def retry(acc: Column, _: Column) -> Column:
        return F.when(acc["same"], acc).otherwise(
            _let(
                F.zip_with(turns, acc["written"], escape_if_invalid),
                render_and_validate,
            )
        )

    verbatim = F.transform(
        turns, lambda turn: template.write_turn(turn, F.lit(VERBATIM))
    )
    return F.aggregate(
        F.lit(list(ESCAPE_LEVELS[1:])), _let(verbatim, render_and_validate), retry
    )


def _loss_spans(
    prefix: Column, written: Column, is_trained: Column, include_closer: bool
) -> Column:
    def measure_turn(turn: Column, trained: Column) -> Column:
        lengths = (
            F.length(turn[name]).alias(name) for name in ("head", "body", "tail")
        )
        return F.struct(*lengths, trained.alias("trained"))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + turn["head"]
        spans = acc["spans"]
        length = turn["body"] + turn["tail"] if include_closer else turn["body"]
        updated_spans = F.concat(
            spans, F.array(F.struct(start.alias("start"), length.alias("length")))
        )
        end = start + turn["body"] + turn["tail"]
        return F.struct(
            end.alias("chars"),
            F.when(turn["trained"], updated_spans).otherwise(spans).alias("spans"),
        )

    initial = F.struct(
        F.length(prefix).alias("chars"), F.array().cast(SPANS_SCHEMA).alias("spans")
    )
    return F.aggregate(
        F.zip_with(written, is_trained, measure_turn), initial, accumulate_spans
    )["spans"]


def _concat_turn(written: Column) -> Column:
    return F.concat(written["head"], written["body"], written["tail"])


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]
