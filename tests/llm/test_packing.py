"""Test distributed sequence packing against a sequential deficit round-robin reference."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from quayside.llm.packing import (
    CREDIT_UNITS,
    DeficitRoundRobinSchedule,
    assemble_sequences,
    pack_mixture,
)
from quayside.llm.tokens import TOKEN_ID_DTYPE
from quayside.sources.tables import literal_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

WINDOW = 256


def ids(doc_id: int | None, count: int) -> bytes:
    return ((doc_id or 0) * 100_000 + np.arange(count)).astype(TOKEN_ID_DTYPE).tobytes()


def make_tokenized_df(spark, rows: list[tuple], partitions: int = 3):
    tokenized_rows = [
        (doc_id, source, None if count is None else ids(doc_id, count))
        for doc_id, source, count in rows
    ]
    return literal_table(
        spark, "doc_id long, source string, token_ids binary", tokenized_rows
    ).repartition(partitions)


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(["web", "books", "code", None], [6, 2, 1, 1], k=300)
    return [
        (0, "web", 20_000),
        *(
            (doc_id, source, rng.randint(1, 400))
            for doc_id, source in enumerate(sources, 1)
        ),
    ]


def count_tokens_by_window(pieces) -> list[Counter]:
    windows = [Counter() for _ in range(max(piece.sequence_id for piece in pieces) + 1)]
    for piece in pieces:
        windows[piece.sequence_id][piece.source] += piece.length
    return windows


@pytest.mark.parametrize("packet", [1, 7, 50])
def test_schedule_matches_sequential_deficit_round_robin(packet):
    totals = [500, 0, 131, 77]
    quanta = [int(share * CREDIT_UNITS) for share in (12.3, 5, 17.9, 0.4)]
    deficits, sent, stream = [0] * 4, [0] * 4, []
    while sent != totals:
        for queue in range(4):
            deficits[queue] += quanta[queue]
            while (
                deficits[queue] >= packet * CREDIT_UNITS and sent[queue] < totals[queue]
            ):
                deficits[queue] -= packet * CREDIT_UNITS
                stream += [
                    (queue, offset)
                    for offset in range(
                        sent[queue], min(sent[queue] + packet, totals[queue])
                    )
                ]
                sent[queue] = stream[-1][1] + 1
    positions = DeficitRoundRobinSchedule(
        np.array(totals), np.array(quanta), packet
    ).stream_place(*np.array(stream).T)
    assert positions.tolist() == list(range(sum(totals)))


def test_packs_each_token_once_into_full_windows_matching_corpus_mixture(
    spark, settings
):
    rows = make_corpus()
    pieces = (
        pack_mixture(make_tokenized_df(spark, rows), WINDOW, packet=1)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    position, reassembled = 0, {doc_id: b"" for doc_id, *_ in rows}
    for piece in pieces:
        assert (
            divmod(position, WINDOW) == (piece.sequence_id, piece.offset)
            and 0 < piece.length <= WINDOW - piece.offset
        )
        assert (piece.start * 4, piece.doc_tokens) == (
            len(reassembled[piece.doc_id]),
            rows[piece.doc_id][2],
        )
        position, reassembled[piece.doc_id] = (
            position + piece.length,
            reassembled[piece.doc_id] + piece.token_ids,
        )
    assert reassembled == {doc_id: ids(doc_id, count) for doc_id, _, count in rows}

    windows = count_tokens_by_window(pieces)
    targets = {
        source: WINDOW * total / position
        for source, total in sum(windows, Counter()).items()
    }
    assert all(
        abs(window[source] - target) <= 4
        for window in windows[:-1]
        for source, target in targets.items()
    )
    with settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    ):
        assert_same_rows(
            pack_mixture(
                make_tokenized_df(spark, rows, partitions=5), WINDOW, packet=1
            ),
            pieces,
        )


def test_weights_apply_until_source_is_exhausted_then_its_share_is_redistributed(spark):
    rows = [(doc_id, "ab"[doc_id % 2], 100) for doc_id in range(120)]
    pieces = pack_mixture(
        make_tokenized_df(spark, rows), WINDOW, {"a": 3, "b": 1, "absent": 9}
    ).collect()
    windows = count_tokens_by_window(pieces)
    assert (
        windows[:31] == [{"a": 192, "b": 64}] * 31
        and windows[32:-1] == [{"b": WINDOW}] * 14
    )
    assert sum(windows, Counter()) == {"a": 6000, "b": 6000}


def test_target_share_upweights_source_until_exhausted(spark):
    rows = [(doc_id, "books" if doc_id < 10 else "web", 128) for doc_id in range(100)]
    windows = count_tokens_by_window(
        pack_mixture(
            make_tokenized_df(spark, rows), WINDOW, shares={"books": 0.5}
        ).collect()
    )
    assert windows == [{"books": 128, "web": 128}] * 10 + [{"web": WINDOW}] * 40


def test_nested_schedules_maintain_target_shares_for_hundreds_of_sources(spark):
    rows = [
        (doc_id, f"site{doc_id % 300}", 100 + doc_id % 150) for doc_id in range(600)
    ]
    pieces = (
        pack_mixture(make_tokenized_df(spark, rows), WINDOW, packet=4)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    source_totals = sum(count_tokens_by_window(pieces), Counter())
    sent = Counter()
    position = 0
    total_tokens = source_totals.total()
    reassembled = {doc_id: b"" for doc_id, *_ in rows}
    for piece in pieces:
        assert divmod(position, WINDOW) == (piece.sequence_id, piece.offset)
        assert (
            abs(
                sent[piece.source]
                - source_totals[piece.source] * position / total_tokens
            )
            <= 12
        )
        sent[piece.source] += piece.length
        position, reassembled[piece.doc_id] = (
            position + piece.length,
            reassembled[piece.doc_id] + piece.token_ids,
        )
    assert reassembled == {doc_id: ids(doc_id, count) for doc_id, _, count in rows}


def test_handles_edge_case_rows_and_many_small_sources(spark):
    rows = [
        (1, "a", 300),
        (1, "a", 300),
        (None, "b", 5),
        (2, None, 1),
        (3, "c", 0),
        (4, "d", None),
    ]
    rows += [(doc_id, f"site{doc_id}", 3) for doc_id in range(10, 40)]
    docs_df = with_conflicting_columns(
        make_tokenized_df(spark, rows), "queue", "start", "offset", "doc_tokens"
    )
    pieces_df = pack_mixture(docs_df, WINDOW)
    expected_lengths = [
        (1, 600),
        (None, 5),
        (2, 1),
        *((doc_id, 3) for doc_id in range(10, 40)),
    ]
    assert_same_rows(pieces_df.groupBy("doc_id").sum("length"), expected_lengths)
    assert_same_rows(
        assemble_sequences(pieces_df, WINDOW).select("n_tokens"),
        [(WINDOW,), (WINDOW,), (696 % WINDOW,)],
    )
    assert pack_mixture(make_tokenized_df(spark, [])).collect() == []


@pytest.mark.parametrize("rest, padding", [(64, 0), (65, WINDOW - 65)])
def test_last_sequence_is_padded_unless_its_length_is_a_power_of_two(
    spark, rest, padding
):
    pieces_df = pack_mixture(
        make_tokenized_df(spark, [(1, "a", WINDOW + rest)]), WINDOW
    )
    sequences = (
        assemble_sequences(pieces_df, WINDOW, pad_id=7).orderBy("sequence_id").collect()
    )
    assert (
        b"".join(row.token_ids for row in sequences)
        == ids(1, WINDOW + rest) + b"\x07\0\0\0" * padding
    )
