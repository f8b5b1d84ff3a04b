"""Test queries on the sample tables against reference SQL, reference tokenizers and held-out labels."""

from __future__ import annotations

import hashlib
import struct
import zlib
from itertools import accumulate

import pytest

from quayside.llm import queries, queries_sql
from tests.comparison import assert_same_rows
from tests.conftest import get_sample_folder
from tests.llm.corpus import run_sql
from tests.llm.test_bpe import library_encoding
from tests.llm.test_token_files import BYTES, WORDS, encode_with_reference_tokenizer


@pytest.fixture(scope="module")
def texts(small_tables) -> dict[int, str]:
    return dict(
        run_sql(
            small_tables,
            "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id",
        )
    )


def test_exact_search_matches_reference_sql(spark, medium_tables):
    expected = run_sql(medium_tables, queries_sql.BEST_MATCHING_EMBEDDINGS)
    assert_same_rows(queries.best_matching_embeddings(spark, medium_tables), expected)


def test_approximate_search_recall_is_at_least_90_percent(spark, medium_tables):
    expected = {
        row[::2]: row[3]
        for row in run_sql(medium_tables, queries_sql.TRUE_NEAREST_EMBEDDINGS)
    }
    neighbours = queries.nearest_embeddings(spark, medium_tables).collect()
    actual = {(row.query_id, row.vec_id): row.score for row in neighbours}
    hits = list(actual.keys() & expected.keys())
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert [actual[pair] for pair in hits] == pytest.approx(
        [expected[pair] for pair in hits], rel=1e-14
    )


def test_near_duplicate_groups_match_reference_sql(spark, medium_tables):
    expected = run_sql(medium_tables, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(queries.near_duplicate_groups(spark, medium_tables), expected)


def test_unigram_scores_match_reference_sql_and_model_outperforms_them_on_held_out_texts(
    spark, medium_tables
):
    actual = sorted(queries.language_model_scores(spark, medium_tables).collect())
    expected = sorted(run_sql(medium_tables, queries_sql.SINGLE_WORD_SCORES))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_toxicity_accuracy_on_held_out_documents(spark, medium_tables):
    labels = dict(run_sql(medium_tables, "SELECT doc_id, toxic FROM labels"))
    scores = queries.toxicity_scores(spark, medium_tables).collect()
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_held_out_toxicity_recall_and_false_positive_rate_with_enough_labels(spark):
    labels = dict(
        run_sql(
            folder := get_sample_folder("sf0.1"), "SELECT doc_id, toxic FROM labels"
        )
    )
    scores = queries.toxicity_scores(spark, folder).filter("held_out").collect()
    preds_on_toxic, preds_on_clean = (
        [row.predicted for row in scores if labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert sum(preds_on_toxic) >= 0.85 * len(preds_on_toxic) and sum(
        preds_on_clean
    ) <= 0.02 * len(preds_on_clean)


def test_byte_level_bpe_digests_match_reference_tokenizer(spark, small_tables, texts):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        token_ids = library_encoding().encode_ordinary(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, token_ids)), text)
        )
        offsets = list(
            accumulate(
                map(len, library_encoding().decode_tokens_bytes(token_ids)), initial=0
            )
        )[:-1]
        return (
            doc_id,
            len(token_ids),
            *digests,
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *offsets)),
        )

    assert_same_rows(
        queries.bpe_round_trip(spark, small_tables),
        [build_expected_row(*item) for item in texts.items()],
    )


def test_shards_contain_reference_token_ids_in_order(spark, small_tables, texts):
    encoded_docs = [
        encode_with_reference_tokenizer(BYTES, text, queries.SHARD_END_ID)
        for text in texts.values()
    ]
    token_counts = [len(encoded) // 4 for encoded in encoded_docs]
    expected = zip(
        texts,
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, encoded_docs),
    )
    assert_same_rows(queries.token_shard_contents(spark, small_tables), list(expected))


def test_packs_all_reference_token_ids_into_minimum_number_of_sequences(
    spark, small_tables, texts
):
    encoded_docs = {
        doc_id: encode_with_reference_tokenizer(WORDS, text, queries.PACKING_END_ID)
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, small_tables).collect()
    total_tokens = sum(map(len, encoded_docs.values())) // 4
    assert all(
        row.ids_crc32
        == zlib.crc32(encoded_docs[row.doc_id][4 * row.start :][: 4 * row.length])
        for row in pieces
    )
    assert sum(row.length for row in pieces) == total_tokens
    assert (
        max(row.sequence_id for row in pieces)
        == (total_tokens - 1) // queries.SEQUENCE_TOKENS
    )


def test_shard_lookup_returns_documents_selected_for_review(spark, small_tables, texts):
    expected = [
        (doc_id, encode_with_reference_tokenizer(BYTES, text, queries.SHARD_END_ID))
        for doc_id, text in texts.items()
        if "@" in text
    ]
    assert expected
    assert_same_rows(
        queries.corpus_shard_lookup(spark, small_tables).select("doc_id", "token_ids"),
        expected,
    )


def test_upweighted_source_fills_quarter_of_each_sequence_until_exhausted(
    spark, medium_tables
):
    upweighted_rows = sorted(
        queries.raised_source_mixture(spark, medium_tables)
        .filter("target_share > 0")
        .collect()
    )
    assert [row.sequence_id for row in upweighted_rows] == list(
        range(len(upweighted_rows))
    )
    assert sum(row.n_tokens for row in upweighted_rows[:-1]) == pytest.approx(
        512 * (len(upweighted_rows) - 1), abs=512
    )
