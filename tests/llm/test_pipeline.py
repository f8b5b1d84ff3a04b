"""The corpus pipeline on planted cases. Texts, insults and the card number are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm.queries import PACKING_END_ID
from quayside.sources.tables import literal_table, table_path
from quayside.workspace import stage_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    TOXIC_WORDS,
    documents,
    make_labelled_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_token_files import WORDS, encode_with_reference_tokenizer

CARD_NUMBER = "4111111111111111"


@pytest.fixture
def data_folder(spark, tmp_path):
    def write_tables(rows: list[tuple], labels: list[tuple]) -> str:
        docs_df = with_conflicting_columns(
            documents(spark, rows), "score", "group", "pii_kinds", "token_ids"
        )
        docs_df.write.parquet(table_path(str(tmp_path), "documents"))
        literal_table(spark, "doc_id long, toxic int", labels).write.parquet(
            table_path(str(tmp_path), "labels")
        )
        return str(tmp_path)

    return write_tables


def test_each_stage_processes_full_output_of_previous_stage(
    spark, monkeypatch, data_folder
):
    def capture_stage(df, name: str):
        stage_outputs[name] = stage_table(df, name)
        return stage_outputs[name]

    def get_stage_output(stage: str):
        return stage_outputs[stage].select("doc_id", "text", "source")

    labelled_rows, labels = make_labelled_rows(1000, 1200)
    text, stage_outputs = generate_text(100, 1), {}
    toxic_row = (5000, f"{text} {TOXIC_WORDS[0]}", "a")
    pii_row = (5001, f"{text} {CARD_NUMBER}", "a")
    duplicate_row = (5002, text, "b")
    edge_case_rows = [
        (doc_id, content and content.replace("ba", "bo"), source)
        for doc_id, content, source in make_edge_case_rows()
    ]
    monkeypatch.setattr(corpus_pipeline, "stage_table", capture_stage)
    pieces_df = corpus_pipeline.run(
        spark,
        data_folder(
            [*labelled_rows, *edge_case_rows, toxic_row, pii_row, duplicate_row], labels
        ),
    )

    non_toxic_rows = [
        row for row, (_, label) in zip(labelled_rows, labels) if not label
    ]
    assert_same_rows(
        get_stage_output("toxicity"),
        [*non_toxic_rows, *edge_case_rows, pii_row, duplicate_row],
    )
    assert_same_rows(
        get_stage_output("near_duplicates"),
        [*non_toxic_rows, *set(edge_case_rows), pii_row],
    )
    (changed_row,) = (
        get_stage_output("pii").exceptAll(get_stage_output("near_duplicates")).collect()
    )
    assert (
        changed_row.text.startswith(text)
        and len(changed_row.text) == len(pii_row[1])
        and CARD_NUMBER not in changed_row.text
    )
    assert (
        stage_outputs["pii"].dtypes == stage_outputs["toxicity"].dtypes
        and stage_outputs["pii"].first().pii_kinds == "extra"
    )

    ordered_token_ids = F.sort_array(F.collect_list(F.struct("start", "token_ids")))[
        "token_ids"
    ]
    reassembled = [
        (row[0], b"".join(row[2]))
        for row in pieces_df.groupBy("doc_id", "doc_tokens")
        .agg(ordered_token_ids)
        .collect()
    ]
    expected = [
        (row.doc_id, encode_with_reference_tokenizer(WORDS, row.text, PACKING_END_ID))
        for row in get_stage_output("pii").collect()
    ]
    assert_same_rows(reassembled, expected)


def test_empty_corpus_returns_no_pieces(spark, data_folder):
    assert corpus_pipeline.run(spark, data_folder([], [])).isEmpty()


def test_cli_exits_when_secret_is_missing(spark, monkeypatch, capsys, output):
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", "corpus", output])
    with pytest.raises(SystemExit):
        corpus_pipeline.main()
    assert "pseudonymSecret" in capsys.readouterr().err
