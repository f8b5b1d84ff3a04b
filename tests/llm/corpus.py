"""Small corpora, all made up for the tests, and SQL over the sample ones."""

from __future__ import annotations

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession

from quayside.sources.tables import literal_table, table_path

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
TOXIC_WORDS = ("zorblax", "quixnog", "jyxtrap", "xylquor")

# Covers whitespace variants, contractions, multiple scripts, a very long word and a very long text.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    "  Two  WORDS \n\n and\tmore  ",
    "it's they'll we've I'M 'd ''s ?'t x'r 'l'",
    "no break em　wide\x1cfile\x85next   é é ́x",
    "ÉCOLE École İstanbul ΣΟΦΟΣ 東京タワー مرحبا 🙂🙂 ½ Ⅷ ٣٤ 12345",
    "<|endoftext|> <|startoftext|>\x00\x7f",
    "ab" * 3000 + "=" * 500 + " " * 300,
    "very long text, over and over. " * 9000,
)


def generate_words(count: int, seed: int) -> list[str]:
    """Generate random words of two or three syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def generate_text(count: int, seed: int) -> str:
    return " ".join(generate_words(count, seed))


def make_edge_case_rows(n_regular: int = 30) -> list[tuple]:
    """Build regular documents, edge-case texts, a duplicate row, a duplicate id, and rows with a null id or source."""
    texts = [
        *(generate_text(20 + 37 * (seed % 9), seed) for seed in range(n_regular)),
        *EDGE_CASE_TEXTS,
    ]
    rows = [(3 * i, text, f"site{i % 3}") for i, text in enumerate(texts)]
    return [
        *rows,
        rows[1],
        (6, "another text under the same id", None),
        (None, "a text without an id", "site0"),
    ]


def make_labelled_rows(start_id: int, end_id: int) -> tuple[list[tuple], list[tuple]]:
    """Build documents and their labels. Every fourth is toxic, with one or two toxic words at random positions."""
    rows, labels = [], []
    for doc_id in range(start_id, end_id):
        rng = random.Random(doc_id)
        is_toxic = doc_id % 4 == 0
        words = generate_words(rng.randint(5, 150), doc_id)
        for _ in range(rng.randint(1, 2) * is_toxic):
            words.insert(rng.randint(0, len(words)), rng.choice(TOXIC_WORDS))
        rows.append((doc_id, " ".join(words), f"site{doc_id % 3}"))
        labels.append((doc_id, int(is_toxic)))
    return rows, labels


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    return literal_table(spark, DOCUMENT_SCHEMA, rows).repartition(n_partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "scratch", "odd.name"))
    )


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels", "pages", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.execute(sql).fetchall()
