r"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch --conf spark.quayside.pseudonymSecret=... \
        corpus_pipeline.py hdfs:///corpus hdfs:///training/sequences

Each stage's output is written as Parquet to the shared directory and read back by the next stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.jaccard import drop_near_duplicates
from quayside.llm.packing import assemble_sequences
from quayside.llm.pseudonyms import pseudonymise
from quayside.llm.toxicity import drop_toxic
from quayside.session import build_session
from quayside.workspace import stage_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept, and very long texts are scored across all their windows. Duplicate rows get
    the same result. All columns are preserved regardless of name, and empty input produces empty output.
    """
    return drop_toxic(docs, queries.toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per group of exact or near duplicates.

    Null and empty texts are kept, and very long texts are compared in full. All columns are preserved
    regardless of name, and empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms of the same length, so ``n_chars`` remains valid.

    Null and empty texts are unchanged, and very long texts are scanned in full. All rows and columns are
    preserved, including duplicates, and empty input produces empty output.
    """
    return pseudonymise(docs, queries.get_pseudonym_key(spark), kinds_col=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and assign them to evenly mixed sequences.

    A null or empty text yields only an end token, and a very long text spans multiple sequences. Duplicate rows are
    each packed, and a null source counts as a separate source. Other columns are dropped. Empty input yields no rows.
    """
    return queries.pack_documents(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write it as training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    spark = build_session(name="corpus pipeline")
    if not spark.conf.get(queries.KEY_SETTING, None):
        parser.error(f"set {queries.KEY_SETTING}, or anyone could undo the pseudonyms")
    pieces_df = run(spark, args.data_dir)
    assemble_sequences(pieces_df, queries.SEQUENCE_TOKENS).write.parquet(args.output)


if __name__ == "__main__":
    main()
