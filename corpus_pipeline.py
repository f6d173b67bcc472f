"""Convert raw documents to training tokens: quality filtering, deduplication, decontamination, redaction, encoding.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is the previous stage's output and ``data_dir``
contains the labels and benchmark items. Each stage's output is materialized in the shared checkpoint
directory, so losing an executor causes at most one stage to be recomputed.

All stages preserve extra columns, accept nulls in any column, and return empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.contamination import drop_contaminated
from cupel.llm.near_duplicates import drop_near_duplicates
from cupel.llm.personal_data import default_span_model, redact_personal_data
from cupel.llm.piece_models import read_piece_model
from cupel.llm.pieces import encode_documents
from cupel.llm.quality import score_quality
from cupel.llm.queries import train_quality_model
from cupel.session import build_session
from cupel.sources.scratch import disposable_scratch, materialize
from cupel.sources.tables import read_table


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents that pass the quality classifier, including duplicates. Null or empty text is rejected."""
    packed_df = docs.select("text", F.struct("*").alias("row"))
    return (
        score_quality(packed_df, train_quality_model(spark, data_dir))
        .where("predicted = 1")
        .select("row.*")
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item. Null and empty documents are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    redacted_df = redact_personal_data(docs, default_span_model(spark))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each document's text with token ids and a round-trip check flag. Null text has no ids."""
    return encode_documents(docs, read_piece_model(), verify=True).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", keep_uncontaminated),
    ("pii_redaction", redact),
    ("sentencepiece", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="folder of the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("out", help="new folder for the encoded documents")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with disposable_scratch(spark):
        run_pipeline(spark, args.data_dir).write.parquet(args.out)


if __name__ == "__main__":
    main()
