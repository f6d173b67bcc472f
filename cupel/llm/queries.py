"""Jobs with the signature ``(spark, data_dir)`` that run each corpus operator on its full input table.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Most jobs return reports of counts, scores
and digests that can be compared across runs.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.columns import record, text_or_empty
from cupel.llm.contamination import find_contamination
from cupel.llm.extraction import default_content_model, extract_main_text
from cupel.llm.languages import fit_language_model, identify_languages
from cupel.llm.near_duplicates import near_duplicate_classes
from cupel.llm.personal_data import default_span_model, find_personal_data
from cupel.llm.personal_patterns import PII_KINDS
from cupel.llm.piece_models import read_piece_model
from cupel.llm.pieces import decode_documents, encode_documents
from cupel.llm.quality import QualityModel, fit_quality_model, score_quality
from cupel.llm.sampling import is_held_out
from cupel.llm.secrets import BASE_RULES, SecretLedger
from cupel.llm.substrings import remove_repeated_passages
from cupel.sources.scratch import scratch_folder
from cupel.sources.tables import read_table


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return fit_quality_model(_read_document_texts(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored_df = score_quality(
        _read_document_texts(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of removed duplicate words and a digest of the rest, joined by single spaces."""
    deduplicated_df = remove_repeated_passages(_read_document_texts(spark, data_dir))
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_df = extract_main_text(
        read_table(spark, data_dir, "pages"), default_content_model()
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the language labels outside the holdout set."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(F.col("doc_id"))
    )
    model = fit_language_model(documents.where(~F.col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark items, and a digest of the matched item ids."""
    return find_contamination(
        _read_document_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan with a new ledger and return each document's secret spans, with counts and a digest for the base rules."""
    documents = _read_document_texts(spark, data_dir)
    ledger = SecretLedger(spark, scratch_folder(spark, "secret-ledger"))
    ledger.scan(documents)
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("secrets", lambda span: span.kind.isin(kinds))
    return ledger.findings(documents).select(
        "doc_id", *_build_span_report_columns(base_spans, F.col("secrets"), kinds)
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans sorted by kind, with counts and a digest of those marked ``is_certain``."""
    pii_df = find_personal_data(
        _read_document_texts(spark, data_dir), default_span_model(spark)
    )
    ranked_spans = F.transform(
        "spans",
        lambda span: record(
            rank=F.array_position(F.lit(list(PII_KINDS)), span.kind), span=span
        ),
    )
    sorted_spans = F.sort_array(ranked_spans).span
    return pii_df.select(
        "doc_id",
        *_build_span_report_columns(
            F.filter(sorted_spans, lambda span: span.is_certain),
            sorted_spans,
            PII_KINDS,
        ),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates under their smallest id, and flag the other members as duplicates."""
    clustered_df = near_duplicate_classes(_read_document_texts(spark, data_dir))
    return clustered_df.select(
        "doc_id",
        "class_id",
        (F.col("doc_id") != F.col("class_id")).alias("is_duplicate"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    model = read_piece_model()
    decoded_df = decode_documents(
        encode_documents(_read_document_texts(spark, data_dir), model),
        model,
        into="decoded",
    )
    round_trip = (F.col("decoded") == text_or_empty("text")).alias("round_trip")
    return decoded_df.select("doc_id", "n_tokens", "token_ids", round_trip)


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _build_span_report_columns(
    base_spans: Column, all_spans: Column, kinds: Iterable[str]
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return [
        *map(count_spans, kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]
