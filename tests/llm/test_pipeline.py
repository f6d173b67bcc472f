"""Tests for the corpus pipeline and reports on tables with injected cases. All addresses and secrets are fake."""

import hashlib
import zlib
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cupel.llm import queries
from cupel.llm.piece_models import read_piece_model
from cupel.llm.pieces import decode_documents
from cupel.sources.tables import create_local_df
from tests.llm.corpora import collect_sorted_by_id, generate_prose, generate_words

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
CLEAN_TEXTS = [
    generate_prose(Random(seed), 150, "es" if seed % 3 else "en") for seed in range(60)
]
LOW_QUALITY_TEXTS = [
    "### ".join(generate_words(Random(seed), 150)) for seed in range(100, 130)
]
BENCHMARK_QUESTION = generate_prose(Random(200), 20)
COPY, NEAR_COPY, LEAK, PRIVATE, MISSING = range(90, 95)
INJECTED_TEXTS = [
    CLEAN_TEXTS[0],
    CLEAN_TEXTS[1] + " more",
    f"{generate_prose(Random(201), 130)} {BENCHMARK_QUESTION}",
    f"+1 212 555 0147 ann@example.org token=madeupvalue {generate_prose(Random(202), 150)}",
    None,
]
TEXTS = CLEAN_TEXTS + LOW_QUALITY_TEXTS + INJECTED_TEXTS


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def write(spark, output_dir, **tables):
    for name, schema in SCHEMAS.items():
        create_local_df(spark, tables.get(name, []), schema).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write the test corpus. Held-out rows are deliberately mislabelled to detect leakage into training."""
    languages = [
        "zz" if is_held_out(doc_id) else "es" if doc_id % 3 else "en"
        for doc_id in range(60)
    ] + [None] * 35
    return write(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, languages[doc_id], "web", text and len(text))
            for doc_id, text in enumerate(TEXTS)
        ],
        labels=[
            (doc_id, int((doc_id < 60) != is_held_out(doc_id))) for doc_id in range(90)
        ],
        benchmark=[(9, BENCHMARK_QUESTION), (10, BENCHMARK_QUESTION)],
        pages=[
            (
                1,
                "u",
                "<nav><a href=/>Home</a></nav><article><h1>Té 😀</h1><p>Text.</article>",
            ),
            (2, None, None),
        ],
    )


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, corpus):
    rows = collect_sorted_by_id(
        decode_documents(
            corpus_pipeline.run_pipeline(spark, corpus), read_piece_model()
        )
    )
    redacted = TEXTS[PRIVATE].replace(
        "+1 212 555 0147 ann@example.org", "[PHONE] [EMAIL]"
    )
    assert [(row.doc_id, row.text) for row in rows] == [
        *enumerate(CLEAN_TEXTS),
        (PRIVATE, redacted),
    ]
    assert all(row.round_trip and row.n_chars == len(row.text) for row in rows)


def test_pipeline_returns_no_rows_for_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, write(spark, tmp_path)).collect() == []


@pytest.mark.parametrize("number, kept", list(enumerate([3, 3, 4, 4, 4])))
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, corpus, number, kept
):
    rows = [(1, CLEAN_TEXTS[0], None, None, None)] * 2 + [
        (None, CLEAN_TEXTS[1], "es", "web", 1),
        (2, None, None, None, None),
    ]
    extra_columns = dict.fromkeys(
        ["row", "score", "predicted", "class_id", "hit_words", "spans"], F.lit("mine")
    )
    documents_df = create_local_df(spark, rows, SCHEMAS["documents"]).withColumns(
        extra_columns
    )
    result_df = corpus_pipeline.STAGES[number][1](spark, documents_df, corpus)
    assert number == 4 or result_df.dtypes == documents_df.dtypes
    assert (
        result_df.select(*extra_columns).collect()
        == [("mine",) * len(extra_columns)] * kept
    )


def test_held_out_rows_are_excluded_from_training(spark, corpus):
    quality_rows, language_rows = (
        collect_sorted_by_id(job(spark, corpus))
        for job in (queries.quality_scores, queries.document_languages)
    )
    assert (
        [row.held_out for row in quality_rows]
        == [row.held_out for row in language_rows]
        == list(map(is_held_out, range(95)))
    )
    assert [row.predicted for row in quality_rows[:90]] == [1] * 60 + [0] * 30
    assert [row.lang_pred for row in language_rows[:60]] == ["en", "es", "es"] * 20


def test_reports_detect_repeated_passages_duplicates_and_contamination(spark, corpus):
    passages = collect_sorted_by_id(queries.repeated_passages(spark, corpus))
    assert [passages[doc_id][1:] for doc_id in (0, NEAR_COPY, MISSING)] == [
        (150, 0, sha256(CLEAN_TEXTS[0])),
        (151, 150, sha256("more")),
        (0, 0, sha256("")),
    ]
    assert collect_sorted_by_id(
        queries.near_duplicate_groups(spark, corpus).where("is_duplicate")
    ) == [
        (COPY, 0, True),
        (NEAR_COPY, 1, True),
    ]
    contaminated = (
        queries.benchmark_contamination(spark, corpus).where("contaminated").collect()
    )
    assert contaminated == [(LEAK, 150, 20, 2, sha256("10,9"), True)]


def test_reports_detect_secret_and_pii_spans(spark, corpus):
    secret_spans = "assign:32:49"
    pii_spans = "email:16:31,phone:0:15"
    assert queries.document_secrets(spark, corpus).where("spans != ''").collect() == [
        (PRIVATE, 1, 0, 0, sha256(secret_spans), secret_spans)
    ]
    pii_rows = [
        row
        for row in queries.document_personal_data(spark, corpus).collect()
        if row.spans
    ]
    assert pii_rows == [(PRIVATE, 1, 0, 0, 1, sha256(pii_spans), pii_spans)]


def test_reports_extract_page_text_and_verify_token_round_trip(spark, corpus):
    pages = sorted(queries.page_main_texts(spark, corpus).collect())
    assert pages == [(1, "u", "Té 😀\nText.", 10), (2, None, "", 0)]
    assert [
        row.round_trip for row in queries.document_tokens(spark, corpus).collect()
    ] == [True] * len(TEXTS)
