"""Tests for passage deduplication against a brute-force reference that compares word windows without hashing them first."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm.substrings import _pack_windows_by_partition, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_handles_edge_case_tables,
    create_documents_df,
    collect_sorted_by_id,
    generate_prose,
    create_documents_with_ids,
    generate_words,
)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_deduplicate(rows, window):
    min_doc_id_by_window = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        for start in range(len(words := split(text)) - window + 1):
            min_doc_id_by_window.setdefault(
                tuple(words[start : start + window]), doc_id
            )
    for doc_id, text in rows:
        starts = range(len(words := split(text)) - window + 1)
        removed_indices = {
            start + n
            for start in starts
            if min_doc_id_by_window[tuple(words[start : start + window])] < doc_id
            for n in range(window)
        }
        yield doc_id, len(words), sorted(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


@pytest.mark.parametrize("window", [1, 13])
def test_removed_words_match_brute_force(spark, window):
    rng = Random(window)
    passages = [generate_words(rng, size) for size in (12, 13, 14, 60)]

    def generate_text():
        parts = [
            rng.choice([generate_words(rng, 9), *passages])
            for _ in range(rng.randint(1, 4))
        ]
        return "".join(
            word + rng.choice([" ", "\n", " \t", "\x0b"])
            for part in parts
            for word in part
        )

    texts = [generate_text() for _ in range(150)] + EDGE_CASE_TEXTS * 2
    rows = list(
        zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts, strict=True)
    )
    rows += [rows[0], (rows[1][0], generate_text())]
    result = remove_repeated_passages(
        create_documents_with_ids(spark, rows), window
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            [i for span in row.removed for i in range(*span)],
            split(row.kept_text),
        )
        for row in result
    ]
    assert sorted(actual) == sorted(brute_force_deduplicate(rows, window))
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed)
        for row in result
    )
    assert all(
        span.end < next_span.start
        for row in result
        for span, next_span in zip(row.removed, row.removed[1:])
    )


def test_preserves_whitespace_of_remaining_words(spark):
    first, second = collect_sorted_by_id(
        remove_repeated_passages(
            create_documents_df(spark, [" a b\nc ", "x\n\na b c\ty  z"]), 3
        )
    )
    assert (first.kept_text, second.kept_text) == (" a b\nc ", "x\n\ny  z")


def test_rows_with_null_id_are_excluded_from_deduplication(spark):
    documents_df = create_documents_with_ids(
        spark, [(None, "a b"), (5, "a b"), (None, "a b")]
    )
    assert [
        row.n_removed for row in remove_repeated_passages(documents_df, 2).collect()
    ] == [0, 0, 0]


def test_window_shared_by_all_documents_does_not_skew_partitions():
    texts = pa.array([generate_prose(Random(0), 13)] * 4_000)
    packed_rows = pa.Table.from_batches(
        _pack_windows_by_partition(np.arange(4_000), texts, 13, 20)
    ).to_pylist()
    assert sum(len(row["hash"]) for row in packed_rows) == 4_000
    assert max(len(row["hash"]) for row in packed_rows) < 300


def test_handles_edge_case_tables(spark):
    assert_handles_edge_case_tables(
        spark,
        remove_repeated_passages,
        ["n_words", "n_removed", "removed", "kept_text"],
    )
