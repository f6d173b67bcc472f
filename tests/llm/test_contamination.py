"""Test the Wu-Manber search for benchmark passages against a brute-force reference."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm.contamination import SHARD_BYTES, drop_contaminated, find_contamination
from cupel.llm.words import TokenizedTexts
from cupel.llm.wu_manber import compile_patterns, search
from cupel.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_handles_edge_case_tables,
    create_documents_df,
    collect_sorted_by_id,
    generate_prose,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def split(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(texts, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        for start in range(max(len(tokens := split(text)) - 9, bool(tokens))):
            item_ids_by_ngram.setdefault(tokens[start : start + 10], set()).add(item_id)
    for tokens in map(split, texts):
        spans = [
            (start, end)
            for start in range(len(tokens))
            for end in range(start + 1, min(start + 10, len(tokens)) + 1)
        ]
        matches = [
            (start, end)
            for start, end in spans
            if tokens[start:end] in item_ids_by_ngram
        ]
        ids = {
            str(item_id)
            for start, end in matches
            for item_id in item_ids_by_ngram[tokens[start:end]]
            if item_id is not None
        }
        yield len(tokens), sorted(
            {position for span in matches for position in range(*span)}
        ), sorted(ids)


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 500])
def test_contamination_matches_brute_force(spark, shard_bytes):
    rng = Random(0)
    items = [
        (item_id, generate_prose(rng, size, "es"))
        for item_id, size in enumerate([1, 2, 3, 5, 9, 10, 11, 30, 40], 5)
    ]
    items += [
        (99, items[7][1]),
        items[6],
        (None, "no id"),
        (20, None),
        (21, "?!"),
        (22, "a " * 12),
        (23, "É x"),
    ]

    def generate_text():
        parts = []
        for _ in range(rng.randint(1, 5)):
            item_words = (rng.choice(items)[1] or "").split()
            parts += [
                generate_prose(rng, rng.randint(0, 90), "es"),
                *item_words[rng.choice([0, 0, 1, 3]) :],
            ]
        return rng.choice([" ", ", ", "_\n"]).join(parts).replace("c", rng.choice("cC"))

    # A benchmark item split across two documents must not match either of them.
    split_item = items[5][1].split()
    texts = (
        [generate_text() for _ in range(120)]
        + [" ".join(split_item[:5]), " ".join(split_item[5:])] * 3
        + ["é x", *EDGE_CASE_TEXTS]
    )
    result_df = find_contamination(
        create_documents_df(spark, texts),
        create_local_df(spark, items, ITEMS_SCHEMA),
        shard_bytes=shard_bytes,
    )
    assert [
        (row.n_words, row.hit_words, row.item_ids)
        for row in collect_sorted_by_id(result_df)
    ] == list(brute_force_contamination(texts, items))


def test_hash_collisions_do_not_cause_false_matches():
    patterns = TokenizedTexts(pa.array(["a b c d"]))
    text = TokenizedTexts(pa.array(["x c d a b y"]))
    compiled = compile_patterns(np.zeros(4, np.uint64), np.array([0, 2]), 2)
    matches = search(
        text, np.zeros(6, np.uint64), compiled, patterns.spelled(np.arange(4))
    )
    assert sorted(zip(*matches, strict=True)) == [(1, 2), (3, 0)]


def test_drops_only_contaminated_documents(spark):
    documents_df = create_documents_df(spark, ["The Answer!", "an answer", None])
    items_df = create_local_df(spark, [(1, "the answer")], ITEMS_SCHEMA)
    assert (
        collect_sorted_by_id(drop_contaminated(documents_df, items_df))
        == collect_sorted_by_id(documents_df)[1:]
    )
    assert collect_sorted_by_id(
        drop_contaminated(documents_df, items_df.limit(0))
    ) == collect_sorted_by_id(documents_df)


def test_handles_edge_case_tables(spark):
    items_df = create_local_df(spark, [(1, "one")], ITEMS_SCHEMA)
    output_columns = ["n_words", "hit_words", "item_ids"]
    assert_handles_edge_case_tables(
        spark, lambda df: find_contamination(df, items_df), output_columns
    )
