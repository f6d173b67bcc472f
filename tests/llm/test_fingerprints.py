"""Test Order MinHash against the exact probability that two texts select the same ordered k-mers."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from cupel.llm.fingerprints import (
    OrderMinHash,
    fingerprint_documents,
    compute_fingerprint_similarity,
)
from cupel.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_handles_edge_case_tables,
    create_documents_df,
    collect_sorted_by_id,
    generate_words,
)


def numbered_kmers(tokens):
    counts, positions = Counter(), {}
    for position, kmer in enumerate(zip(["", *tokens], [*tokens, ""], strict=True)):
        counts[kmer] += 1
        positions[kmer, counts[kmer]] = position
    return positions


def exact_similarity(left_tokens, right_tokens):
    """Return the fraction of occurrence-numbered k-mer pairs that appear in both texts in the same order."""
    left = numbered_kmers(left_tokens)
    right = numbered_kmers(right_tokens)
    shared = left.keys() & right.keys()
    union_size = len(left.keys() | right.keys())
    concordant_pairs = sum(
        (left[a] < left[b]) == (right[a] < right[b]) for a, b in combinations(shared, 2)
    )
    return concordant_pairs / (union_size * (union_size - 1) / 2)


def test_similarity_reflects_edits_reordering_and_repetition(spark):
    rng = Random(0)
    tokens = generate_words(rng, 300)
    pairs = [
        (tokens, tokens),
        (tokens, tokens[:290] + generate_words(rng, 10)),
        (tokens, tokens[:150] + generate_words(rng, 150)),
        (tokens, tokens[150:] + tokens[:150]),
        (tokens, tokens + tokens),
        (tokens, generate_words(rng, 300)),
        (["a"] * 100 + ["b"] * 100, ["b"] * 100 + ["a"] * 100),
    ]
    minhash = OrderMinHash(coordinates=2_048)
    pairs_df = create_local_df(
        spark, [map(" ".join, pair) for pair in pairs], "one string, other string"
    )
    for name in pairs_df.columns:
        pairs_df = fingerprint_documents(pairs_df, minhash, text_column=name, into=name)
    similarities = [
        row[0]
        for row in pairs_df.select(
            compute_fingerprint_similarity(F.col("one"), F.col("other"))
        ).collect()
    ]
    assert similarities == pytest.approx(
        [exact_similarity(*pair) for pair in pairs], abs=0.04
    )
    assert similarities[0] == 1


def test_only_equal_texts_share_a_fingerprint(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(Random(0), 150_000))]
    fingerprinted_df = fingerprint_documents(create_documents_df(spark, texts * 2))
    fingerprints = [
        row.fingerprint
        for row in collect_sorted_by_id(fingerprinted_df.where("fingerprint != ''"))
    ]
    assert fingerprints[: len(texts)] == fingerprints[len(texts) :]
    assert fingerprints[0] == fingerprints[1] == fingerprints[2]
    assert len(set(fingerprints)) == len(texts) - 2
    assert {len(fingerprint) for fingerprint in fingerprints} == {512}


def test_plan_has_no_python_udfs_or_shuffles(spark):
    texts_df = spark.range(3).select(F.col("id").cast("string").alias("text"))
    plan = (
        fingerprint_documents(texts_df)._jdf.queryExecution().executedPlan().toString()
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))


def test_handles_edge_case_tables(spark):
    assert_handles_edge_case_tables(spark, fingerprint_documents, ["fingerprint"])
