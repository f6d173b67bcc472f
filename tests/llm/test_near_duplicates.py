"""Test DartMinHash against exact weighted Jaccard similarity, and clustering against an all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cupel.llm import near_duplicates
from cupel.llm.darts import WeightedSets, compute_dart_signatures
from cupel.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from cupel.llm.words import mix64
from tests.helpers import settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_handles_edge_case_tables,
    create_documents_df,
    collect_sorted_by_id,
    create_documents_with_ids,
    generate_words,
)


def compute_signatures(weights, num_hashes):
    rows, elements = np.nonzero(weights)
    return compute_dart_signatures(
        WeightedSets(rows, mix64(elements.astype(np.uint64)), weights[rows, elements]),
        num_hashes,
    )


@pytest.mark.parametrize(
    "size, scale", [(1, 3.0), (40, 0.05), (40, 900.0), (30_000, 1.0)]
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(size, scale):
    weights = np.random.default_rng(size).exponential(scale, (2, size))
    first, second = compute_signatures(weights, 3_000)
    assert (first == second).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signature_is_independent_of_other_rows_in_batch():
    weights = np.random.default_rng(0).integers(0, 4, (60, 50))
    batch_signatures = compute_signatures(weights, 64)
    assert np.isfinite(batch_signatures).all()
    assert all(
        (compute_signatures(row[None], 64)[0] == signature).all()
        for row, signature in zip(weights, batch_signatures, strict=True)
    )


def brute_force_clusters(texts):
    token_lists = [(text or "").lower().encode().split() for text in texts]
    shingle_counts = [
        Counter(
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        )
        for tokens in token_lists
    ]
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (overlap := (shingle_counts[i] & shingle_counts[j]).total()) and overlap / (
            shingle_counts[i] | shingle_counts[j]
        ).total() >= 0.8:
            min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def apply_random_edits(rng, original, count):
    edited = list(original)
    for position in rng.sample(range(len(edited)), count):
        edited[position] = f"new{rng.randrange(10**6)}"
    return edited


@pytest.mark.parametrize(
    "likeness, broadcast_limit",
    [
        (SimilarityConfig(), "10m"),
        (SimilarityConfig(tile_bytes=12_000), "10m"),
        (SimilarityConfig(direct_probes=2), "-1"),
    ],
)
def test_clusters_match_brute_force(spark, likeness, broadcast_limit):
    rng = Random(1)
    original = generate_words(rng, 120)
    passage = generate_words(rng, 80)
    chain = [generate_words(rng, 100)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    near_threshold = [
        apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(40)
    ]
    # Near-duplicate pairs that share buckets with many dissimilar texts must be linked without a bucket leader.
    shared_prefix_docs = [passage + generate_words(rng, 16) for _ in range(20)]
    near_duplicate_docs = [
        words[:-3] + generate_words(rng, 3) for words in shared_prefix_docs[:8]
    ]
    texts = [
        " ".join(words)
        for words in chain
        + near_threshold
        + shared_prefix_docs
        + near_duplicate_docs
        + [generate_words(rng, 50)] * 30
    ]
    texts += [
        texts[0].upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a " * 2_500,
        "a " * 1_000,
    ]
    rng.shuffle(texts)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        clustered_rows = collect_sorted_by_id(
            near_duplicate_classes(create_documents_df(spark, texts), likeness)
        )
    assert [row.class_id for row in clustered_rows] == brute_force_clusters(texts)


def test_templated_texts_are_compared_only_with_leaders(spark, monkeypatch):
    rng = Random(3)
    original_confirmed_links = near_duplicates._confirmed_links
    probe_counts = []
    template = generate_words(rng, 104)
    # With 100 shared shingles, a pair whose suffixes total 25 words is exactly at the similarity threshold.
    texts = [
        " ".join(template + [f"own{doc_id}x{i}" for i in range(10 + doc_id % 30)])
        for doc_id in range(300)
    ]

    def spy_confirmed_links(groups_df, *args):
        probe_counts.append(groups_df.where("is_probe AND node != group").count())
        return original_confirmed_links(groups_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", spy_confirmed_links)
    clustered_rows = collect_sorted_by_id(
        near_duplicate_classes(
            create_documents_df(spark, texts), SimilarityConfig(direct_probes=0)
        )
    )
    assert [row.class_id for row in clustered_rows] == brute_force_clusters(texts)
    assert probe_counts == [0, 0, 0]


def test_many_near_duplicates_form_one_cluster(spark):
    rng = Random(2)
    original = generate_words(rng, 100)
    texts = [" ".join(apply_random_edits(rng, original, 1)) for _ in range(2_000)] + [
        " ".join(apply_random_edits(rng, original, 6))
    ]
    clustered_rows = collect_sorted_by_id(
        near_duplicate_classes(
            create_documents_df(spark, texts), SimilarityConfig(tile_bytes=500_000)
        )
    )
    assert [row.class_id for row in clustered_rows] == [0] * 2_000 + [2_000]


def test_keeps_one_row_per_cluster(spark):
    documents_df = create_documents_with_ids(
        spark,
        [
            (3, "a b"),
            (2, "A  b"),
            (2, "A  b"),
            (7, "c"),
            (8, None),
            (9, ""),
            (None, "c"),
        ],
    )
    deduplicated_df = drop_near_duplicates(
        documents_df.withColumn("class_id", F.lit("mine"))
    )
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        [(2, "A  b", "mine"), (7, "c", "mine"), (8, None, "mine"), (None, "c", "mine")]
    )


def test_handles_edge_case_tables(spark):
    assert_handles_edge_case_tables(spark, near_duplicate_classes, ["class_id"])
