"""Near-duplicate clustering: DartMinHash LSH banding generates candidates, and exact similarity verifies them."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.llm.batches import (
    with_batch_columns,
    group_values_by_row,
    numbered,
    expand_run_lengths,
)
from cupel.llm.columns import record, text_or_empty, make_temp_column_name
from cupel.llm.darts import WeightedSets, compute_dart_signatures
from cupel.llm.sampling import hash_to_uniform
from cupel.llm.words import TokenizedTexts, mix64, compute_rolling_hashes, salt_hashes
from cupel.operators.graphs import connected_components
from cupel.operators.lookup import keep_matching, lookup_join
from cupel.sources.scratch import materialize

# Per-row overhead added to a text's size when building tiles. It also bounds the number of texts per tile.
_ROW_BYTES = 512

# A bucket is a hot key from about 500 members. Any bucket beyond the hot key limit holds under 1/100,000 of all entries.
_SAMPLE_FRACTION = 0.02
_HOT_KEY_SAMPLE_THRESHOLD = 10
_MAX_HOT_KEYS = 100_000

_SHINGLE_LISTS_SCHEMA = "shingle array<bigint>, weight array<bigint>, total bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    A text is represented as a multiset of shingles of ``shingle_words`` lower-cased words; a shorter text is
    one shingle. Two texts share an edge if their weighted Jaccard similarity is at least ``threshold``. They
    are candidates if their signatures match in any of ``bands`` bands of ``band_width`` coordinates. With the
    defaults, the false negative rate is 1 in 17,000 at similarity 0.8, and below 1 in 10**10 at 0.9.

    A task compares two blocks of about ``tile_bytes`` of text at a time. A bucket is pruned first if more than
    ``direct_probes`` texts would need comparing with all others. Neither setting affects recall.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_width: int = 6
    tile_bytes: int = 2 << 20
    direct_probes: int = 128

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_width, self.tile_bytes) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )


def near_duplicate_classes(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``class_id``, the smallest id in each row's connected component of exact and near duplicates.

    Exact duplicates are collapsed first. Each bucket's members are then compared with one leader, which
    resolves a group of duplicates in linear time. If a bucket still spans several clusters, members
    outside the largest are compared with all members, so no edge is missed. If there are many of
    them, as when texts share a template, an exact similarity bound first prunes those that cannot match.

    Null texts and texts without words are duplicates of each other. Rows that share an integer id are one
    document, matched through any of their texts. Rows with a null id get a null ``class_id``. An existing
    ``class_id`` column is overwritten, and empty input returns an empty DataFrame.
    """
    doc_id = F.col(id_column).cast("bigint")
    texts = documents.select(
        doc_id.alias("node"), text_or_empty(text_column).alias("text")
    )
    node_column = make_temp_column_name("node")
    min_id_column = make_temp_column_name("smallest")
    clusters = _find_duplicate_clusters(texts.where("node IS NOT NULL"), likeness).toDF(
        node_column, min_id_column
    )
    clustered_df = documents.join(clusters, doc_id == F.col(node_column), "left")
    return clustered_df.withColumn("class_id", F.coalesce(min_id_column, doc_id)).drop(
        node_column, min_id_column
    )


def drop_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_classes`` cluster, plus all rows with a null id."""
    packed_df = documents.select(id_column, text_column, F.struct("*")).toDF(
        "doc_id", "text", "row"
    )
    clustered_df = near_duplicate_classes(packed_df, likeness)
    deduplicated_df = (
        clustered_df.where("doc_id = class_id")
        .select("doc_id", "row")
        .dropDuplicates(["doc_id"])
    )
    return deduplicated_df.select("row.*").union(
        documents.where(F.col(id_column).isNull())
    )


def compute_weighted_shingles(texts: pa.Array, shingle_words: int) -> WeightedSets:
    """Return the distinct shingles of each text, in input row order, weighted by occurrence count."""
    words = TokenizedTexts(pc.utf8_lower(texts))
    rows, positions = expand_run_lengths(
        np.maximum(words.counts - shingle_words + 1, 1)
    )
    lengths = np.minimum(words.counts, shingle_words)[rows]
    shingles = mix64(
        compute_rolling_hashes(words.hashes(), words.bounds[rows] + positions, lengths)
    )
    codes, uniques = numbered(salt_hashes(shingles, rows))
    unique_indices = np.empty(len(uniques), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return WeightedSets(
        rows[unique_indices], shingles[unique_indices], np.bincount(codes)
    )


def _find_duplicate_clusters(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Map each ``node`` that has an edge to the smallest node in its cluster."""
    hashed_df = texts.withColumns(
        {
            "digest": F.unhex(F.sha2("text", 256)),
            "size": F.octet_length("text") + _ROW_BYTES,
        }
    )
    banded_df = with_batch_columns(
        hashed_df,
        partial(_compute_band_keys, likeness=likeness),
        "bands array<bigint>",
        _sanitize_utf8("text"),
    )
    sketches = materialize(banded_df.drop("text"), "sketches")

    sketch_aggs = [F.any_value(name).alias(name) for name in ("size", "bands")]
    distinct_sketches = sketches.groupBy("digest").agg(
        F.min("node").alias("node"), F.count("*").alias("copies"), *sketch_aggs
    )
    distinct_sketches = materialize(distinct_sketches, "distinct-texts")
    originals = distinct_sketches.where("copies > 1").select(
        "digest", F.col("node").alias("original")
    )
    exact_edges = (
        lookup_join(sketches.select("digest", "node"), originals, "digest")
        .where("node != original")
        .drop("digest")
    )

    groups = materialize(_group_buckets_by_leader(distinct_sketches), "groups")
    candidates = materialize(groups.select("node").distinct(), "candidates")
    candidate_texts = materialize(
        keep_matching(texts, candidates, "node").distinct(), "candidate-texts"
    )

    components = connected_components(
        _find_similarity_edges(groups, candidate_texts, likeness).union(exact_edges)
    )
    min_nodes = materialize(
        components.groupBy("component").agg(F.min("node").alias("smallest")), "classes"
    )
    return materialize(
        lookup_join(components, min_nodes, "component").select("node", "smallest"),
        "class-members",
    )


def _find_similarity_edges(
    groups: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges (``left``, ``right``) that give the same components as comparing all pairs within each group."""
    components = connected_components(_find_leader_edges(groups, texts, likeness))
    unresolved_df = _filter_unresolved_groups(groups, components)
    needs_pruning = F.col("probe_count") > likeness.direct_probes
    if not unresolved_df.where(needs_pruning).isEmpty():
        pruned_df = _prune_candidate_groups(
            unresolved_df.where(needs_pruning), texts, likeness
        )
        components = connected_components(
            _find_leader_edges(pruned_df, texts, likeness).union(components)
        )
        regrouped_df = pruned_df.union(
            unresolved_df.where(~needs_pruning).select(*pruned_df.columns)
        ).distinct()
        unresolved_df = _filter_unresolved_groups(
            materialize(regrouped_df, "groups"), components
        )
    return _confirmed_links(unresolved_df, texts, likeness).union(components)


def _sanitize_utf8(name: str) -> Column:
    return F.make_valid_utf8(F.col(name)).alias(name)


def _compute_band_keys(texts: pa.Array, likeness: SimilarityConfig) -> dict:
    signature_length = likeness.bands * likeness.band_width
    signatures = compute_dart_signatures(
        compute_weighted_shingles(texts, likeness.shingle_words), signature_length
    )
    keys = (
        salt_hashes(signatures.view(np.uint64), np.arange(signature_length))
        .reshape(-1, likeness.band_width)
        .sum(axis=1)
    )
    return {
        "bands": pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * likeness.bands, keys.view(np.int64)
        )
    }


def _group_buckets_by_leader(distinct_sketches: DataFrame) -> DataFrame:
    """Merge multi-member buckets into one ``group`` per leader, to avoid repeating comparisons across bands.

    The member with the most exact duplicates is the leader, as it is likely the source of the others. Hot buckets pick
    their leader from a sample to avoid sending all members to one task. The choice of leader does not affect the clusters.
    """
    entry_columns = [F.explode("bands").alias("bucket"), "node", "size", "copies"]
    copies = F.col("copies")
    leader = F.max_by("node", F.least(copies, F.lit(1 << 30)) * 2**32 + F.hash("node"))
    sampled_buckets = (
        distinct_sketches.where(hash_to_uniform("node") < copies * _SAMPLE_FRACTION)
        .select(*entry_columns)
        .groupBy("bucket")
    )
    hot_buckets = sampled_buckets.agg(
        leader.alias("crowd_leader"), F.count("*").alias("seen")
    ).where(f"seen > {_HOT_KEY_SAMPLE_THRESHOLD}")
    hot_buckets = hot_buckets.orderBy(F.desc("seen"), "bucket").limit(_MAX_HOT_KEYS)

    entries = distinct_sketches.select(*entry_columns).join(
        F.broadcast(hot_buckets), "bucket", "left"
    )
    entries = entries.withColumn(
        "bucket", F.nvl2("crowd_leader", F.xxhash64("bucket", "node"), "bucket")
    )
    bucket_window = Window.partitionBy("bucket")
    group = F.coalesce(
        "crowd_leader",
        F.when(F.count("*").over(bucket_window) > 1, leader.over(bucket_window)),
    )
    return entries.select(group.alias("group"), "node", "size").dropna().distinct()


def _find_leader_edges(
    groups: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the verified edges from each group's leader to its members."""
    members = groups.withColumns(
        {"component": F.col("node"), "is_probe": F.col("node") == F.col("group")}
    )
    return _confirmed_links(members, texts, likeness)


def _filter_unresolved_groups(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the ``groups`` that still span several ``components``, and flag members outside the largest as probes."""
    members = groups.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    component_sizes = members.groupBy("group", "component").agg(
        F.sum("size").alias("size"), F.count("*").alias("members")
    )
    is_unresolved = (F.count("*") > 1) & (F.sum("members") > 2)
    group_stats = component_sizes.groupBy("group").agg(
        F.when(is_unresolved, F.max_by("component", "size")).alias("largest"),
        (F.sum("members") - F.max_by("members", "size")).alias("probe_count"),
    )
    unresolved_df = lookup_join(
        members,
        materialize(group_stats.dropna(), "open-groups"),
        "group",
        count_keys_in=groups,
    ).dropna()
    return materialize(
        unresolved_df.withColumn("is_probe", F.col("component") != F.col("largest")),
        "open-members",
    )


def _prune_candidate_groups(
    groups: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Drop members whose overlap bound rules out a match in their group, and regroup the rest under a new leader.

    The leader is the member with the largest ``room``. If the texts share one template, it matches all remaining members.
    """
    component_texts = materialize(
        texts.join(groups.select("node", "component").distinct(), "node"),
        "placed-texts",
    )
    members = materialize(
        groups.join(_compute_overlap_bounds(component_texts, likeness), "node"),
        "bounded-members",
    )
    leaders = members.groupBy("group").agg(
        F.min("own").alias("least_own"), F.max_by("node", "room").alias("leader")
    )
    candidates = lookup_join(
        members, materialize(leaders, "new-leaders"), "group"
    ).where("room >= least_own")
    return materialize(
        candidates.select(F.col("leader").alias("group"), "node", "size").distinct(),
        "thinned-groups",
    )


def _compute_overlap_bounds(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute ``own`` and ``room`` for each ``node`` that could match a text in another component.

    ``own`` is the weight of a text's shingles that appear in no other component; the remaining weight is shared.
    Its similarity to a text in another component is at most ``shared / (total + other.own)``.
    ``room`` is the largest ``other.own`` for which this upper bound still meets the threshold.
    """
    versions = texts.withColumn("version", F.xxhash64("text"))
    shingled_df = with_batch_columns(
        versions,
        partial(_build_shingle_lists, likeness=likeness),
        _SHINGLE_LISTS_SCHEMA,
        _sanitize_utf8("text"),
    )
    entries = shingled_df.select(
        "node",
        "component",
        "version",
        "total",
        F.inline(F.arrays_zip("shingle", "weight")),
    )
    shingle_flags = entries.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("are_several")
    )
    shared_entries = keep_matching(
        entries,
        materialize(shingle_flags.where("are_several"), "shared-shingles"),
        "shingle",
    )

    shared_weight = F.sum("weight")
    total_weight = F.col("total")
    bounds = shared_entries.groupBy("node", "version", "total").agg(
        (total_weight - shared_weight).alias("own"),
        (F.ceil(shared_weight / likeness.threshold) - total_weight).alias("room"),
    )
    return (
        bounds.where("room >= 0")
        .groupBy("node")
        .agg(F.min("own").alias("own"), F.max("room").alias("room"))
    )


def _build_shingle_lists(texts: pa.Array, likeness: SimilarityConfig) -> dict:
    rows, shingles, weights = compute_weighted_shingles(texts, likeness.shingle_words)
    return {
        "shingle": group_values_by_row(
            pa.array(shingles.view(np.int64)), rows, len(texts)
        ),
        "weight": group_values_by_row(pa.array(weights), rows, len(texts)),
        "total": np.bincount(rows, weights).astype(np.int64),
    }


def _confirmed_links(
    groups: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return verified edges (``left``, ``right``) that give the same components as all probe-to-member matches.

    Each group is split into tiles that pair a block of probes with a block of members. This spreads
    large groups across many tasks and avoids materializing a row per pair of texts.
    """
    block_counts = groups.groupBy("group").agg(
        F.ceil(
            F.sum(F.when(F.col("is_probe"), F.col("size"))) / likeness.tile_bytes
        ).alias("probe_blocks"),
        F.ceil(F.sum("size") / likeness.tile_bytes).alias("member_blocks"),
    )
    large_groups = materialize(block_counts.where("member_blocks > 1"), "large-groups")
    sized_groups = lookup_join(groups, large_groups, "group").fillna(
        1, ["probe_blocks", "member_blocks"]
    )

    probe_block, member_block = (
        F.pmod(F.xxhash64("node"), F.col(name))
        for name in ("probe_blocks", "member_blocks")
    )
    member_tiles = F.transform(
        _numbers("probe_blocks"),
        lambda block: record(probes=block, members=member_block),
    )
    probe_tiles = F.transform(
        _numbers("member_blocks"),
        lambda block: record(probes=probe_block, members=block),
    )
    assigned_tiles = F.when(
        F.col("is_probe"), F.array_union(member_tiles, probe_tiles)
    ).otherwise(member_tiles)
    exploded_df = sized_groups.join(texts, "node").select("*", F.inline(assigned_tiles))
    is_tile_probe = (F.col("is_probe") & (F.col("probes") == probe_block)).alias(
        "is_probe"
    )
    tiles = exploded_df.select(
        "group",
        "probes",
        "members",
        "node",
        "component",
        is_tile_probe,
        _sanitize_utf8("text"),
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, likeness)

    return tiles.groupBy("group", "probes", "members").applyInArrow(
        find_tile_edges, "left bigint, right bigint"
    )


def _numbers(count_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_column) - 1)


def _find_spanning_edges(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Compute each probe's exact similarity to the tile's texts, and keep one edge to each other matching component."""
    nodes = tile["node"].to_numpy()
    components = tile["component"].to_numpy().copy()
    rows, shingles, weights = compute_weighted_shingles(
        tile["text"].combine_chunks(), likeness.shingle_words
    )
    codes, uniques = numbered(shingles)
    offsets = np.searchsorted(rows, np.arange(len(nodes) + 1))
    totals = np.add.reduceat(weights, offsets[:-1])
    probe_weights = np.zeros(len(uniques), weights.dtype)

    left, right = [], []
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        in_other_component = components != components[probe]
        if not in_other_component.any():
            break
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_weights[codes[probe_slice]] = weights[probe_slice]
        overlap = np.add.reduceat(
            np.minimum(probe_weights[codes], weights), offsets[:-1]
        )
        probe_weights[codes[probe_slice]] = 0
        matches = np.flatnonzero(
            in_other_component
            & (overlap / (totals + totals[probe] - overlap) >= likeness.threshold)
        )
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        left += [nodes[probe]] * len(matched_components)
        right += list(nodes[matches[first_indices]])
        components[np.isin(components, matched_components)] = components[probe]
    return pa.table(
        {"left": pa.array(left, pa.int64()), "right": pa.array(right, pa.int64())}
    )
