"""Benchmark contamination detection: find benchmark passages in a corpus to keep test data out of training."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.batches import (
    with_batch_columns,
    group_values_by_row,
    numbered,
    expand_run_lengths,
)
from cupel.llm.columns import text_or_empty, make_temp_column_name
from cupel.llm.words import ALPHANUMERIC, TokenizedTexts
from cupel.llm.wu_manber import CompiledPatterns, compile_patterns, search
from cupel.operators.lookup import lookup_join
from cupel.sources.scratch import materialize
from cupel.sources.tables import union_all

WINDOW_WORDS = 10
SHARD_BYTES = 8 << 20

_ARRAY_COLUMNS = ("hit_words", "item_ids")


class _BenchmarkIndex(NamedTuple):
    """Index of a benchmark shard: its words, ``CompiledPatterns`` per length, and each pattern's items by start position."""

    spellings: pa.Array
    patterns: list[tuple]
    owners: pa.ListArray
    item_ids: pa.Array


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    shard_bytes: int = SHARD_BYTES,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (zero-based positions of matched words) and the sorted matching ``item_ids``.

    Words are runs of ASCII letters, ASCII digits and any non-ASCII characters, with A to Z lowercased.
    A word matches if it is part of an occurrence of any ``window``-word n-gram of a benchmark item, or of
    an entire shorter item. Candidate matches are verified by comparing the actual words.

    The benchmark's size is computed first, then it is broadcast in shards of about ``shard_bytes`` of text,
    with one corpus scan per shard. With a single shard, the corpus is not shuffled.

    Null texts have no words. An item with a null ID still matches but is not listed, and duplicate items
    count once. All rows are preserved, and existing columns with the same names as the outputs are replaced.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        F.col(item_id_column).cast("string"), text_or_empty(item_text_column)
    ).toDF("id", "text")
    items = items.distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "id", "text")))).first()[0] or 1
    )
    num_shards = math.ceil(total_bytes / shard_bytes)
    first_shard, *other_shards = (
        items.where(F.pmod(F.xxhash64("id", "text"), F.lit(num_shards)) == i)
        for i in range(num_shards)
    )
    if not other_shards:
        return _with_index_matches(
            documents, _broadcast_index(first_shard, window), text_column
        )

    hash_column = make_temp_column_name("digest")
    hits_column = make_temp_column_name("further")
    hashed_df = documents.withColumn(
        hash_column, F.sha2(text_or_empty(text_column), 256)
    )
    hits_df = union_all(
        _find_shard_matches(hashed_df, hash_column, shard, window, text_column)
        for shard in other_shards
    )
    hits_agg = F.struct(
        *(F.flatten(F.collect_list(name)).alias(name) for name in _ARRAY_COLUMNS)
    )
    joined_df = lookup_join(
        hashed_df,
        materialize(
            hits_df.groupBy(hash_column).agg(hits_agg.alias(hits_column)),
            "benchmark-hits",
        ),
        hash_column,
    )
    merged_columns = {
        name: F.sort_array(
            F.array_union(name, F.coalesce(F.col(hits_column)[name], name))
        )
        for name in _ARRAY_COLUMNS
    }
    annotated_df = _with_index_matches(
        joined_df, _broadcast_index(first_shard, window), text_column
    )
    return annotated_df.withColumns(merged_columns).drop(hash_column, hits_column)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds a match, leaving the other rows unchanged."""
    packed_df = documents.select(
        F.col(text_column).alias("text"), F.struct("*").alias("row")
    )
    return (
        find_contamination(packed_df, benchmark, window)
        .where(F.size("hit_words") == 0)
        .select("row.*")
    )


def _find_shard_matches(
    documents: DataFrame,
    hash_column: str,
    shard: DataFrame,
    window: int,
    text_column: str,
) -> DataFrame:
    """Materialize one shard's matches per distinct text. Its broadcast is destroyed before the next shard is sent."""
    index = _broadcast_index(shard, window)
    matched_df = _with_index_matches(documents, index, text_column).where(
        F.size("hit_words") > 0
    )
    hits_df = materialize(
        matched_df.select(hash_column, *_ARRAY_COLUMNS).distinct(), "shard-hits"
    )
    index.destroy()
    return hits_df


def _broadcast_index(shard: DataFrame, window: int) -> Broadcast:
    items = shard.toArrow()
    index = _build_index(
        items["id"].combine_chunks(), items["text"].combine_chunks(), window
    )
    return shard.sparkSession.sparkContext.broadcast(tuple(index))


def _build_index(ids: pa.Array, texts: pa.Array, window: int) -> _BenchmarkIndex:
    words = TokenizedTexts(pc.ascii_lower(texts), ALPHANUMERIC)
    hashes = words.hashes()
    tokens = words.spelled(np.arange(len(hashes)))
    token_ids, _ = numbered(tokens)
    item_ids = pc.unique(ids.drop_null()).sort()
    item_indices = pc.index_in(ids, item_ids).fill_null(-1).to_numpy()

    lengths = np.minimum(words.counts, window)
    patterns = []
    pattern_item_pairs = [np.empty(0, np.int64)]
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows, starts = words.windows(length)
        rows, starts = rows[lengths[rows] == length], starts[lengths[rows] == length]
        # Deduplicate identical n-grams into one pattern, even when several items share them.
        ngram_ids = np.zeros(len(starts), np.int64)
        for offset in range(length):
            ngram_ids = numbered(ngram_ids << 32 | token_ids[starts + offset])[
                0
            ].astype(np.int64)
        unique_starts = starts[np.unique(ngram_ids, return_index=True)[1]]
        patterns.append(tuple(compile_patterns(hashes, unique_starts, length)))
        pattern_item_pairs.append(
            (unique_starts[ngram_ids] << 32 | item_indices[rows])[
                item_indices[rows] >= 0
            ]
        )
    pattern_starts, pattern_items = np.divmod(
        np.unique(np.concatenate(pattern_item_pairs)), 1 << 32
    )
    return _BenchmarkIndex(
        tokens,
        patterns,
        group_values_by_row(pa.array(pattern_items), pattern_starts, len(hashes)),
        item_ids,
    )


def _with_index_matches(
    documents: DataFrame, index: Broadcast, text_column: str
) -> DataFrame:
    schema = "n_words bigint, hit_words array<int>, item_ids array<string>"
    return with_batch_columns(
        documents,
        lambda texts: _search_batch(texts, _BenchmarkIndex(*index.value)),
        schema,
        text_or_empty(text_column),
    )


def _search_batch(texts: pa.Array, index: _BenchmarkIndex) -> dict:
    words = TokenizedTexts(pc.ascii_lower(texts), ALPHANUMERIC)
    hashes = words.hashes()

    def get_row_indices(word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(words.bounds, word_indices, "right") - 1

    is_hit = np.zeros(len(hashes), bool)
    row_item_pairs = [np.empty(0, np.int64)]
    for patterns in map(CompiledPatterns._make, index.patterns):
        match_starts, pattern_starts = search(words, hashes, patterns, index.spellings)
        is_hit[match_starts[:, None] + np.arange(patterns.length)] = True
        rows, pattern_starts = np.divmod(
            np.unique(get_row_indices(match_starts) << 32 | pattern_starts), 1 << 32
        )
        item_lists = index.owners.take(pattern_starts)
        row_item_pairs.append(
            rows[expand_run_lengths(item_lists.value_lengths().to_numpy())[0]] << 32
            | item_lists.flatten().to_numpy()
        )

    hits, (rows, item_indices) = np.flatnonzero(is_hit), np.divmod(
        np.unique(np.concatenate(row_item_pairs)), 1 << 32
    )
    hit_rows = get_row_indices(hits)
    return {
        "n_words": words.counts,
        "hit_words": group_values_by_row(
            pa.array(hits - words.bounds[hit_rows], pa.int32()), hit_rows, len(texts)
        ),
        "item_ids": group_values_by_row(
            index.item_ids.take(item_indices), rows, len(texts)
        ),
    }
