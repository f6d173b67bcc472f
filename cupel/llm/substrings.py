"""Cross-document substring deduplication using Rabin-Karp hashes of sliding word windows."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.llm.batches import (
    with_batch_columns,
    iter_batch_slices,
    sizes_to_offsets,
    split_bytes,
    group_values_by_row,
    numbered,
)
from cupel.llm.columns import text_or_empty, make_temp_column_name
from cupel.llm.words import (
    TokenizedTexts,
    merge_word_intervals,
    mix64,
    compute_rolling_hashes,
    salt_hashes,
)

WINDOW_WORDS = 13

# Bytes of text that a task deduplicates locally (a map-side combine) before the shuffle.
COMBINED_BYTES = 4 << 20

# Base of a second, independent hash that assigns each window to a partition.
_PARTITION_HASH_BASE = 0xD6E8FEB86659FD93

_PACKED_WINDOWS_SCHEMA = (
    "partition int, is_repeat boolean, hash array<bigint>, holder array<bigint>"
)
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, kept_text string"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, and windows are matched against the original
    input. Adds ``n_words``, ``n_removed``, the maximal ``removed`` intervals (zero-based word indices,
    end exclusive) and ``kept_text``, which preserves the spacing of the remaining words.

    Two windows match if they share a 64-bit hash and a partition, which is assigned by a second hash.
    The false positive rate therefore depends on the partition size rather than the corpus size.

    Null text is treated as empty, and texts shorter than a window are unchanged. Rows with the same integer
    id are not deduplicated against each other, and rows with a null id are kept but excluded from matching.
    Existing output columns are overwritten, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    doc_id = F.col(id_column).cast("bigint")
    text = text_or_empty(text_column)
    join_key = make_temp_column_name("holder")
    hashes_column = make_temp_column_name("hashes")
    repeats = _find_duplicate_windows(
        documents.select(doc_id.alias("holder"), text.alias("text")), window
    )
    # Each collected list is bounded by the length of its document.
    hashes_df = (
        repeats.groupBy("holder")
        .agg(F.collect_list("hash"))
        .toDF(join_key, hashes_column)
    )
    joined_df = documents.join(hashes_df, doc_id == F.col(join_key), "left")
    return with_batch_columns(
        joined_df,
        partial(_remove_duplicate_spans, window=window),
        _RESULT_SCHEMA,
        text,
        F.col(hashes_column),
    ).drop(join_key, hashes_column)


def _find_duplicate_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return each window's ``hash`` with the id (``holder``) of every document containing it, except the smallest."""
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                batch["text"], COMBINED_BYTES, batch.num_rows
            ):
                yield from _pack_windows_by_partition(
                    batch["holder"][batch_slice].to_numpy(),
                    batch["text"][batch_slice],
                    window,
                    num_partitions,
                )

    # Shuffle windows as arrays, which take half the space of rows, and explode them after the shuffle.
    packed_df = (
        texts.where("holder IS NOT NULL")
        .mapInArrow(pack_windows, _PACKED_WINDOWS_SCHEMA)
        .repartitionById(num_partitions, "partition")
    )
    windows_df = packed_df.select(
        "partition", "is_repeat", F.inline(F.arrays_zip("hash", "holder"))
    )
    with_first_id_df = windows_df.withColumn(
        "first_holder", F.min("holder").over(Window.partitionBy("hash", "partition"))
    )
    return with_first_id_df.where("is_repeat OR holder > first_holder").select(
        "holder", "hash"
    )


def _pack_windows_by_partition(
    doc_ids: np.ndarray, texts: pa.Array, window: int, num_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Emit each distinct window in a batch once, with its partition and its smallest document id in the batch.

    Occurrences in other documents are known duplicates and are partitioned by document id to avoid skew. A passage
    shared by a third of the corpus then loads a partition no more than any other passage present in every batch.
    """
    words = TokenizedTexts(texts)
    word_hashes, (rows, starts) = words.hashes(), words.windows(window)
    window_ids, distinct_hashes = numbered(
        compute_rolling_hashes(word_hashes, starts, window)
    )
    hashes = distinct_hashes.to_numpy()
    window_doc_ids = doc_ids[rows]

    first_doc_ids = np.full(len(hashes), np.iinfo(np.int64).max)
    partition_hashes = np.empty_like(hashes)
    np.minimum.at(first_doc_ids, window_ids, window_doc_ids)
    partition_hashes[window_ids] = compute_rolling_hashes(
        word_hashes, starts, window, _PARTITION_HASH_BASE
    )
    yield _build_packed_batch(
        mix64(partition_hashes) % num_partitions, False, hashes, first_doc_ids
    )

    is_duplicate = window_doc_ids > first_doc_ids[window_ids]
    repeats = np.unique(rows[is_duplicate] << 32 | window_ids[is_duplicate])
    duplicate_doc_ids = doc_ids[repeats >> 32]
    yield _build_packed_batch(
        mix64(duplicate_doc_ids.view(np.uint64)) % num_partitions,
        True,
        hashes[repeats & 0xFFFFFFFF],
        duplicate_doc_ids,
    )


def _build_packed_batch(
    partition_ids: np.ndarray, is_repeat: bool, hashes: np.ndarray, doc_ids: np.ndarray
) -> pa.RecordBatch:
    order = pc.sort_indices(pa.array(partition_ids)).to_numpy()
    sizes = np.bincount(partition_ids.view(np.int64))
    nonempty_partitions = np.flatnonzero(sizes)
    offsets = sizes_to_offsets(sizes[nonempty_partitions]).astype(np.int32)
    return pa.record_batch(
        {
            "partition": nonempty_partitions.astype(np.int32),
            "is_repeat": np.full(len(nonempty_partitions), is_repeat),
            "hash": pa.ListArray.from_arrays(offsets, hashes.view(np.int64)[order]),
            "holder": pa.ListArray.from_arrays(offsets, doc_ids[order]),
        }
    )


def _remove_duplicate_spans(
    texts: pa.Array, repeats: pa.ListArray, window: int
) -> dict:
    """Find each text's windows whose hashes are in ``repeats``, merge them into intervals, and remove them."""
    words = TokenizedTexts(texts)
    rows, starts = words.windows(window)
    duplicate_keys = salt_hashes(
        repeats.flatten().to_numpy().view(np.uint64),
        pc.list_parent_indices(repeats).to_numpy(),
    )
    window_keys = salt_hashes(
        compute_rolling_hashes(words.hashes(), starts, window), rows
    )
    is_duplicate = pc.is_in(window_keys, pa.array(duplicate_keys)).to_numpy(
        zero_copy_only=False
    )
    starts, ends, rows = merge_word_intervals(
        starts[is_duplicate], starts[is_duplicate] + window, rows[is_duplicate]
    )

    # A removed interval includes its trailing whitespace, but not the separator byte appended to every text.
    text_ends = words.text_bounds[1:] - 1
    gap_starts = words.starts[starts]
    gap_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[rows]
    )
    split_offsets = np.sort(
        np.concatenate([words.text_bounds[:-1], gap_starts, gap_ends, text_ends])
    )
    kept_segments = split_bytes(words.data, split_offsets)[::2].cast(pa.binary())
    segments_by_row = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(rows, minlength=len(texts)) + 1), kept_segments
    )

    intervals = pa.StructArray.from_arrays(
        [starts - words.bounds[rows], ends - words.bounds[rows]], ["start", "end"]
    )
    return {
        "n_words": words.counts,
        "n_removed": np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
        "removed": group_values_by_row(intervals, rows, len(texts)),
        "kept_text": pc.binary_join(segments_by_row, b"").view(pa.string()),
    }
