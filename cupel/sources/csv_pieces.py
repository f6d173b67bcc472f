"""Divide CSV files into chunks of raw bytes, aligned to record boundaries.

A small file is a single chunk. A large file is read as input splits, in two passes. The first pass summarizes
each split for both possible starting states, inside or outside quotes. Chaining these few summaries resolves
the actual states, and the second pass chunks each split locally. Only records that span a split boundary
are shuffled.

The first pass is skipped for files that Spark doesn't split because they are compressed or small enough.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cupel.errors import CupelError
from cupel.functions.csv_records import BYTE_ORDER_MARK, ends_inside_quotes
from cupel.session import get_conf_bytes
from cupel.sources import storage
from cupel.sources.lines import HAS_COMPRESSED_EXTENSION

# A chunk ends at the first record boundary past this size. Files of up to twice this size are read whole.
CHUNK_BYTES = 16 << 20

# A longer record is assumed to contain an unclosed quote. It is ingested unchanged but rejected when parsed.
MAX_RECORD_BYTES = 64 << 20

# Magic bytes of gzip, bzip2, Zstandard, zlib and Hadoop's block compression formats.
_COMPRESSION_MAGIC_BYTES = (b"\x1f\x8b", b"BZh", b"\x28\xb5\x2f", b"\x78\x9c", b"\x00")

_SUMMARY_SCHEMA = "file bigint, split bigint, size bigint, exits_inside array<boolean>, last_ends array<bigint>, header binary"
_CHUNK_SCHEMA = "path string, start bigint, header binary, content binary"
_FRAGMENT_SCHEMA = f"{_CHUNK_SCHEMA}, record_start bigint"

# Identifies each line's source file without carrying the full path.
_FILE_ID_EXPR = "xxhash64(_metadata.file_path)"


class _FileInfo(NamedTuple):
    """A file to chunk: its path, the byte order mark that Spark skips, and its length (None if compressed)."""

    path: str
    mark: bytes
    length: int | None


class _Split(NamedTuple):
    """The byte range of a split's lines, and the start offsets of any records that span its two boundaries."""

    path: str
    header: bytes
    start: int
    size: int
    continues: int | None
    leaves_open: int | None
    prefix: bytes


@dataclass(frozen=True)
class CsvFiles:
    """A point-in-time file listing. ``listing`` holds each file's ``path``, ``length`` and ``modificationTime``."""

    listing: DataFrame

    @classmethod
    def below(cls, spark: SparkSession, paths: Sequence[str]) -> "CsvFiles":
        """Recursively list all files at or under ``paths``, regardless of extension."""
        return cls(
            spark.read.load(
                [storage.literal(path) for path in paths],
                "binaryFile",
                recursiveFileLookup=True,
            )
        )

    def only(self, paths: Sequence[str]) -> "CsvFiles":
        """Filter the listing to the given ``paths``."""
        uris = [storage.as_uri(self.listing.sparkSession, path) for path in paths]
        return replace(
            self, listing=self.listing.where(F.col("_metadata.file_path").isin(uris))
        )

    def pieces(self) -> DataFrame:
        """Return each chunk's ``path``, ``start`` offset and ``content``, plus the ``header`` if the chunk lacks it.

        A file is decompressed only if both its extension and its magic bytes indicate compression.
        """
        spark = self.listing.sparkSession
        split_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
        piece_bytes = min(split_bytes // 8, CHUNK_BYTES)
        is_large_or_compressed = (
            f"(_metadata.file_size > {2 * piece_bytes} OR {HAS_COMPRESSED_EXTENSION})"
        )
        candidates = (
            self.listing.where(is_large_or_compressed)
            .selectExpr(_FILE_ID_EXPR, "path", "length", HAS_COMPRESSED_EXTENSION)
            .collect()
        )

        chunks_df = _whole_file_chunks(
            self.listing.where(f"NOT {is_large_or_compressed}")
        )
        misnamed_paths = []
        # Scan files larger than one split separately, so they don't force a second pass over the others.
        oversized_files, large_files = {}, {}
        for file_id, path, length, has_compressed_extension in candidates:
            first_bytes = storage.read_first_bytes(spark, path, 3)
            if has_compressed_extension and not first_bytes.startswith(
                _COMPRESSION_MAGIC_BYTES
            ):
                misnamed_paths.append(path)
            else:
                bom = first_bytes * (first_bytes == BYTE_ORDER_MARK.encode())
                group = (
                    oversized_files
                    if length > split_bytes and not has_compressed_extension
                    else large_files
                )
                group[file_id] = _FileInfo(
                    path, bom, None if has_compressed_extension else length
                )
        if misnamed_paths:
            chunks_df = chunks_df.union(
                _whole_file_chunks(self.only(misnamed_paths).listing)
            )
        for files in filter(None, (oversized_files, large_files)):
            chunks_df = chunks_df.union(_chunk_large_files(spark, files, piece_bytes))
        return chunks_df


def _whole_file_chunks(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "path",
        "0L AS start",
        "X'' AS header",
        "substring(content, 1, int(length)) AS content",
    )


def _chunk_large_files(
    spark: SparkSession, files: dict[int, _FileInfo], piece_bytes: int
) -> DataFrame:
    """Chunk the large ``files``, which are keyed by ``_FILE_ID_EXPR``."""
    scan_df = spark.read.text(
        [storage.literal(info.path) for info in files.values()], lineSep="\n"
    )
    lines_df = scan_df.select(
        F.expr(_FILE_ID_EXPR).alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        (F.octet_length("value") + 1).alias("size"),
        ends_inside_quotes(F.col("value"), starts_inside=False).alias("opens"),
        ends_inside_quotes(F.col("value"), starts_inside=True).alias("stays_open"),
        F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("line"),
    )
    if _split_count(scan_df) == len(files):
        files_broadcast = spark.sparkContext.broadcast(
            {file_id: tuple(info) for file_id, info in files.items()}
        )
        return lines_df.mapInArrow(
            partial(_chunk_unsplit_files, files_broadcast, piece_bytes), _CHUNK_SCHEMA
        )

    summary_input_df = lines_df.withColumn(
        "line", F.when(F.col("split") == 0, F.col("line"))
    )
    summaries = summary_input_df.mapInArrow(
        _summarize_splits, _SUMMARY_SCHEMA
    ).collect()
    splits = _chained(summaries, files)

    # One entry per split, like the split list that Spark itself keeps for the scan.
    splits_broadcast = spark.sparkContext.broadcast(
        {key: tuple(split) for key, split in splits.items()}
    )
    chunk_fn = partial(_chunk_splits, splits_broadcast, piece_bytes)
    complete_df = (
        lines_df.mapInArrow(chunk_fn, _FRAGMENT_SCHEMA)
        .where("record_start IS NULL")
        .drop("record_start")
    )
    fragment_split_starts = {
        start
        for (_, start), split in splits.items()
        if (split.continues, split.leaves_open) != (None, None)
    }
    if not fragment_split_starts:
        return complete_df
    fragments_df = (
        lines_df.where(F.col("split").isin(fragment_split_starts))
        .mapInArrow(chunk_fn, _FRAGMENT_SCHEMA)
        .where("record_start IS NOT NULL")
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("start", "content")))[
        "content"
    ]
    segment_index = F.expr(f"(start - record_start) DIV {MAX_RECORD_BYTES}")
    reassembled_df = fragments_df.groupBy("path", "record_start", segment_index).agg(
        F.min("start").alias("start"),
        F.min_by("header", "start").alias("header"),
        F.aggregate(
            sorted_fragments, F.lit(b""), lambda acc, fragment: F.concat(acc, fragment)
        ).alias("content"),
    )
    return complete_df.union(reassembled_df.select(*complete_df.columns))


def _split_count(scan_df: DataFrame) -> int:
    """Count the input splits of a file scan from its query plan, without reading any data."""
    return sum(
        len(partition.files())
        for partition in scan_df._jdf.queryExecution().toRdd().partitions()
    )


def _chained(
    summaries: list[Row], files: dict[int, _FileInfo]
) -> dict[tuple[int, int], _Split]:
    splits = {}
    for file_id, file_summaries in groupby(
        sorted(summaries, key=itemgetter(0, 1)), attrgetter("file")
    ):
        (path, bom, length), header, open_record_start = files[file_id], None, None
        start = len(bom)
        for summary in file_summaries:
            if (header := header or summary.header) is None:
                raise CupelError(
                    f"the header of {path} doesn't end within its first split"
                )
            in_quotes = open_record_start is not None
            continued_record_start = open_record_start
            if summary.last_ends[in_quotes] or not in_quotes:
                open_record_start = (
                    start + summary.last_ends[in_quotes]
                    if summary.exits_inside[in_quotes]
                    else None
                )
            bounds = start, summary.size, continued_record_start, open_record_start
            splits[file_id, summary.split] = _Split(
                path, header, *bounds, prefix=bom * (summary.split == 0)
            )
            start += summary.size
        if length is not None and start - length not in (0, 1):
            raise CupelError(f"{path} changed while it was being read")
    return splits


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], Iterator[pa.RecordBatch]]]:
    def slice_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_ids = batch["file"].to_numpy()
            split_starts = batch["split"].to_numpy()
            boundaries = (
                np.flatnonzero(
                    (file_ids[1:] != file_ids[:-1])
                    | (split_starts[1:] != split_starts[:-1])
                )
                + 1
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
                if end > start
            )

    return groupby(
        slice_batches(),
        lambda batch: (batch["file"][0].as_py(), batch["split"][0].as_py()),
    )


def _find_record_ends(
    lines: pa.RecordBatch, in_quotes: bool
) -> tuple[np.ndarray, bool]:
    """Return the byte offset of each record end in ``lines``, and whether the last line ends inside quotes.

    Each line either sets the quote state unconditionally, preserves it, or toggles it.
    """
    opens, stays_open = (
        np.append(in_quotes, lines[name].to_numpy(False))
        for name in ("opens", "stays_open")
    )
    last_set_index = np.maximum.accumulate(
        np.arange(len(opens)) * (opens == stays_open)
    )
    toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
    quote_states = (
        opens[last_set_index] ^ toggle_parity ^ toggle_parity[last_set_index]
    )[1:]
    return np.cumsum(lines["size"].to_numpy(), dtype=np.int64)[~quote_states], bool(
        quote_states[-1]
    )


def _concat_lines(lines: pa.RecordBatch) -> bytes:
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(lines)], lines["line"]), b""
    )[0].as_py()


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file_id, split_start), line_batches in _group_by_split(batches):
        size = 0
        quote_states = [False, True]
        last_ends = [0, 0]
        header_buffer = b""
        header = None
        for lines in line_batches:
            for initial_state in (0, 1):
                record_ends, quote_states[initial_state] = _find_record_ends(
                    lines, quote_states[initial_state]
                )
                last_ends[initial_state] = (
                    size + int(record_ends[-1])
                    if len(record_ends)
                    else last_ends[initial_state]
                )
                if initial_state == 0 and split_start == 0 and header is None:
                    header_buffer += _concat_lines(lines)
                    header = (
                        header_buffer[: size + record_ends[0]]
                        if len(record_ends)
                        else None
                    )
            size += pc.sum(lines["size"]).as_py()
        summary = {
            "file": [file_id],
            "split": [split_start],
            "size": [size],
            "exits_inside": [quote_states],
            "last_ends": [last_ends],
        }
        yield pa.record_batch(summary | {"header": pa.array([header], pa.binary())})


def _chunk_splits(
    splits: Broadcast, piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for key, line_batches in _group_by_split(batches):
        split = _Split(*splits.value[key]) if key in splits.value else None
        size = 0
        for start, content, record_start in (
            _chunk_split(split, line_batches, piece_bytes) if split else ()
        ):
            header = split.header if start else b""
            chunk = {
                "path": [split.path],
                "start": [start],
                "header": [header],
                "content": [content],
            }
            yield pa.record_batch(
                chunk | {"record_start": pa.array([record_start], pa.int64())}
            )
            size += len(content)
        if not split or size != len(split.prefix) + split.size:
            raise CupelError(
                "a file or its splits changed between two readings; set spark.sql.files.minPartitionNum"
            )


def _chunk_unsplit_files(
    files: Broadcast, piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (file_id, split_start), line_batches in _group_by_split(batches):
        path, bom, length = files.value[file_id]
        header, line_batches = _peek_header(path, line_batches)
        whole_file_split = _Split(
            path,
            header,
            start=len(bom),
            size=0,
            continues=None,
            leaves_open=None,
            prefix=bom,
        )
        size = 0
        for start, content, _ in _chunk_split(
            whole_file_split, line_batches, piece_bytes
        ):
            chunk = {
                "path": [path],
                "start": [start],
                "header": [header if start else b""],
                "content": [content],
            }
            yield pa.record_batch(chunk)
            size += len(content)
        if split_start or (length is not None and size - length not in (0, 1)):
            raise CupelError(
                f"{path} or its splits changed since it was listed; set spark.sql.files.minPartitionNum"
            )


def _peek_header(
    path: str, line_batches: Iterator[pa.RecordBatch]
) -> tuple[bytes, Iterator[pa.RecordBatch]]:
    """Return a file's first record and an iterator over all its ``line_batches``, including those already consumed."""
    consumed, in_quotes = [], False
    for lines in line_batches:
        record_ends, in_quotes = _find_record_ends(lines, in_quotes)
        if len(record_ends):
            return b"".join(map(_concat_lines, consumed)) + _concat_lines(lines)[
                : record_ends[0]
            ], chain(consumed, [lines], line_batches)
        consumed.append(lines)
    raise CupelError(f"the header of {path} doesn't end within its first split")


def _chunk_split(
    split: _Split, line_batches: Iterator[pa.RecordBatch], piece_bytes: int
) -> Iterator[tuple]:
    """Yield a split's chunks as ``(start, content, record_start)``. Only record fragments have a ``record_start``."""
    start, buffer, continued_record_start = (
        split.start - len(split.prefix),
        bytearray(split.prefix),
        split.continues,
    )
    in_quotes, record_ends = continued_record_start is not None, np.empty(0, np.int64)

    def pop_chunk(size: int, record_start: int | None) -> tuple[int, bytes, int | None]:
        nonlocal start, record_ends
        chunk = start, bytes(buffer[:size]), record_start
        del buffer[:size]
        start, record_ends = start + int(size), record_ends[record_ends > size] - size
        return chunk

    for lines in line_batches:
        batch_record_ends, in_quotes = _find_record_ends(lines, in_quotes)
        record_ends = np.append(record_ends, batch_record_ends + len(buffer))
        buffer += _concat_lines(lines)
        if continued_record_start is not None and len(record_ends):
            yield pop_chunk(record_ends[0], continued_record_start)
            continued_record_start = None
        while len(record_ends) and record_ends[-1] >= piece_bytes:
            yield pop_chunk(
                record_ends[np.searchsorted(record_ends, piece_bytes)], None
            )
    if len(record_ends):
        yield pop_chunk(record_ends[-1], None)
    if buffer:
        yield pop_chunk(len(buffer), split.leaves_open)
