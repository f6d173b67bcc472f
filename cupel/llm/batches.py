"""Running array code over texts inside tasks, a bounded block at a time."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.llm.columns import with_struct_fields

# Working arrays for this much text stay in the processor's cache. A longer text is a block of its own.
MAX_BATCH_BYTES = 512 << 10
MAX_BATCH_ROWS = 256


def iter_batch_slices(
    texts: pa.Array, max_bytes: int = MAX_BATCH_BYTES, max_rows: int = MAX_BATCH_ROWS
) -> Iterator[slice]:
    """Consecutive slices that cover ``texts``, none of which may be null. Texts may also be lists of tokens."""
    sizes = (
        texts.value_lengths()
        if isinstance(texts, pa.ListArray)
        else pc.binary_length(texts)
    )
    ends = sizes_to_offsets(sizes.to_numpy())
    first = 0
    while first < len(texts):
        fitting = int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1
        last = min(max(fitting, first + 1), first + max_rows)
        yield slice(first, last)
        first = last


def with_batch_columns(
    rows: DataFrame,
    compute: Callable[..., Mapping],
    schema: str,
    text: Column,
    *others: Column,
    **limits: int,
) -> DataFrame:
    """``rows`` with the columns of ``schema``, which ``compute(texts, *others)`` gives by name for each block.

    Only the named inputs reach Python, and nothing is shuffled. ``limits`` are those of ``blocks``.
    """
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def in_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_batch_slices(batch.field(0), **limits):
                yield pa.record_batch(
                    compute(*batch[block].flatten()), schema=arrow_schema
                ).to_struct_array()

    # Otherwise a filter on the result is pushed below it, and the work is done twice.
    function = F.arrow_udf(in_blocks, struct).asNondeterministic()
    inputs = F.struct(
        *(column.alias(f"input_{at}") for at, column in enumerate((text, *others)))
    )
    return with_struct_fields(rows, function(inputs))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of ``sizes`` starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_lengths(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive runs of ``sizes``: its run, and its place in that run."""
    runs = np.repeat(np.arange(len(sizes)), sizes)
    return runs, np.arange(len(runs)) - sizes_to_offsets(sizes)[runs]


def group_values_by_row(
    values: pa.Array, rows: np.ndarray, row_count: int
) -> pa.ListArray:
    """One list per row from ``values``, whose ``rows`` ascend."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32), values
    )


def pack_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all ``texts`` in a row, and the bounds of each text in them."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def split_bytes(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """The stretches of ``data`` between neighbouring ``bounds``, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def numbered(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each value's number among the distinct values, and those in the order of their first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary
