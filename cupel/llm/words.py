"""Vectorized word tokenization, word hashing and n-gram hashing for batches of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cupel.llm.batches import (
    sizes_to_offsets,
    split_bytes,
    pack_text_bytes,
    expand_run_lengths,
)

# Lookup tables marking which UTF-8 bytes are part of a word.
NOT_WHITE_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# 2**64 divided by the golden ratio: an odd constant whose multiples are evenly distributed.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit ``values``."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Rehash each of ``hashes`` with its integer salt."""
    return mix64(hashes + (salts.astype(np.uint64) + 1) * GOLDEN_GAMMA)


class TokenizedTexts:
    """A batch of texts split into words, indexed batch-wide. Text ``n`` has words ``bounds[n]:bounds[n + 1]``."""

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE):
        # Append a space to each text so that its last word doesn't merge with the next text.
        self.data, self.text_bounds = pack_text_bytes(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at ``word_indices``."""
        return split_bytes(self.data, np.append(self._edges, len(self.data))).take(
            2 * word_indices
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        lengths = self.ends - self.starts
        hashes = salt_hashes(
            mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]),
            lengths,
        )
        if len(long_words := np.flatnonzero(lengths > 8)):
            extra_chunk_counts = (lengths[long_words] - 1) // 8
            word_indices, chunk_indices = expand_run_lengths(extra_chunk_counts)
            offsets = self.starts[long_words][word_indices] + 8 * (chunk_indices + 1)
            chunk_hashes = salt_hashes(
                mix64(
                    chunks[offsets]
                    & _LOW_BYTE_MASKS[
                        np.minimum(self.ends[long_words][word_indices] - offsets, 8)
                    ]
                ),
                chunk_indices,
            )
            hashes[long_words] = mix64(hashes[long_words]) + np.add.reduceat(
                chunk_hashes, sizes_to_offsets(extra_chunk_counts)[:-1]
            )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and first word index of every sliding window of ``length`` words within a text."""
        rows, positions = expand_run_lengths(np.maximum(self.counts - length + 1, 0))
        return rows, self.bounds[rows] + positions


def compute_rolling_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    length: int | np.ndarray,
    base: int = GOLDEN_GAMMA,
) -> np.ndarray:
    """Compute Rabin-Karp hashes of the ``length``-word windows at ``starts``: polynomials in an odd ``base``, mod 2**64.

    Each hash is derived from the difference of two prefix sums, so its cost is independent of the window length.
    """
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes) + 1, factor, np.uint64))
        for factor in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * inverse_powers[:-1], out=prefix_sums[1:])
    ends = starts + length
    return (prefix_sums[ends] - prefix_sums[starts]) * powers[ends]


def merge_word_intervals(
    starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping word intervals within a text. ``starts`` must be sorted; ``ends`` are exclusive."""
    max_ends = np.maximum.accumulate(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    return (
        starts[is_new_interval],
        max_ends[np.roll(is_new_interval, -1)],
        rows[is_new_interval],
    )
