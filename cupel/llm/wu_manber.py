"""Wu-Manber multi-pattern search over word sequences ("A fast algorithm for multi-pattern searching", 1994).

Each word is one symbol. A batch of texts is split into lanes, whose cursors advance together in vectorized steps.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cupel.llm.words import GOLDEN_GAMMA, TokenizedTexts

LANE_WORDS = 128
_SLOTS_PER_BLOCK = 16


class CompiledPatterns(NamedTuple):
    """Search tables for patterns of ``length`` words, starting at the offsets ``firsts`` in a shared word list.

    ``shifts`` maps the hash of the block ending at the cursor to the distance that is safe to skip.
    ``keys`` is sorted and aligned with ``firsts``. Each key packs the hashes of a pattern's last block and its prefix.
    """

    length: int
    shifts: np.ndarray
    keys: np.ndarray
    firsts: np.ndarray


def compile_patterns(
    hashes: np.ndarray, starts: np.ndarray, length: int
) -> CompiledPatterns:
    """Build the search tables for the patterns at the offsets ``starts`` in the word ``hashes``."""
    max_shift = length - _get_block_size(length) + 1
    ends = starts + length - 1
    num_slots = (
        1 << (_SLOTS_PER_BLOCK * min(len(hashes), len(starts) * max_shift)).bit_length()
    )
    shifts = np.full(num_slots, min(max_shift, 255), np.uint8)
    for shift in reversed(range(min(max_shift, 255))):
        shifts[_compute_slots(hashes, ends - shift, length, num_slots)] = shift
    keys = _compute_pattern_keys(hashes, ends, length)
    order = np.argsort(keys)
    return CompiledPatterns(length, shifts, keys[order], starts[order])


def search(
    words: TokenizedTexts,
    hashes: np.ndarray,
    patterns: CompiledPatterns,
    pattern_words: pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of every match in ``words`` and in ``pattern_words``. Matches never span texts."""
    ends = _find_candidate_ends(hashes, patterns)
    starts = ends - patterns.length + 1
    within_text = (
        starts >= words.bounds[np.searchsorted(words.bounds, ends, "right") - 1]
    )
    starts = starts[within_text]
    keys = _compute_pattern_keys(hashes, ends[within_text], patterns.length)

    matches = [np.empty((2, 0), np.int64)]
    entry, bucket_end = (
        np.searchsorted(patterns.keys, keys, side) for side in ("left", "right")
    )
    while (pending := entry < bucket_end).any():
        starts = starts[pending]
        entry = entry[pending]
        bucket_end = bucket_end[pending]
        pairs = np.stack([starts, patterns.firsts[entry]])
        for offset in range(patterns.length):
            pairs = pairs[
                :,
                pc.equal(
                    words.spelled(pairs[0] + offset),
                    pattern_words.take(pairs[1] + offset),
                ).to_numpy(False),
            ]
        matches.append(pairs)
        entry = entry + 1
    return tuple(np.hstack(matches))


def _find_candidate_ends(hashes: np.ndarray, patterns: CompiledPatterns) -> np.ndarray:
    """Return the word offsets where the shift is zero. Most other offsets are skipped without a lookup."""
    cursors = np.arange(patterns.length - 1, len(hashes), LANE_WORDS)
    lane_ends = np.minimum(cursors + LANE_WORDS, len(hashes))
    candidates = [cursors[:0]]
    while len(cursors):
        shifts = patterns.shifts[
            _compute_slots(hashes, cursors, patterns.length, len(patterns.shifts))
        ]
        candidates.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        cursors, lane_ends = (
            cursors[cursors < lane_ends],
            lane_ends[cursors < lane_ends],
        )
    return np.concatenate(candidates)


def _get_block_size(length: int) -> int:
    return min((length + 1) // 2, 3)


def _hash_suffix(hashes: np.ndarray, ends: np.ndarray, num_words: int) -> np.ndarray:
    """Compute a 32-bit hash of the ``num_words`` words ending at each offset in ``ends``, inclusive."""
    combined = np.zeros(len(ends), np.uint64)
    for offset in range(num_words):
        combined = (combined + hashes[ends - offset]) * GOLDEN_GAMMA
    return combined >> 32


def _compute_slots(
    hashes: np.ndarray, ends: np.ndarray, length: int, num_slots: int
) -> np.ndarray:
    return (_hash_suffix(hashes, ends, _get_block_size(length)) & num_slots - 1).view(
        np.int64
    )


def _compute_pattern_keys(
    hashes: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    block_size = _get_block_size(length)
    return _hash_suffix(hashes, ends, block_size) << 32 | _hash_suffix(
        hashes, ends - block_size, length - block_size
    )
