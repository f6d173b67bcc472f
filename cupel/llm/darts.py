"""DartMinHash: signatures whose coordinates match with probability equal to the weighted Jaccard similarity.

Each element has a weight-rank plane, on which hashing generates the same pseudorandom points (darts)
for every document, one per unit area on average. A dart hits a document if its weight is below the
element's weight in that document. Each dart maps to one coordinate, which keeps the minimum-rank hit.
(Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020.)
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from cupel.llm.batches import expand_run_lengths
from cupel.llm.words import GOLDEN_GAMMA, mix64, salt_hashes

# A cell gets one dart per threshold that its hash meets or exceeds, so dart counts are Poisson with mean 1.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]) * 2.0**64
).astype(np.uint64)


class WeightedSets(NamedTuple):
    """Sparse vectors. Each entry has a row index, a 64-bit element hash and a positive weight."""

    rows: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def only(self, mask: np.ndarray) -> "WeightedSets":
        """Filter the entries by the boolean ``mask``."""
        return self if mask.all() else WeightedSets(*(column[mask] for column in self))


def compute_dart_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return the minimum rank of any hit for each row and coordinate. The rank also identifies the dart.

    Row indices must start at 0, and no row may be empty. Only ranks below a limit are searched. The limit
    is chosen so that nearly every row fills all coordinates, and is doubled for the rows that do not.
    """
    rank_limits = (
        num_hashes * (math.log(num_hashes) + 3) / np.bincount(sets.rows, sets.weights)
    )
    min_ranks = np.full((len(rank_limits), num_hashes), np.inf)
    while len(sets.rows):
        _throw_darts(sets, rank_limits, min_ranks)
        sets = sets.only((min_ranks.max(axis=1) > rank_limits)[sets.rows])
        rank_limits = 2 * rank_limits
    return min_ranks


def _throw_darts(
    sets: WeightedSets, rank_limits: np.ndarray, min_ranks: np.ndarray
) -> None:
    """Update ``min_ranks`` from each region the entries overlap. Regions double in size along both axes, so there are few."""
    for weight_level in count():
        sets = active_sets = sets.only(sets.weights > 2**weight_level - 1)
        if not len(sets.rows):
            return
        for rank_level in count():
            active_sets = active_sets.only(
                rank_limits[active_sets.rows] > 2**rank_level - 1
            )
            if not len(active_sets.rows):
                break
            _throw_into_region(
                active_sets,
                rank_limits[active_sets.rows],
                weight_level,
                rank_level,
                min_ranks,
            )


def _throw_into_region(
    sets: WeightedSets,
    rank_limits: np.ndarray,
    weight_level: int,
    rank_level: int,
    min_ranks: np.ndarray,
) -> None:
    """Update ``min_ranks`` from one region, a grid of unit-area cells scanned in strips up to each entry's rank limit."""
    width, height = 2**weight_level, 2**rank_level
    strip_height = height / width
    num_hashes = min_ranks.shape[1]
    entry, strip = expand_run_lengths(
        np.minimum(np.ceil((rank_limits - (height - 1)) / strip_height), width).astype(
            np.int64
        )
    )
    seeds = salt_hashes(
        sets.elements[entry], strip << 12 | weight_level << 6 | rank_level
    )
    base_ranks = (height - 1) + strip * strip_height
    row_offsets = sets.rows[entry] * num_hashes
    covered_cells = (sets.weights[entry] - (width - 1)) * strip_height
    num_columns = min(math.ceil(covered_cells.max()), height)

    cell_hashes = mix64(
        np.arange(num_columns, dtype=np.uint64)[:, None] * GOLDEN_GAMMA + seeds
    ).reshape(-1)
    cell_indices = np.arange(len(cell_hashes))
    for dart_number, threshold in enumerate(_POISSON_CDF_THRESHOLDS, 1):
        if not len(active_cells := np.flatnonzero(cell_hashes >= threshold)):
            break
        cell_hashes = cell_hashes[active_cells]
        cell_indices = cell_indices[active_cells]
        dart_hashes = mix64(cell_hashes + dart_number)
        column = cell_indices // len(seeds)
        strip_indices = cell_indices - column * len(seeds)
        ranks = base_ranks[strip_indices] + (dart_hashes >> 20).view(np.int64) * (
            strip_height / 2**44
        )
        if covered_cells.min() < num_columns:
            ranks[
                column + mix64(dart_hashes) / 2**64 >= covered_cells[strip_indices]
            ] = np.inf
        coordinate = (dart_hashes.view(np.int64) & 0xFFFFF) * num_hashes >> 20
        np.minimum.at(
            min_ranks.reshape(-1), row_offsets[strip_indices] + coordinate, ranks
        )
