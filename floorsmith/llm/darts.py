"""DartMinHash signatures of weighted sets (Christiani, 2020).

Each element defines a unit-rate Poisson process of points (darts) on a weight-by-rank plane. The
plane is divided into unit squares, whose hashes determine the number and positions of their darts.
A dart hits a set if it lies below that element's weight. Each dart is assigned to one signature
coordinate, which stores the minimum-rank hit. Two sets then match at a coordinate with
probability equal to their weighted Jaccard similarity.

About ``k log k`` hits are enough to fill ``k`` coordinates, so computing a signature takes
``O(size + k log k)`` time, compared with ``O(size * k)`` for classic MinHash.
"""

import math

import numpy as np

from floorsmith.llm.arrays import expand_runs, nth_hash, mix64

_EMPTY = np.iinfo(np.uint64).max
_FRACTION_BITS = 40


def _poisson_table() -> np.ndarray:
    """Build an inverse CDF lookup table mapping 16 random bits to a Poisson(1) sample."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


_POISSON_TABLE = _poisson_table()


def dart_signatures(
    set_ids: np.ndarray,
    element_hashes: np.ndarray,
    weights: np.ndarray,
    num_hashes: int,
) -> np.ndarray:
    """Compute a signature of 64-bit values for each set, given one entry per (set, element) pair.

    ``set_ids`` must number the sets from 0 without gaps, and ``weights`` must be positive. Each
    signature value is the minimum dart rank in fixed point, which also identifies the dart.
    """
    total_weights = np.bincount(set_ids, weights)
    element_idx, level = expand_runs(np.ceil(weights).astype(np.int64))
    strip_hashes = nth_hash(element_hashes[element_idx], level)
    set_ids = set_ids[element_idx]
    widths = weights[element_idx] - level
    has_fractional_weights = bool((widths < 1).any())
    ranks_per_iteration = np.ceil(
        num_hashes * math.log(num_hashes + 1) / 3 / total_weights
    ).astype(np.int64)
    signatures = np.full((len(total_weights), num_hashes), _EMPTY, np.uint64)
    iteration = 0
    while len(strip_hashes):
        rank_counts = ranks_per_iteration[set_ids]
        strip_idx, rank = expand_runs(rank_counts)
        rank += iteration * rank_counts[strip_idx]
        square_hashes = nth_hash(strip_hashes[strip_idx], rank)
        square_idx, dart_idx = expand_runs(
            _POISSON_TABLE[square_hashes.astype(np.uint16)]
        )
        darts = nth_hash(square_hashes[square_idx], dart_idx)
        if has_fractional_weights:
            is_hit = mix64(darts) / 2.0**64 < widths[strip_idx[square_idx]]
            square_idx = square_idx[is_hit]
            darts = darts[is_hit]
        coordinate = ((darts & 0xFFFFFF) * np.uint64(num_hashes) >> 24).view(np.int64)
        dart_ranks = (
            rank.view(np.uint64)[square_idx] << _FRACTION_BITS
            | darts >> 64 - _FRACTION_BITS
        )
        np.minimum.at(
            signatures.ravel(),
            (set_ids * num_hashes)[strip_idx][square_idx] + coordinate,
            dart_ranks,
        )
        incomplete = (signatures == _EMPTY).any(axis=1)[set_ids]
        strip_hashes = strip_hashes[incomplete]
        set_ids = set_ids[incomplete]
        widths = widths[incomplete]
        iteration += 1
    return signatures
