"""DartMinHash (Christiani, 2020): weighted MinHash with cost additive in set and signature size.

Each element spans a rectangle as wide as its weight and unbounded along a *rank* axis. This is
divided into unit regions, whose hashes determine the number (one on average) and positions of their
darts. Two sets therefore share the same darts wherever their rectangles overlap. Each dart maps to
one signature coordinate, which keeps the minimum-rank dart. Two signatures then agree in each
coordinate, independently of the others, with probability equal to the sets' weighted Jaccard
similarity.
"""

import itertools
import math

import numpy as np

from landfall.llm import arrays

_EMPTY_SENTINEL = np.iinfo(np.uint64).max
# Dart hash layout: 40 bits of rank within the region, 12 of weight-axis offset, 12 of coordinate.
_RANK_BITS, _FIELD_BITS = 40, 12
_FIELD_MASK = (1 << _FIELD_BITS) - 1
# Poisson(1) CDF scaled to uint64. A region has more than n darts if its hash exceeds entry n.
_POISSON_THRESHOLDS = [
    np.uint64(cdf * 2**64)
    for cdf in itertools.accumulate(1 / (math.e * math.factorial(n)) for n in range(15))
]


def compute_dart_signatures(
    set_sizes: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return a signature of ``n_hashes`` hashes per set. All empty sets share one signature.

    ``elements`` concatenates each set's distinct 64-bit values, with positive ``weights`` and set
    lengths in ``set_sizes``. Regions are scanned in rank order until every coordinate has a dart.
    """
    widths = np.ceil(weights).astype(np.int64)
    strip_offsets = arrays.lengths_to_local_indices(widths)
    strip_hashes = arrays.splitmix64(
        np.repeat(arrays.splitmix64(elements), widths) + strip_offsets.astype(np.uint64)
    )
    strip_weights = np.minimum(np.repeat(weights, widths) - strip_offsets, 1)
    set_indices = np.repeat(arrays.lengths_to_parent_indices(set_sizes), widths)

    total_weights = np.bincount(set_indices, strip_weights, minlength=len(set_sizes))[
        set_indices
    ]
    n_layers = np.ceil(n_hashes * (math.log(n_hashes) + 2) / total_weights).astype(
        np.int64
    )
    weight_thresholds = np.ceil(strip_weights * (_FIELD_MASK + 1)).astype(np.uint16)
    min_ranks = np.full((len(set_sizes), n_hashes), _EMPTY_SENTINEL)
    for iteration in itertools.count():
        active_strips = np.flatnonzero(
            (min_ranks == _EMPTY_SENTINEL).any(axis=1)[set_indices]
        )
        if not len(active_strips):
            return arrays.splitmix64(min_ranks)
        strips = np.repeat(active_strips, n_layers[active_strips])
        layers = (
            arrays.lengths_to_local_indices(n_layers[active_strips])
            + iteration * n_layers[strips]
        ).astype(np.uint64)
        _record_dart_hits(
            min_ranks,
            arrays.splitmix64(strip_hashes[strips] + layers),
            layers,
            set_indices[strips],
            weight_thresholds[strips],
        )


def _record_dart_hits(
    min_ranks: np.ndarray,
    region_hashes: np.ndarray,
    layers: np.ndarray,
    set_indices: np.ndarray,
    weight_thresholds: np.ndarray,
) -> None:
    """Update ``min_ranks`` in place with the darts below each region's weight threshold."""
    n_hashes = min_ranks.shape[1]
    active = np.arange(len(region_hashes))
    for dart_index, poisson_threshold in enumerate(_POISSON_THRESHOLDS):
        active = active[np.flatnonzero(region_hashes[active] > poisson_threshold)]
        darts = arrays.splitmix64(region_hashes[active] + np.uint64(dart_index))
        ranks = layers[active] << _RANK_BITS | darts >> (64 - _RANK_BITS)
        ranks[darts >> _FIELD_BITS & _FIELD_MASK >= weight_thresholds[active]] = (
            _EMPTY_SENTINEL
        )
        coordinates = (darts & _FIELD_MASK).view(np.int64) * n_hashes >> _FIELD_BITS
        np.minimum.at(
            min_ranks.reshape(-1), set_indices[active] * n_hashes + coordinates, ranks
        )
