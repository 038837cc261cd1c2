"""BagMinHash signatures (Ertl, 2018): slot collision probability is the weighted Jaccard index.

Weights are discretised to integer levels. Each (element, level) pair has its own Poisson process,
whose points are assigned to random slots. A slot's value is the earliest point among the levels
covered by the bag's weights. Rather than simulating each level, one process represents a range of
levels and is bisected only while its first point could still affect the signature. The cost per bag
therefore depends on its distinct elements and the signature size, and very little on the weights.
"""

from __future__ import annotations

import math

import numpy as np

from kerbside.llm.arrays import GOLDEN_GAMMA, expand_runs, mix64
from kerbside.llm.words import Multisets

_SLOT_BITS = 20


def compute_signatures(bags: Multisets, num_bags: int, num_slots: int) -> np.ndarray:
    """Return a signature of `num_slots` 32-bit values per bag; empty bags share one signature."""
    total_weights = bags.totals(num_bags)
    min_times = np.full((num_bags, num_slots), np.inf)
    # Most bags fill every slot within this time horizon. The rest are retried with it doubled.
    horizon = num_slots * (math.log(num_slots) + 2.5) / np.maximum(total_weights, 1)
    while len(bags.owner):
        _record_points(min_times, *_first_points(bags, horizon), horizon)
        unfinished = np.isinf(min_times).any(axis=1)[bags.owner]
        bags, horizon = Multisets(*(field[unfinished] for field in bags)), 2 * horizon
    return min_times.astype(np.float32).view(np.uint32)


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band to a key, seeded by band index to avoid collisions across bands."""
    bands = signatures.reshape(len(signatures), -1, rows_per_band)
    keys = np.arange(1, bands.shape[1] + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(rows_per_band):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def weighted_jaccard(left: Multisets, right: Multisets, num_pairs: int) -> np.ndarray:
    """Return sum(min weights) / sum(max weights) for each pair of bags."""
    right_keys = np.append(right.keys(), np.uint64(2**64 - 1))
    right_idx = np.searchsorted(right_keys, left_keys := left.keys())
    in_both = right_keys[right_idx] == left_keys
    min_weights = np.minimum(left.weight[in_both], right.weight[right_idx[in_both]])
    overlap = np.bincount(left.owner[in_both], min_weights, num_pairs)
    return overlap / np.maximum(
        left.totals(num_pairs) + right.totals(num_pairs) - overlap, 1
    )


def _exponential_variate(bits: np.ndarray) -> np.ndarray:
    """Derive an exponential variate with mean 1 from the bits not used for slot selection."""
    return -np.log(
        ((bits >> _SLOT_BITS).view(np.int64) + 0.5) * 2.0 ** (_SLOT_BITS - 64)
    )


def _first_points(bags: Multisets, horizon: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return bag index, seed and first point for each level that starts within its bag's horizon.

    The root ranges cover levels 1, 2, 3-4, 5-8 and so on, so the common case of weight 1 needs no
    splitting. Random draws depend only on the element and the range.
    """
    entry, root = expand_runs(np.frexp(bags.weight - 1)[1] + 1)
    offset = (1 << root) >> 1
    span = np.maximum(offset, 1)
    seed = mix64(bags.element[entry] + (root + 1).astype(np.uint64) * GOLDEN_GAMMA)
    time = _exponential_variate(seed) / span
    levels = []
    while len(entry):
        bag_idx = bags.owner[entry]
        is_relevant = (time <= horizon[bag_idx]) & (offset < bags.weight[entry])
        leaves = np.flatnonzero(is_relevant & (span == 1))
        levels.append((bag_idx[leaves], seed[leaves], time[leaves]))
        parents = np.flatnonzero(is_relevant & (span > 1))
        entry = entry[parents]
        offset = offset[parents]
        span = span[parents] // 2
        time = time[parents]
        draw, lower_seed, upper_seed = mix64(
            seed[parents] + np.arange(1, 4, dtype=np.uint64)[:, None]
        )
        # One half inherits the parent's point. The other has no earlier point, so restarts there.
        next_time = time + _exponential_variate(draw) / span
        in_upper = (draw & 1) == 1
        time = np.append(
            np.where(in_upper, next_time, time), np.where(in_upper, time, next_time)
        )
        entry = np.tile(entry, 2)
        seed = np.append(lower_seed, upper_seed)
        offset = np.append(offset, offset + span)
        span = np.tile(span, 2)
    return tuple(np.concatenate(field) for field in zip(*levels))


def _record_points(
    min_times: np.ndarray,
    bag_idx: np.ndarray,
    seed: np.ndarray,
    time: np.ndarray,
    horizon: np.ndarray,
) -> None:
    """Simulate the processes up to the horizon in growing batches, updating each slot's minimum."""
    num_slots = min_times.shape[1]

    def update_slots(bag_idx: np.ndarray, bits: np.ndarray, time: np.ndarray) -> None:
        slot = ((bits & (2**_SLOT_BITS - 1)).view(np.int64) * num_slots) >> _SLOT_BITS
        np.minimum.at(min_times.ravel(), bag_idx * num_slots + slot, time)

    update_slots(bag_idx, seed, time)
    num_draws = 1
    while len(bag_idx):
        stride = 1 + num_draws // 4
        steps = np.arange(num_draws, num_draws + stride, dtype=np.uint64) * GOLDEN_GAMMA
        bits = mix64(seed + steps[:, None])
        times = _exponential_variate(bits)
        times[0] += time
        times = np.cumsum(times, axis=0) if stride > 1 else times
        in_horizon = times <= horizon[bag_idx]
        points = np.flatnonzero(in_horizon)
        update_slots(
            np.tile(bag_idx, stride)[points],
            bits.ravel()[points],
            times.ravel()[points],
        )
        active = np.flatnonzero(in_horizon[-1])
        bag_idx, seed, time, num_draws = (
            bag_idx[active],
            seed[active],
            times[-1][active],
            num_draws + stride,
        )
