"""NumPy building blocks for the work inside a task: hashing, ragged arrays and lookups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit values one to one onto values that look random."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def odd_multipliers(count: int) -> np.ndarray:
    """Fixed odd numbers; multiplying well-mixed hashes by one of them permutes their order."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every member of consecutive runs of the given lengths, its run and its place in it."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - counts_to_offsets(counts)[run]


def as_lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Consecutive runs of `values` as one Arrow list each."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def rows_as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Each row of a matrix as an Arrow list."""
    return as_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def as_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns of equal length as one Arrow column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class HashIndex:
    """Finds hashes among a fixed list of them; a sieve turns most misses away without a search."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._order]
        self._mask = 2 ** max(16, (4 * len(keys)).bit_length()) - 1
        self._sieve = np.zeros(self._mask + 1, bool)
        self._sieve[keys & self._mask] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions in `values`, ascending, and in the keys, of every pair that is equal."""
        tried = np.flatnonzero(self._sieve[(values & self._mask).astype(np.intp)])
        first = np.searchsorted(self._keys, values[tried], "left")
        match, place = expand_runs(
            np.searchsorted(self._keys, values[tried], "right") - first
        )
        return tried[match], self._order[first[match] + place]
