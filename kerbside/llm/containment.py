"""A size-partitioned MinHash index that finds short items inside long texts.

MinHash estimates the Jaccard index, and converting a containment threshold to a Jaccard threshold
requires known set sizes (Zhu, Nargesian, Pu and Miller, 2016). Items are therefore partitioned by
size, in powers of two, and each partition scans texts in overlapping windows of twice that size. A
quoted item fits within one window, which gives a lower bound on their Jaccard index regardless of
text length. Each partition uses as many hash functions as its own bound requires.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kerbside.llm.arrays import (
    HashIndex,
    as_lists,
    as_structs,
    expand_runs,
    odd_multipliers,
    counts_to_offsets,
)
from kerbside.llm.words import TokenizedTexts, iter_slices


class _Partition(NamedTuple):
    """Items with at most `stride` shingles, and an index of their MinHash values for each slot."""

    stride: int
    items: np.ndarray
    slots: list[HashIndex]


class ContainmentIndex:
    """Index of item signatures for candidate generation and shingle sets for exact verification."""

    def __init__(
        self,
        ids: pa.Array,
        texts: pa.Array,
        threshold: float,
        width: int,
        miss_rate: float,
    ):
        self.ids = ids
        self.threshold = threshold
        self.width = width
        runs = [
            run for (chunk,) in iter_slices(texts) for run in self._shingle_runs(chunk)
        ]
        self.sets = [np.unique(run) for run in runs]
        sizes = np.array([len(shingle_set) for shingle_set in self.sets], np.int64)
        strides = np.array([2 ** (len(run) - 1).bit_length() for run in runs], np.int64)
        self.partitions = []
        for stride in np.unique(strides[sizes > 0]).tolist():
            items = np.flatnonzero((strides == stride) & (sizes > 0))
            shingles = np.concatenate([self.sets[item] for item in items]).astype(
                np.uint32
            )
            starts = counts_to_offsets(sizes[items])[:-1]
            num_hashes = required_num_hashes(
                sizes[items].min(), 2 * stride, threshold, miss_rate
            )
            minhashes = [
                np.minimum.reduceat(shingles * factor, starts)
                for factor in _hash_multipliers(num_hashes)
            ]
            self.partitions.append(
                _Partition(stride, items, [HashIndex(v) for v in minhashes])
            )

    def _shingle_runs(self, texts: pa.Array) -> list[np.ndarray]:
        text_idx, shingles = TokenizedTexts(texts).shingles(self.width)
        return np.split(shingles, np.searchsorted(text_idx, np.arange(1, len(texts))))

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the items contained in each text, with the exact fraction of shingles matched."""
        shingle_text_idx, shingles = TokenizedTexts(texts).shingles(self.width)
        counts = np.bincount(shingle_text_idx, minlength=len(texts))
        encoded_pairs = np.concatenate(
            [np.zeros(0, np.int64), *self._collisions(counts, shingles)]
        )
        text_idx, item_idx = np.divmod(np.unique(encoded_pairs), max(len(self.sets), 1))
        offsets = counts_to_offsets(counts)
        scores = np.zeros(len(text_idx))
        for i in range(len(text_idx)):
            if i == 0 or text_idx[i] != text_idx[i - 1]:
                text_hashes = np.sort(
                    shingles[offsets[text_idx[i]] : offsets[text_idx[i] + 1]]
                )
            item_hashes = self.sets[item_idx[i]]
            scores[i] = np.mean(
                text_hashes.take(text_hashes.searchsorted(item_hashes), mode="clip")
                == item_hashes
            )
        is_match = scores >= self.threshold
        leaks = as_structs(
            item_id=self.ids.take(item_idx[is_match]), containment=scores[is_match]
        )
        return as_lists(leaks, np.bincount(text_idx[is_match], minlength=len(texts)))

    def _collisions(
        self, counts: np.ndarray, shingles: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield window-item MinHash collisions, encoded as text_idx * num_items + item_idx."""
        shingles = shingles.astype(np.uint32)
        offsets = counts_to_offsets(counts)
        for stride, items, slots in self.partitions:
            text_idx, window_pos = expand_runs(-(-counts // stride))
            last_idx = (offsets[text_idx + 1] - 1)[None, :]
            # One column per half window; each text's final column is padded with its last shingle.
            steps = np.arange(min(stride, counts.max(initial=1)))[:, None]
            half_windows = shingles[
                np.minimum(offsets[text_idx] + window_pos * stride + steps, last_idx)
            ]
            next_idx = np.arange(len(text_idx)) + (
                (window_pos + 1) * stride < counts[text_idx]
            )
            hits = []
            for factor, slot in zip(_hash_multipliers(len(slots)), slots):
                minhashes = (half_windows * factor).min(axis=0)
                window_idx, member_idx = slot.find(
                    np.minimum(minhashes, minhashes[next_idx])
                )
                hits.append(text_idx[window_idx] * len(self.sets) + items[member_idx])
            yield np.unique(np.concatenate(hits))


def required_num_hashes(
    item_size: int, window_size: int, threshold: float, miss_rate: float
) -> int:
    """Return the number of hash functions needed to bound the false negative rate by `miss_rate`."""
    overlap = threshold * item_size
    jaccard = overlap / (window_size + item_size - overlap)
    return math.ceil(math.log(miss_rate) / math.log1p(-jaccard))


def _hash_multipliers(count: int) -> np.ndarray:
    return odd_multipliers(count).astype(np.uint32)
