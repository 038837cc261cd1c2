"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """An inclusive span, `first` to `last`, where the cumulative score rises from low to high."""

    first: int
    last: int
    low: float
    high: float

    @property
    def score(self) -> float:
        """The sum of the segment's scores."""
        return self.high - self.low


def maximal_segments(
    hits: Iterable[tuple[int, float]], background: float
) -> list[Segment]:
    """Return the top-scoring segment and, recursively, those on either side, in position order.

    `hits` holds (position, score) pairs with positive scores, sorted by position. Every other
    position scores `background`, which is negative, so the scan only needs to visit the hits.
    """
    segments: list[Segment] = []
    # Index of each segment's nearest predecessor with a smaller `low`, used to skip those between.
    predecessors: list[int] = []
    cumulative_score, prev_position = 0.0, -1
    for position, score in hits:
        low = cumulative_score + background * (position - prev_position - 1)
        cumulative_score = low + score
        prev_position = position
        first = position
        candidate_idx = len(segments) - 1
        while True:
            while candidate_idx >= 0 and segments[candidate_idx].low >= low:
                candidate_idx = predecessors[candidate_idx]
            if candidate_idx < 0 or segments[candidate_idx].high >= cumulative_score:
                break
            first = segments[candidate_idx].first
            low = segments[candidate_idx].low
            merge_idx = candidate_idx
            candidate_idx = predecessors[merge_idx]
            del segments[merge_idx:], predecessors[merge_idx:]
        segments.append(Segment(first, position, low, cumulative_score))
        predecessors.append(candidate_idx)
    return segments
