"""Partition the token universe into segments for each set size band (Deng, Li, Wen and Feng, VLDB 2015).

Two sets that meet the similarity threshold differ in at most H tokens. By the pigeonhole principle, some segments
contain few or no differences, however those tokens are distributed. A set's tokens in one segment form a subset, whose
signature is the sum of its token hashes plus a constant for the band and segment.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from fractions import Fraction

import numpy as np

from musterlake.llm.arrays import GOLDEN_GAMMA

BAND_GROWTH = Fraction(3, 2)
_MAX_SET_SIZE = 1 << 31


class Partitioning:
    """The size bands and segments for one Jaccard ``threshold``.

    Two sets are compared in the band of the larger set. Each set has a primary band based on its size, and also uses
    the next band as a secondary band if a similar set could be that large.
    """

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        ratio = Fraction(threshold).limit_denominator(10_000)
        self._shared, self._whole = ratio.as_integer_ratio()
        self._tops = [4]
        while self._tops[-1] < _MAX_SET_SIZE:
            self._tops.append(math.ceil(self._tops[-1] * max(BAND_GROWTH, 1 / ratio)))

    def is_similar(
        self, overlap: np.ndarray, size: int, other_size: np.ndarray
    ) -> np.ndarray:
        return self._whole * overlap >= self._shared * (size + other_size - overlap)

    def bands(self, size: int) -> range:
        """Return a set's primary band and its secondary band, if any. An empty set has no bands."""
        return range(
            bisect_left(self._tops, size),
            bisect_left(self._tops, self._largest_partner(size)) + (size > 0),
        )

    def segment_count(self, band: int) -> int:
        """Return the segment count: the band's maximum token difference, plus slack for skipping expensive segments."""
        max_differences = self._differences(self._tops[band], self._tops[band])
        return max_differences + max_differences // 8 + 3

    def certain_matches(self, size: int) -> list[int]:
        """Return, for each of a set's bands, the minimum number of subsets shared with any similar set in that band."""
        max_match_size = self._largest_partner(size)
        return [
            self.segment_count(band)
            - self._differences(size, min(max_match_size, self._tops[band]))
            for band in self.bands(size)
        ]

    def spare_steps(self, size: int) -> int:
        """Return how many probe steps a set can skip and still find all similar sets up to its own size.

        Each segment has two steps: the first finds equal subsets, the second those that differ by one token.
        H + 1 steps suffice.
        """
        return (
            2 * self.segment_count(self.bands(size)[0])
            - self._differences(size, size)
            - 1
        )

    def signatures(
        self, tokens: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the subset signature of each segment and the segment id of each token."""
        num_segments = self.segment_count(band)
        segment_ids = (
            ((tokens >> np.uint64(32)) * np.uint64(num_segments)) >> np.uint64(32)
        ).view(np.int64)
        signatures = (
            np.arange(band << 32, (band << 32) + num_segments, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        np.add.at(signatures, segment_ids, tokens)
        return signatures, segment_ids

    def _largest_partner(self, size: int) -> int:
        return size * self._whole // self._shared

    def _differences(self, size: int, other_size: int) -> int:
        return (
            (self._whole - self._shared)
            * (size + other_size)
            // (self._whole + self._shared)
        )
