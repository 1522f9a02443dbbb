"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets always share a signature.

Sets in one size band that meet the Jaccard threshold differ in at most k elements. Each band partitions the hash domain
into groups, and each group into parts. A signature is a set's projection onto a subset of one group's parts, and all
subsets that omit ``spare_parts`` parts are enumerated. There are enough groups that k differences cannot change every
signature.

Using more groups than required enables prefix filtering: a set emits only its most selective signatures, in a global
order, until k differences can no longer change all of them. Two similar sets therefore both emit their first common
signature, while empty and boilerplate projections are rarely emitted.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations

import numpy as np

from podsift.llm.shingles import GOLDEN_RATIO_64

SURPLUS_GROUPS = 1.5
MIN_BAND_RATIO = 1.25
MAX_SET_SIZE = 2**31


@dataclass(frozen=True)
class PartEnum:
    """The signature scheme for a given Jaccard ``threshold``."""

    threshold: Fraction
    parts_per_group: int = 3
    spare_parts: int = 1

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 <= self.spare_parts < self.parts_per_group
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and a signature needs at least one part"
            )

    def sign(
        self, elements: np.ndarray, is_rare: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of a non-empty sorted set and a mask of those that cover no rare element.

        ``is_rare`` may be any property that depends only on the element. It affects join cost, never the result.
        """
        max_match_size = (
            len(elements) * self.threshold.denominator // self.threshold.numerator
        )
        first_band, last_band = np.searchsorted(
            self._band_tops, [len(elements), max_match_size]
        ).tolist()
        # Prefix sums of the hashes, which identify a projection, and of the weights, which rank it.
        cumsums = np.zeros((len(elements) + 1, 2), np.uint64)
        np.cumsum(elements, out=cumsums[1:, 0])
        np.cumsum(is_rare * np.uint64(MAX_SET_SIZE) + np.uint64(1), out=cumsums[1:, 1])
        # A pair is matched in the size band of its larger set.
        bands = [
            self._sign_band(elements, cumsums, band, max_match_size)
            for band in range(first_band, last_band + 1)
        ]
        signatures, weights = np.concatenate(bands).view(np.int64).T
        return signatures, weights < MAX_SET_SIZE

    def _sign_band(
        self, elements: np.ndarray, cumsums: np.ndarray, band: int, max_match_size: int
    ) -> np.ndarray:
        band_max = int(self._band_tops[band])
        n_groups = math.ceil(
            SURPLUS_GROUPS
            * (self._max_difference(band_max, band_max) + 1)
            / (self.spare_parts + 1)
        )
        n_parts = n_groups * self.parts_per_group
        starts = np.searchsorted(
            elements,
            np.arange(n_parts, dtype=np.uint64) * np.uint64((2**64 - 1) // n_parts),
        )
        part_sums = cumsums[np.append(starts[1:], len(elements))] - cumsums[starts]
        projections = (
            self._subsets @ part_sums.reshape(n_groups, self.parts_per_group, 2)
        ).reshape(-1, 2)
        projections[:, 0] += (
            np.arange(len(projections), dtype=np.uint64) + np.uint64(band << 40)
        ) * GOLDEN_RATIO_64

        order = np.argsort(~projections[:, 1], kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        rank = rank.reshape(n_groups, -1)
        # Changing any of a group's signatures takes one difference; changing all of them takes spare_parts more.
        cutoff_ranks = np.concatenate(
            [rank.min(axis=1), *[rank.max(axis=1)] * self.spare_parts]
        )
        max_diff = self._max_difference(len(elements), min(max_match_size, band_max))
        return projections[order[: np.partition(cutoff_ranks, max_diff)[max_diff] + 1]]

    def _max_difference(self, size: int, other_size: int) -> int:
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """Upper bounds of the size bands, spaced so that two thirds of sets cannot match a set in the next band."""
        ratio = max(float(self.threshold) ** -3, MIN_BAND_RATIO)
        upper_bounds = [1]
        while upper_bounds[-1] < MAX_SET_SIZE / self.threshold:
            upper_bounds.append(math.ceil(upper_bounds[-1] * min(ratio, 2.0)))
        return np.array(upper_bounds)

    @cached_property
    def _subsets(self) -> np.ndarray:
        parts = range(self.parts_per_group)
        subsets = combinations(parts, self.parts_per_group - self.spare_parts)
        return np.array(
            [[part in subset for part in parts] for subset in subsets], np.uint64
        )
