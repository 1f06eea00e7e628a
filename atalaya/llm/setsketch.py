"""SetSketch (Ertl, 2021): a compact, mergeable sketch for LSH banding and Jaccard similarity estimation.

Each element has an exponentially distributed hash for each register. A register stores the minimum hash,
quantised on a logarithmic scale. With a base near 1, the probability that two sets match in a register
approximates their Jaccard similarity, as in MinHash, but each register takes only two bytes.
"""

import math
from dataclasses import dataclass

import numpy as np

from atalaya.llm.batches import offsets_to_segment_ids
from atalaya.llm.words import GOLDEN_RATIO_64, mix64

REGISTER_DTYPE = "<u2"

_MAX_REGISTER_VALUE = 2**16 - 1
_ELEMENTS_PER_BATCH = 2**17
_MAX_POINTS_PER_BATCH = 64
_LIKELIHOOD_GRID = np.linspace(0, 1, 129)


@dataclass(frozen=True)
class SetSketch:
    registers: int = 200
    base: float = 1.001
    rate: float = 20.0

    def of_sets(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of registers per segment of 64-bit elements. Sketches merge by element-wise maximum."""
        minima = np.full((len(offsets) - 1, self.registers), np.inf)
        set_ids = offsets_to_segment_ids(offsets)
        for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
            batch = slice(start, start + _ELEMENTS_PER_BATCH)
            self._insert(minima, elements[batch], set_ids[batch])
        return np.clip(
            np.floor(1 - np.log(minima) / math.log(self.base)), 0, _MAX_REGISTER_VALUE
        ).astype(REGISTER_DTYPE)

    def _insert(
        self, minima: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
    ) -> None:
        """Update ``minima`` in place with the elements' hashes, which are generated in ascending order.

        Each element generates exponentially spaced points, each for a random register, and stops early once
        they are too large to lower any minimum. In a large set, most elements stop after their first point.
        """
        last_points = np.zeros(len(elements))
        num_generated = 0
        while len(elements):
            batch_size = min(max(num_generated // 2, 1), _MAX_POINTS_PER_BATCH)
            hashes = mix64(
                GOLDEN_RATIO_64
                * np.arange(num_generated, num_generated + batch_size, dtype=np.uint64)[
                    :, None
                ]
                + elements
            )
            points = np.log(((hashes >> 32).view(np.int64) + 0.5) * 2.0**-32) / -(
                self.rate * self.registers
            )
            for row in points:
                row += last_points
                last_points = row
            register_indices = set_ids * self.registers + (
                (hashes & 0xFFFFFFFF) * self.registers >> 32
            ).view(np.int64)
            np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())
            is_active = last_points < minima.max(axis=1)[set_ids]
            elements = elements[is_active]
            set_ids = set_ids[is_active]
            last_points = last_points[is_active]
            num_generated += batch_size

    def jaccard(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of pairs of non-empty sets from their sketches and exact sizes.

        The maximum-likelihood estimate uses the counts of greater, lesser and equal registers, which is more
        informative than equality alone.
        """
        num_greater = (left > right).sum(axis=1)[:, None]
        num_less = (left < right).sum(axis=1)[:, None]
        left_fraction = (left_size / (left_size + right_size))[:, None]
        right_fraction = 1 - left_fraction
        jaccard_grid = _LIKELIHOOD_GRID * np.minimum(
            left_fraction / right_fraction, right_fraction / left_fraction
        )

        def compute_prob_greater(
            fraction: np.ndarray, other_fraction: np.ndarray
        ) -> np.ndarray:
            exclusive_fraction = np.maximum(
                fraction - other_fraction * jaccard_grid, 1e-12
            )
            return -np.log1p(
                -exclusive_fraction * (self.base - 1) / self.base
            ) / math.log(self.base)

        p_greater = compute_prob_greater(left_fraction, right_fraction)
        p_less = compute_prob_greater(right_fraction, left_fraction)
        num_equal = self.registers - num_greater - num_less
        log_likelihood = (
            num_greater * np.log(p_greater)
            + num_less * np.log(p_less)
            + num_equal * np.log1p(-p_greater - p_less)
        )
        return np.take_along_axis(
            jaccard_grid, log_likelihood.argmax(axis=1)[:, None], axis=1
        ).ravel()
