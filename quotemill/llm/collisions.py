"""LSH collision counting between two blocks of unit vectors, using sorted random projections.

Under a Gaussian projection, the difference between two vectors is normally distributed with a
standard deviation equal to their distance. Nearby vectors therefore fall within each other's
window far more often than distant ones, and the collision count over many projections is binomial
(Huang et al., query-aware LSH, 2015).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# Window half-width, as a multiple of the distance between two vectors at the cosine threshold.
HALF_WINDOW = 1.5
QUERY_BATCH_SIZE = 32


@dataclass(frozen=True)
class CollisionTest:
    """Detects pairs at ``min_cosine`` with probability ``recall``, and closer pairs more often."""

    min_cosine: float
    recall: float
    projections: int
    seed: int

    @property
    def min_count(self) -> int:
        """The highest collision count a pair at ``min_cosine`` reaches with the target recall."""
        n = self.projections
        p = math.erf(HALF_WINDOW / math.sqrt(2))
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= 1 - self.recall for probability in cdf)

    def links(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row indices of pairs that meet both the collision and cosine thresholds.

        If both arguments are the same array, each pair is yielded only once.
        """
        shape = (self.projections, queries.shape[1])
        directions = np.random.default_rng([self.seed, 0]).standard_normal(shape)
        ranks, lows, widths = self._windows(
            directions @ queries.T, directions @ targets.T
        )
        min_count = self.min_count
        count_dtype = np.min_scalar_type(self.projections)
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            offset = start * (queries is targets)
            counts = np.zeros((len(queries[batch]), len(targets) - offset), count_dtype)
            for rank, low, width in zip(
                ranks[:, offset:], lows[:, batch], widths[:, batch]
            ):
                # Unsigned subtraction wraps, so a rank below the window also fails this check.
                counts += (rank - low[:, None] < width[:, None]).view(np.uint8)
            passed = counts >= min_count
            candidates = np.flatnonzero(passed.any(axis=0))
            cosines = queries[batch] @ targets[candidates + offset].T
            rows, columns = np.nonzero(
                passed[:, candidates] & (cosines >= self.min_cosine)
            )
            left = rows + start
            right = candidates[columns] + offset
            yield (
                (left[left < right], right[left < right])
                if queries is targets
                else (left, right)
            )

    def _windows(
        self, centres: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each value's rank and each window's start rank and width, per projection."""
        radius = HALF_WINDOW * math.sqrt(2 - 2 * self.min_cosine)
        order = values.argsort(axis=1)
        sorted_values = np.take_along_axis(values, order, axis=1)
        starts = np.array(
            [row.searchsorted(c - radius) for row, c in zip(sorted_values, centres)]
        )
        ends = np.array(
            [row.searchsorted(c + radius) for row, c in zip(sorted_values, centres)]
        )
        rank_dtype = np.min_scalar_type(values.shape[1])
        return tuple(
            x.astype(rank_dtype) for x in (order.argsort(axis=1), starts, ends - starts)
        )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision. Rows must be finite and non-zero."""
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def merge_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the groups of linked items. ``roots`` maps each item to its group's smallest index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
