"""Partition vectors with locality-sensitive hashing (LSH) to avoid all-pairs collision counting.

Any projection window holds a fixed fraction of all vectors, so counting collisions over the full
projections would be quadratic. Instead, each hash *table* uses a few random hyperplanes, and
vectors on the same side of all of them share a bucket (a *cell*). The number of tables is chosen
so that similar vectors share a cell in at least one, with the target recall.
"""

import math
from dataclasses import dataclass

import numpy as np

from quotemill.llm.collisions import normalize_rows

MIN_DENSE_CLUSTER_SAMPLE = 4


@dataclass(frozen=True)
class Layout:
    """An LSH layout of ``tables`` tables of ``cuts`` hyperplanes, plus dense cluster ``centres``.

    A dense cluster is a group of near-duplicates too large for one task. Its members lie within
    half the threshold angle of its centre, so all pairs match and need no comparison.
    """

    min_cosine: float
    cuts: int
    tables: int
    centres: dict[int, np.ndarray]
    seed: int

    @classmethod
    def plan(
        cls,
        num_vectors: int,
        sample: list,
        min_cosine: float,
        recall: float,
        cell_size: int,
        seed: int,
    ) -> "Layout":
        """Plan a layout in which similar vectors share a cell with probability ``recall``.

        Dense clusters are detected in ``sample``. Missing one costs time but loses no matches.
        """
        num_hyperplanes = math.ceil(math.log2(max(1, num_vectors / cell_size)))
        miss_probability = 1 - (1 - math.acos(min_cosine) / math.pi) ** num_hyperplanes
        num_tables = (
            math.ceil(math.log(1 - recall, miss_probability)) if miss_probability else 1
        )
        min_cluster_size = max(
            MIN_DENSE_CLUSTER_SAMPLE, len(sample) * cell_size / max(num_vectors, 1)
        )
        centres = {}
        for dim in set(map(len, sample)):
            unit_vectors = normalize_rows(
                np.array([vector for vector in sample if len(vector) == dim])
            )
            centres[dim] = _find_dense_cluster_centres(
                unit_vectors, _half_angle_cosine(min_cosine), min_cluster_size
            )
        return cls(min_cosine, num_hyperplanes, num_tables, centres, seed)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id in each hash table."""
        shape = (unit_vectors.shape[1], self.tables * self.cuts)
        sign_bits = (
            unit_vectors @ np.random.default_rng([self.seed, 1]).standard_normal(shape)
            > 0
        )
        return sign_bits.reshape(
            len(unit_vectors), self.tables, self.cuts
        ) @ 2 ** np.arange(self.cuts)

    def crowds(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's 1-based dense cluster id, or 0 if it belongs to none."""
        threshold = np.full((len(unit_vectors), 1), _half_angle_cosine(self.min_cosine))
        centres = self.centres.get(unit_vectors.shape[1], unit_vectors[:0])
        return np.hstack([threshold, unit_vectors @ centres.T]).argmax(axis=1)


def _half_angle_cosine(cosine: float) -> float:
    return math.sqrt((1 + cosine) / 2) + 1e-9


def _find_dense_cluster_centres(
    unit_vectors: np.ndarray, min_cosine: float, min_cluster_size: float
) -> np.ndarray:
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    centres = [unit_vectors[:0]]
    while (
        members := adjacency[adjacency.sum(axis=1).argmax()].copy()
    ).sum() >= min_cluster_size:
        centres.append(
            normalize_rows(unit_vectors[members].mean(axis=0, keepdims=True))
        )
        adjacency[:, members] = False
    return np.vstack(centres)
