"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for angular distance.

Based on Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH for Angular Distance", 2015. Each
hash applies a pseudo-random rotation (three rounds of random sign flips and a fast Hadamard transform) and selects the
nearest signed axis. A table's bucket id combines several hashes. Multiprobe also checks the buckets of the next-nearest
axes.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from clickweir.llm.words import mix64

# Use a fixed number of axes after rotation, so hashes behave the same for vectors of any dimension.
NUM_AXES = 64
ROTATION_ROUNDS = 3
TRIAL_PAIRS = 2_000


@dataclass(frozen=True)
class CrossPolytope:
    """LSH scheme set by the number of `tables`, `hashes` per table and `probes` per vector (own bucket included)."""

    tables: int
    hashes: int
    probes: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_rows: int, threshold: float, recall: float, probes: int, seed: int = 0
    ) -> "CrossPolytope":
        """Size the hashes so `num_rows` unrelated vectors rarely collide, and the tables for `recall` at `threshold`.

        A pair's collision probability in one table depends only on its angle. It is estimated from random pairs at
        exactly the cosine similarity threshold; more similar pairs collide more often.
        """
        num_hashes = max(
            1, math.ceil(math.log(16 * probes * max(num_rows, 1), 2 * NUM_AXES))
        )
        single_table = cls(1, num_hashes, probes, seed)
        left, orthogonal = map(
            unit_rows,
            np.random.default_rng(seed).standard_normal((2, TRIAL_PAIRS, NUM_AXES)),
        )
        orthogonal = unit_rows(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        left_buckets = single_table.buckets(left)[:, 0]
        right_buckets = single_table.buckets(right)[:, 0]
        collisions = (
            (
                (left_buckets == right_buckets[:, :1])
                | (right_buckets == left_buckets[:, :1])
            )
            .any(axis=1)
            .sum()
        )
        miss_probability = 1 - (collisions + 0.5) / (TRIAL_PAIRS + 1)
        return replace(
            single_table,
            tables=math.ceil(math.log(1 - recall) / math.log(miss_probability)),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids for unit `vectors` as `[vector, table, probe]`, with the most likely (own) bucket first."""
        num_vectors, dim = vectors.shape
        padded = np.zeros(
            (max(NUM_AXES, 1 << (dim - 1).bit_length()), num_vectors), np.float32
        )
        padded[:dim] = vectors.T
        return np.stack(
            [self._probe(padded, table) for table in range(self.tables)], axis=1
        )

    def _probe(self, columns: np.ndarray, table: int) -> np.ndarray:
        """Beam-search the best buckets one hash at a time. An axis costs its squared gap to the largest magnitude."""
        num_vectors = columns.shape[1]
        buckets = np.full((num_vectors, 1), table + 1, np.uint64)
        costs = np.zeros((num_vectors, 1), np.float32)
        for hash_index in range(self.hashes):
            rotated = rotate(
                columns, np.random.default_rng([self.seed, table, hash_index])
            )[:NUM_AXES].T
            axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.probes]
            projections = np.take_along_axis(rotated, axes, axis=1)
            vertices = (2 * axes + (projections < 0)).astype(np.uint64)
            axis_costs = (np.abs(projections[:, :1]) - np.abs(projections)) ** 2
            buckets = (mix64(buckets)[:, :, None] + vertices[:, None, :]).reshape(
                num_vectors, -1
            )
            costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(
                num_vectors, -1
            )
            top_k = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            buckets = np.take_along_axis(buckets, top_k, axis=1)
            costs = np.take_along_axis(costs, top_k, axis=1)
        return buckets


def rotate(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply a pseudo-random rotation to each column in O(d log d). The dimension d must be a power of two."""
    dim = len(columns)
    for signs in rng.choice([-1, 1], (ROTATION_ROUNDS, dim, 1)):
        columns = columns * (signs / math.sqrt(dim)).astype(columns.dtype)
        for level in range(dim.bit_length() - 1):
            halves = columns.reshape(1 << level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return columns


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision. Rows are scaled first to avoid overflow when squaring."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
