"""Binary codes for vectors using iterative quantisation (ITQ; Gong and Lazebnik).

Unit vectors are centred and projected onto their principal components. A rotation is then learned
that minimises their distance to the vertices of the binary hypercube, so that the signs of the
rotated values give balanced bits with low quantisation error. Longer codes concatenate several
rotations with different random initialisations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ringback.llm import tasks

MAX_TABLES = 256

_MAX_AXES = 256
_ITERATIONS = 30
_SEED = 93

# Subtracting a centroid with a larger norm would separate similar vectors on opposite sides of it.
_MAX_CENTROID_NORM = 0.5


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as ``tables`` chunks of ``chunk_bits`` bits each.

    ``radius`` is the maximum Hamming distance between codes that are considered similar.
    """

    centre: np.ndarray
    planes: np.ndarray
    tables: int
    chunk_bits: int
    radius: int

    @classmethod
    def fit(
        cls, sample: pa.Array, min_cosine: float, chunk_bits: int, miss_rate: float
    ) -> Quantiser:
        """Fit codes so that at most ``miss_rate`` of the pairs at ``min_cosine`` share no chunk.

        ``chunk_bits`` is reduced if this would require more than ``MAX_TABLES`` hash tables.
        """
        rng = np.random.default_rng(_SEED)
        points = to_unit_vectors(
            sample, np.bincount(sample.value_lengths().to_numpy()).argmax()
        )
        centre = points.mean(axis=0)
        centre /= max(1, np.linalg.norm(centre) / _MAX_CENTROID_NORM)
        centred = points - centre
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_AXES:]
        projected = centred @ axes

        neighbours = (_rotate_points(points, min_cosine, rng) - centre) @ axes
        cosines = (_normalise_rows(projected) * _normalise_rows(neighbours)).sum(axis=1)
        flip_probs = np.arccos(np.clip(cosines, -1, min_cosine)) / np.pi
        while not (
            tables := _required_table_count((1 - flip_probs) ** chunk_bits, miss_rate)
        ):
            chunk_bits -= 1

        n_bits = tables * chunk_bits
        rotations = [
            learn_rotation(projected, rng) for _ in range(0, n_bits or 1, axes.shape[1])
        ]
        expected_flips = n_bits * flip_probs.max()
        radius = math.ceil(expected_flips + 4 * math.sqrt(expected_flips))
        return cls(
            centre, axes @ np.hstack(rotations)[:, :n_bits], tables, chunk_bits, radius
        )

    def chunks(self, vectors: pa.Array) -> np.ndarray:
        """Encode each vector as a row of chunk values, one per hash table."""
        bits = (
            to_unit_vectors(vectors, len(self.centre)) - self.centre
        ) @ self.planes > 0
        bit_weights = 1 << np.arange(self.chunk_bits, dtype=np.int32)
        return bits.reshape(len(vectors), self.tables, self.chunk_bits) @ bit_weights


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.copysign(1, points @ rotation))
        rotation = u @ vt
    return rotation


def to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to unit rows of size ``dim``, zero-padding or summing by index modulo it."""
    lengths = vectors.value_lengths().to_numpy()
    indices = (
        np.repeat(np.arange(len(vectors)) * dim, lengths)
        + tasks.positions_within_runs(lengths) % dim
    )
    values = vectors.flatten().to_numpy().astype(np.float64)
    return _normalise_rows(
        np.bincount(indices, values, len(vectors) * dim).reshape(-1, dim)
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _rotate_points(
    points: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each point by ``arccos(cosine)`` towards a randomly chosen point."""
    targets = rng.permutation(points) + 1e-6 * rng.standard_normal(points.shape)
    orthogonal = _normalise_rows(
        targets - points * (targets * points).sum(axis=1, keepdims=True)
    )
    return cosine * points + math.sqrt(1 - cosine**2) * orthogonal


def _required_table_count(collision_probs: np.ndarray, miss_rate: float) -> int | None:
    miss_probs = np.ones_like(collision_probs)
    for tables in range(1, MAX_TABLES + 1):
        miss_probs *= 1 - collision_probs
        if miss_probs.mean() <= miss_rate:
            return tables
    return None
