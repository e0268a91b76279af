"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015)."""

from dataclasses import dataclass

import numpy as np

_ROTATION_STEPS = 3
_MIN_WIDTH = 32


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform to each column in place. Requires 2**k rows."""
    num_rows, stride = len(matrix), 1
    while stride < num_rows:
        halves = matrix.reshape(num_rows // (2 * stride), 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
        stride *= 2
    matrix *= num_rows**-0.5
    return matrix


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with ``tables`` tables, each keyed by the nearest axes after ``hashes`` random rotations.

    Each table has (2 x dimensions) ** ``hashes`` buckets, of which a vector checks ``probes``.
    More hashes reduce false positives; more tables or probes improve recall.
    """

    tables: int = 10
    hashes: int = 4
    probes: int = 6
    seed: int = 0

    def __post_init__(self):
        if min(self.tables, self.hashes, self.probes) < 1 or self.probes > _MIN_WIDTH:
            raise ValueError(
                f"Use at least one table and hash, and 1 to {_MIN_WIDTH} probes"
            )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket codes by (vector, table, probe): the primary bucket, then the next best."""
        num_vectors, dim = vectors.shape
        padded_dim = max(_MIN_WIDTH, 1 << (dim - 1).bit_length())
        padded = np.zeros((padded_dim, num_vectors), np.float32)
        padded[:dim] = vectors.T
        shape = (self.tables, self.hashes, _ROTATION_STEPS, padded_dim, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        return np.stack([self._probe(padded, rotations) for rotations in signs], axis=1)

    def _probe(self, matrix: np.ndarray, rotations: np.ndarray) -> np.ndarray:
        """Return the lowest-cost codes, where an axis costs its squared gap to the nearest axis."""
        padded_dim, num_vectors = matrix.shape
        codes, costs = np.zeros((num_vectors, 1), np.int64), np.zeros(
            (num_vectors, 1), np.float32
        )
        for rotation in rotations:
            rotated = matrix
            for signs in rotation:
                rotated = hadamard_transform(rotated * signs)
            axes = np.argsort(-np.abs(rotated.T), axis=1)[:, : self.probes]
            coords = np.take_along_axis(rotated.T, axes, axis=1)
            vertices = 2 * axes + (coords < 0)
            gaps = (np.abs(coords[:, :1]) - np.abs(coords)) ** 2
            codes = (
                codes[:, :, None] * (2 * padded_dim + 1) + vertices[:, None]
            ).reshape(num_vectors, -1)
            costs = (costs[:, :, None] + gaps[:, None]).reshape(num_vectors, -1)
            best_idx = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes, costs = (
                np.take_along_axis(arr, best_idx, axis=1) for arr in (codes, costs)
            )
        return codes
