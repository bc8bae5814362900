"""Cross-polytope LSH (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Each hash function rotates a unit vector and returns the nearest signed coordinate axis. The rotation
is approximated by three rounds of random sign flips and a fast Hadamard transform. Each hash table
concatenates several hashes into a bucket id, with the first hash as the most significant digit.
"""

from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3
_MIN_WIDTH = 16


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    matrix = np.array(matrix, order="C")
    width, stride = len(matrix), 1
    while stride < width:
        pairs = matrix.reshape(width // (2 * stride), 2, -1)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
        stride *= 2
    return matrix / width**0.5


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Hash functions for an LSH index, fully determined by these parameters."""

    dimension: int
    tables: int
    hashes: int
    seed: int = 0

    @property
    def width(self) -> int:
        """Vector length after zero-padding to a power of two."""
        return max(_MIN_WIDTH, 1 << (self.dimension - 1).bit_length())

    @property
    def axes(self) -> int:
        """Number of possible values of a single hash."""
        return 2 * self.width

    def _closeness(
        self, vectors: np.ndarray, table_idx: int, hash_idx: int
    ) -> np.ndarray:
        """Return the cosine similarity between each rotated vector and each signed axis."""
        rotated = np.zeros((self.width, len(vectors)), np.float32)
        rotated[: self.dimension] = vectors.T
        rng = np.random.default_rng([self.seed, table_idx, hash_idx])
        for signs in rng.choice(np.float32([-1, 1]), (_ROTATION_ROUNDS, self.width, 1)):
            rotated = hadamard_transform(rotated * signs)
        return np.hstack([rotated.T, -rotated.T])

    def buckets(self, vectors: np.ndarray, table_idx: int) -> np.ndarray:
        """Return each vector's bucket id in the given table. Bucket ids are unique across tables."""
        buckets = np.full(len(vectors), table_idx)
        for hash_idx in range(self.hashes):
            buckets = buckets * self.axes + self._closeness(
                vectors, table_idx, hash_idx
            ).argmax(axis=1)
        return buckets

    def probes(self, vectors: np.ndarray, table_idx: int, n_probes: int) -> np.ndarray:
        """Return each vector's top ``n_probes`` buckets by summed axis similarity, starting with its own bucket."""
        buckets = np.full((len(vectors), 1), table_idx)
        scores = np.zeros((len(vectors), 1), np.float32)
        for hash_idx in range(self.hashes):
            similarities = self._closeness(vectors, table_idx, hash_idx)
            axes = np.argsort(-similarities, axis=1, kind="stable")
            similarities = np.take_along_axis(similarities, axes, 1)
            # Prune candidates: the i-th best prefix with the j-th best axis is dominated by i * j - 1 other pairs.
            i, j = np.nonzero(
                np.outer(np.arange(1, scores.shape[1] + 1), np.arange(1, self.axes + 1))
                <= n_probes
            )
            candidate_scores = scores[:, i] + similarities[:, j]
            top_idx = np.argsort(-candidate_scores, axis=1, kind="stable")[:, :n_probes]
            scores = np.take_along_axis(candidate_scores, top_idx, 1)
            buckets = np.take_along_axis(
                buckets, i[top_idx], 1
            ) * self.axes + np.take_along_axis(axes, j[top_idx], 1)
        return buckets
