"""Cross-polytope locality-sensitive hashing (LSH) of unit vectors, with multiprobe lookup.

See Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH for Angular
Distance" (2015). A vector is rotated and assigned to the nearest signed axis, a vertex of the
cross-polytope. That vertex is one digit of its hash code, and each digit uses its own rotation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Rounds of sign flips and Hadamard transforms needed to hash as well as a truly random rotation.
ROTATION_ROUNDS = 3
# Short vectors are zero-padded, since fewer dimensions would allow too few distinct rotations.
MIN_AXES = 16


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hash functions for LSH tables. A code is the table index followed by `bits` bits of digits."""

    tables: int
    bits: int
    seed: int = 0

    def affinities(self, vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """Return the cosine similarity of each unit vector (row) to each vertex (column) per digit.

        The last digit uses only as many axes as the remaining code bits can represent.
        """
        num_vectors, dim = vectors.shape
        digit_bits = (max(dim, MIN_AXES) - 1).bit_length() + 1
        padded = np.zeros((2 ** (digit_bits - 1), num_vectors), np.float32)
        padded[:dim] = vectors.T
        affinities = []
        for bit_offset in range(0, self.bits, digit_bits):
            rotated = rotate(
                padded, np.random.default_rng([self.seed, table, bit_offset])
            )
            projections = rotated[
                : 2 ** (min(digit_bits, self.bits - bit_offset) - 1)
            ].T
            affinities.append(np.concatenate([projections, -projections], axis=1))
        return affinities

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket code in every table."""
        codes = np.tile(np.arange(self.tables), (len(vectors), 1))
        for table in range(self.tables):
            for scores in self.affinities(vectors, table):
                codes[:, table] = codes[:, table] * scores.shape[1] + scores.argmax(
                    axis=1
                )
        return codes

    def reach(
        self, vectors: np.ndarray, row_indices: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        """Return the highest threshold at which `vectors[row_indices[i]]` probes any of `codes[i]`."""
        max_threshold = np.full(len(row_indices), -np.inf)
        for table in range(self.tables):
            prefixes = codes[:, table]
            total_score = 0.0
            is_own_bucket = True
            for scores in reversed(self.affinities(vectors, table)):
                prefixes, vertex = np.divmod(prefixes, scores.shape[1])
                total_score += scores[row_indices, vertex].astype(np.float64)
                is_own_bucket &= vertex == scores.argmax(axis=1)[row_indices]
            max_threshold = np.maximum(
                max_threshold, np.where(is_own_bucket, np.inf, total_score)
            )
        return max_threshold


def rotate(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply a pseudo-random rotation to column vectors whose dimension is a power of two."""
    for _ in range(ROTATION_ROUNDS):
        signs = rng.choice(np.array([-1, 1], columns.dtype), (len(columns), 1))
        columns = hadamard(columns * signs)
    return columns


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(n log n) additions."""
    dim = len(columns)
    columns = columns * dim**-0.5
    for level in range(dim.bit_length() - 1):
        halves = columns.reshape(2**level, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return columns


def probe(
    codes: np.ndarray, table: int, affinities: Sequence[np.ndarray], threshold: float
) -> np.ndarray:
    """Return the indices of the `codes` (sorted ascending) in the buckets that a query probes.

    A query probes its own bucket and every bucket whose digit affinities sum to at least
    `threshold`. Codes are built digit by digit, and a prefix is pruned once it matches no code or
    can't reach the threshold.
    """
    prefixes = np.array([table])
    slack = np.array(
        [max(sum(float(scores.max()) for scores in affinities) - threshold, 0.0)]
    )
    bits_left = sum(len(scores).bit_length() - 1 for scores in affinities)
    for scores in affinities:
        bits_left -= len(scores).bit_length() - 1
        costs = scores.max() - scores
        parents, vertices = np.nonzero(costs <= slack[:, None])
        prefixes = prefixes[parents] * len(scores) + vertices
        starts = codes.searchsorted(prefixes << bits_left)
        sizes = codes.searchsorted(prefixes + 1 << bits_left) - starts
        prefixes = prefixes[sizes > 0]
        slack = (slack[parents] - costs[vertices])[sizes > 0]
    return np.repeat(starts + sizes - sizes.cumsum(), sizes) + np.arange(sizes.sum())


def coarsen_affinities(affinities: Sequence[np.ndarray], bits: int) -> list[np.ndarray]:
    """Reduce affinities to the first `bits` bits of the codes, taking the maximum per prefix."""
    coarse = []
    for scores in affinities:
        prefix_bits = min(scores.shape[1].bit_length() - 1, bits)
        coarse.append(scores.reshape(len(scores), 2**prefix_bits, -1).max(axis=2))
        bits -= prefix_bits
    return coarse
