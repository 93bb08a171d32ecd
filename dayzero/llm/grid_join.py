"""Task-local part of the epsilon grid order join, run on two intervals of the sorted sequence."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dayzero.llm.vectors import to_matrix, rescale_vectors
from dayzero.operators.components import find_local_roots

LEAF_ROWS = 512
# Slack added to distance bounds so that rounding errors never prune a pair at the threshold.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Interval:
    """A contiguous range of same-dimension vectors in the sorted sequence.

    Attributes:
        nodes: Position of each vector in the sequence.
        copies: Number of input rows that have each vector.
        coordinates: Normalized vectors projected onto the top principal axes.
        vectors: The vectors, rescaled so that products cannot overflow or underflow.
        norms: Euclidean norms of the rescaled vectors.
    """

    nodes: np.ndarray
    copies: np.ndarray
    coordinates: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Interval":
        """Build an interval from rows of the sorted sequence."""
        rows = rows.sort_by("node")
        vectors = rescale_vectors(to_matrix(rows["embedding"].combine_chunks()))
        return cls(
            rows["node"].to_numpy(),
            rows["copies"].to_numpy(),
            to_matrix(rows["coordinates"].combine_chunks()),
            vectors,
            np.linalg.norm(vectors, axis=1),
        )

    def __len__(self) -> int:
        return len(self.nodes)

    def halves(self) -> list["Interval"]:
        """Split the interval into its first and second half."""
        slices = slice(len(self) // 2), slice(len(self) // 2, None)
        return [
            Interval(*(values[half] for values in vars(self).values()))
            for half in slices
        ]


def epsilon(threshold: float) -> float:
    """Return the distance beyond which unit vectors have a cosine similarity below `threshold`."""
    return float(np.sqrt(2 - 2 * threshold + ROUNDING_TOLERANCE))


def join_blocks(blocks: list[pa.Table], threshold: float) -> pa.Table:
    """Run a similarity join between two blocks, or a self-join on a single block.

    Returns each matched `node`, its number of matching rows (`links`), and a `neighbour`, the root
    of its local connected component, which preserves all connectivity found here.
    """
    results = [np.zeros((3, 0), np.int64)]
    for dim in pc.unique(blocks[0]["length"]):
        sides = [block.filter(pc.field("length") == dim) for block in blocks]
        if all(map(len, sides)):
            intervals = [Interval.of(side) for side in sides]
            results += _join_intervals(intervals[0], intervals[-1], threshold)
    matched_nodes, neighbours, partial_counts = np.concatenate(results, axis=1)
    nodes, roots = find_local_roots(matched_nodes, neighbours)
    match_counts = np.zeros(len(nodes), np.int64)
    np.add.at(match_counts, np.searchsorted(nodes, matched_nodes), partial_counts)
    return pa.table({"node": nodes, "neighbour": roots, "links": match_counts})


def _join_intervals(
    one: Interval, other: Interval, threshold: float
) -> Iterator[np.ndarray]:
    """Recursively split two intervals until they can be pruned or are small enough to compare."""
    if _bounding_box_distance(one.coordinates, other.coordinates) > epsilon(threshold):
        return
    if max(len(one), len(other)) <= LEAF_ROWS:
        yield from _compare(one, other, threshold)
        return
    if one is other:
        low, high = one.halves()
        pairs = [(low, low), (low, high), (high, high)]
    else:
        shorter, longer = sorted((one, other), key=len)
        pairs = [(shorter, half) for half in longer.halves()]
    for pair in pairs:
        yield from _join_intervals(*pair, threshold)


def _bounding_box_distance(one: np.ndarray, other: np.ndarray) -> float:
    """Return the distance between the bounding boxes of two sets of points."""
    gaps = np.maximum(
        one.min(axis=0) - other.max(axis=0), other.min(axis=0) - one.max(axis=0)
    )
    return np.linalg.norm(gaps.clip(min=0))


def _compare(one: Interval, other: Interval, threshold: float) -> Iterator[np.ndarray]:
    """Compare two leaf intervals pairwise and yield matched nodes, roots and match counts."""
    similarities = one.vectors @ other.vectors.T
    similarities /= np.outer(one.norms, other.norms)
    is_match = similarities >= threshold
    if one is other:
        is_match = np.triu(is_match, 1)
    if is_match.any():
        left, right = np.nonzero(is_match)
        nodes, roots = find_local_roots(one.nodes[left], other.nodes[right])
        match_counts = np.zeros(len(nodes), np.int64)
        for side, counts in (
            (one, is_match @ other.copies),
            (other, one.copies @ is_match),
        ):
            match_counts[np.searchsorted(nodes, side.nodes[counts > 0])] += counts[
                counts > 0
            ]
        yield np.stack([nodes, roots, match_counts])
