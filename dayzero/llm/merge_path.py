"""Align two tokenizations of the same bytes using merge-path partitioning.

See Odeh, Green, Mwassi, Shmueli and Birk, "Merge Path: Parallel Merging Made Simple" (2012).
Merging the end offsets of A's and B's tokens traces a path through the grid of token pairs, where
each point is an overlapping A token and B token. A binary search along a diagonal finds where the
path crosses it without traversing the path. Evenly spaced diagonals therefore split the path into
independent, equal-sized partitions that can be merged in parallel.
"""

from typing import NamedTuple

import numpy as np

PIECE_STEPS = 64
END_SENTINEL = np.iinfo(np.int64).max


class Overlaps(NamedTuple):
    """Pairs of overlapping A and B tokens, ordered by byte offset.

    Attributes:
        a: Index of each pair's A token.
        b: Index of each pair's B token.
        closes: Whether both tokens end at the same offset, which ends an alignment group.
    """

    a: np.ndarray
    b: np.ndarray
    closes: np.ndarray


def overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, partition_size: int = PIECE_STEPS
) -> Overlaps:
    """Find overlapping tokens from two increasing arrays of end offsets with the same last value.

    Groups that span partitions need no handling beyond concatenation: a group left open by one
    partition continues until the first closing pair in a later one.
    """
    num_steps = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, num_steps, partition_size)
    merged = _merge_partitions(
        a_ends,
        b_ends,
        diagonals,
        find_diagonal_splits(a_ends, b_ends, diagonals),
        partition_size,
    )
    a_indices, is_group_end = (matrix.T.ravel()[:num_steps] for matrix in merged)
    # A shared end offset takes one step per side. Drop the second, which may be in the next partition.
    positions = np.flatnonzero(~np.roll(is_group_end, 1))
    return Overlaps(
        a_indices[positions], positions - a_indices[positions], is_group_end[positions]
    )


def find_diagonal_splits(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, count A's offsets among the first d merged. On ties, A comes first."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_before_split = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active[is_before_split]] = mid[is_before_split] + 1
        high[active[~is_before_split]] = mid[~is_before_split]
    return low


def _merge_partitions(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    diagonals: np.ndarray,
    a_starts: np.ndarray,
    num_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partitions in lockstep, returning A indices and group-end flags by [step, partition]."""
    a_ends = np.append(a_ends, np.full(num_steps, END_SENTINEL))
    b_ends = np.append(b_ends, END_SENTINEL)
    a_indices, is_group_end = (
        np.empty((num_steps, len(a_starts)), dtype) for dtype in (np.int64, bool)
    )
    a_cursor = a_starts
    for step in range(num_steps):
        a_end = a_ends[a_cursor]
        b_end = b_ends[diagonals + step - a_cursor]
        a_indices[step], is_group_end[step] = a_cursor, a_end == b_end
        a_cursor = a_cursor + (a_end <= b_end)
    return a_indices, is_group_end
