"""Bit-sliced index arithmetic on integer columns stored as one bitmap per bit position.

See Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001). A bitmap is an array of 64-bit
words with one bit per row. Slices are ordered from the least to the most significant bit.
"""

import numpy as np


def bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis, which has one flag per row, into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    """Return the row indices of the set bits in ascending order."""
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def slice_attributes(values: np.ndarray) -> np.ndarray:
    """Bit-slice a non-negative [row, attribute] matrix into an [attribute, bit, word] array."""
    num_bits = max(int(values.max(initial=0)).bit_length(), 1)
    return np.stack(
        [bitmaps(values.T >> bit & 1 == 1) for bit in range(num_bits)], axis=1
    )


def weighted_sum(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each row's weighted sum of attributes as bit slices. Weights must be non-negative.

    Uses shift-and-add multiplication: each set bit of a weight adds the attribute's slices shifted
    by that bit's position. All bitmaps at a position are added at once and carry into the next.
    """
    _, num_bits, num_words = slices.shape
    weight_bits = np.arange(int(weights.max(initial=0)).bit_length())
    attributes, shifts = np.nonzero(weights[:, None] >> weight_bits & 1)
    num_sum_bits = (sum(weights.tolist()) * (2**num_bits - 1)).bit_length()
    sum_slices = np.zeros((num_sum_bits, num_words), np.uint64)
    carries = []
    for bit in range(num_sum_bits):
        in_range = (shifts <= bit) & (shifts > bit - num_bits)
        addends = np.concatenate(
            [slices[attributes[in_range], bit - shifts[in_range]], *carries]
        )
        sum_slices[bit], carries = _add_bitmaps(addends)
    return sum_slices


def top_rows(slices: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` candidate rows by value, breaking ties by lowest index.

    Scans from the most significant slice down. The tied rows with the current bit set are all
    selected if they fit within `k`; otherwise the tied rows without it are pruned. Rows still tied
    at the end have exactly equal values.
    """
    selected = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in slices[::-1]:
        tentative = selected | tied & bit_slice
        if np.bitwise_count(tentative).sum() > k:
            tied = tied & bit_slice
        else:
            selected, tied = tentative, tied & ~bit_slice
    top_indices = bitmap_to_indices(selected)
    return np.concatenate(
        [top_indices, bitmap_to_indices(tied)[: k - len(top_indices)]]
    )


def decode_values(slices: np.ndarray, row_indices: np.ndarray) -> list[int]:
    """Decode the exact integer values of the given rows from their bit slices."""
    bits = slices[:, row_indices // 64] >> (row_indices % 64).astype(np.uint64) & 1 == 1
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    return [int.from_bytes(value.tobytes(), "little") for value in packed]


def _add_bitmaps(addends: np.ndarray) -> tuple[np.ndarray | int, list[np.ndarray]]:
    """Add one bit position's bitmaps in threes with full adders, returning the sum and carries."""
    carries = []
    while len(addends) > 2:
        num_adders = len(addends) // 3
        a, b, c = addends[: 3 * num_adders].reshape(3, num_adders, -1)
        partial_sum = a ^ b
        carries.append(a & b | partial_sum & c)
        addends = np.concatenate([partial_sum ^ c, addends[3 * num_adders :]])
    if len(addends) == 2:
        carries.append(addends[:1] & addends[1:])
    return np.bitwise_xor.reduce(addends, axis=0), carries
