"""Meet-in-the-middle Hamming distance self-join for 64-bit fingerprints.

Two fingerprints are within a given radius if and only if some bit-flipped variant is within half
that radius of both. Each fingerprint therefore emits all its variants (2,081 for a radius of 4),
and equal variants are grouped. The shuffle key is a variant's `stem`, its low-order bits. Variants
of a fingerprint that share a stem go to the same partition, so they are shuffled as a single row
and expanded afterwards.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lit

from dayzero.functions.expressions import Sql, named_columns
from dayzero.operators.components import find_local_roots
from dayzero.operators.skew import shuffle_partitions
from dayzero.sources.workspace import fresh_path, written

BITS = 64
# Maximum number of variants a task expands at once. An average stem has at most a quarter of this.
STEM_VARIANTS = 2_000_000
# Number of bits added to a stem that exceeds the limit.
STEM_STEP = 8
MAX_BROADCAST_STEMS = 1_000_000


def find_hamming_links(
    fingerprints: DataFrame, radius: int, max_variants: int = STEM_VARIANTS
) -> DataFrame:
    """Return edges (`node`, `neighbour`) between the distinct values of `fingerprint`.

    The edges form the same connected components as all pairs within `radius` would, without
    materializing those pairs.
    """
    stems = reduce(
        DataFrame.union, _routed(fingerprints, math.ceil(radius / 2), max_variants)
    )
    # A row can expand to thousands of variants, so Spark must not coalesce partitions by size.
    return (
        stems.repartition(shuffle_partitions(stems), "stem_bits", "stem")
        .groupBy("stem_bits", "stem")
        .applyInArrow(
            lambda group: _link_by_shared_variant(group, radius),
            "node BIGINT, neighbour BIGINT",
        )
    )


def generate_flip_masks(low: int, high: int, max_flips: int) -> np.ndarray:
    """Return all masks with at most `max_flips` bits set in [low, high), ordered by popcount."""
    single_bits = np.uint64(1) << np.arange(low, high, dtype=np.uint64)
    masks_by_popcount = [np.zeros(1, np.uint64)]
    for _ in range(max_flips):
        masks = masks_by_popcount[-1][:, None]
        masks_by_popcount.append((masks | single_bits)[masks < single_bits])
    return np.concatenate(masks_by_popcount).view(np.int64)


def hamming_ball_size(num_bits: int, max_flips: int) -> int:
    """Count the ways to flip at most `max_flips` of `num_bits` bits."""
    return sum(math.comb(num_bits, flips) for flips in range(max_flips + 1))


def _routed(
    fingerprints: DataFrame, max_flips: int, max_variants: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of `fingerprint`, `stem` and `stem_bits` covering each variant exactly once.

    Near-duplicates cause skew because they share stems. Hot stems are split by adding bits until
    none exceeds `max_variants`. A 64-bit stem is a single variant, which few fingerprints can share.
    """
    work_dir = fresh_path(fingerprints.sparkSession, "stems")
    num_variants = fingerprints.count() * hamming_ball_size(BITS, max_flips)
    prev_bits = 0
    bits = min(max((4 * num_variants // max_variants).bit_length(), STEM_STEP), BITS)
    stems = fingerprints.select("fingerprint", *named_columns(stem="0L"))
    while True:
        masks = lit(generate_flip_masks(prev_bits, bits, max_flips))
        valid_masks = F.slice(
            masks, 1, expr(_count_variants(prev_bits, bits - prev_bits, max_flips))
        )
        stems = stems.select("*", explode(valid_masks).alias("mask")).select(
            "fingerprint",
            *named_columns(
                stem=f"stem | (fingerprint & {_bit_range_mask(prev_bits, bits)}) ^ mask",
                stem_bits=str(bits),
            ),
        )
        hot_stems = written(
            stems.groupBy("stem")
            .agg(
                *named_columns(
                    variants=f"sum({_count_variants(bits, BITS - bits, max_flips)})"
                )
            )
            .filter(f"variants > {max_variants} AND {bits} < {BITS}"),
            f"{work_dir}/crowded-{bits}",
        )
        num_hot_stems = hot_stems.count()
        if not num_hot_stems:
            yield stems
            return
        hot_stems = (
            broadcast(hot_stems) if num_hot_stems <= MAX_BROADCAST_STEMS else hot_stems
        )
        yield stems.join(hot_stems, "stem", "left_anti").select(stems.columns)
        stems = written(
            stems.join(hot_stems, "stem", "left_semi"), f"{work_dir}/rows-{bits}"
        )
        prev_bits = bits
        bits = min(bits + STEM_STEP, BITS)


def _bit_range_mask(low: int, high: int) -> Sql:
    return f"({np.uint64(2**high - 2**low).view(np.int64)}L)"


def _count_variants(stem_bits: int, extra_bits: int, max_flips: int) -> Sql:
    """Build SQL counting a row's valid masks over `extra_bits`, given the flips in its stem."""
    mask_counts = ", ".join(
        str(hamming_ball_size(extra_bits, max_flips - used))
        for used in range(max_flips + 1)
    )
    return f"array({mask_counts})[bit_count((fingerprint & {_bit_range_mask(0, stem_bits)}) ^ stem)]"


def _link_by_shared_variant(group: pa.Table, radius: int) -> pa.Table:
    """Expand the variants of one stem and return edges between fingerprints that share a variant.

    Each fingerprint is paired with the one closest to the variant. If two fingerprints are within
    `radius` via this variant, both are within `radius` of the closest, so connectivity is preserved.
    """
    fingerprints = group["fingerprint"].to_numpy().view(np.uint64)
    bits = group["stem_bits"][0].as_py()
    stem = group["stem"].to_numpy().view(np.uint64)[0]
    base_variants = fingerprints & np.uint64(2**BITS - 2**bits) | stem
    remaining_flips = math.ceil(radius / 2) - np.bitwise_count(
        base_variants ^ fingerprints
    )
    variants, row_indices = [], []
    for max_flips in np.unique(remaining_flips):
        masks = generate_flip_masks(bits, BITS, max_flips).view(np.uint64)
        indices = np.flatnonzero(remaining_flips == max_flips).astype(np.int32)
        variants.append((base_variants[indices, None] ^ masks).ravel())
        row_indices.append(np.repeat(indices, len(masks)))
    variants = np.concatenate(variants)
    row_indices = np.concatenate(row_indices)

    order = np.argsort(variants)
    equals_next = np.diff(variants[order]) == 0
    duplicate_indices = order[
        np.append(equals_next, False) | np.insert(equals_next, 0, False)
    ]
    variants = variants[duplicate_indices]
    row_indices = row_indices[duplicate_indices]
    _, starts, sizes = np.unique(variants, return_index=True, return_counts=True)
    distances = np.bitwise_count(variants ^ fingerprints[row_indices]).astype(np.int64)
    closest_indices = np.repeat(
        np.minimum.reduceat(distances << 32 | row_indices, starts) & 0xFFFFFFFF, sizes
    )

    pairs = pa.array(closest_indices << 32 | row_indices).unique().to_numpy()
    left = fingerprints[pairs >> 32]
    right = fingerprints[pairs & 0xFFFFFFFF]
    is_match = np.bitwise_count(left ^ right) <= radius
    nodes, roots = find_local_roots(
        left[is_match].view(np.int64), right[is_match].view(np.int64)
    )
    return pa.table({"node": nodes, "neighbour": roots}).filter(nodes != roots)
