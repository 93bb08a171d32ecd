"""Exact maximum inner product search over quantised vectors using a bit-sliced index."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dayzero.functions.expressions import named_columns
from dayzero.llm import bit_slices
from dayzero.llm.vectors import IS_FINITE_VECTOR
from dayzero.operators.ranking import top_per_group
from dayzero.operators.skew import shuffle_partitions
from dayzero.sources.workspace import fresh_path, written

BLOCK_SCHEMA = "length INT, block BIGINT, vec_ids ARRAY<BIGINT>, lowest STRING, digits INT, slices BINARY"
MATCH_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DECIMAL(38, 0)"
MIN_QUERIES = 64
# Components below this magnitude use int64; larger ones use Python's arbitrary-precision integers.
NARROW_LIMIT = 2**61
# Scores are clamped to this magnitude, which signals a 64-bit overflow.
OVERFLOW_LIMIT = 2**64


@dataclass(frozen=True)
class BitSlicedIndex:
    """A vector index of bitmap blocks, with each component x quantised to floor(scale * x).

    Rows are skipped if `vec_id` is null, or if `embedding` is null or has a null or non-finite
    component. The number of slices grows to fit components of any magnitude, and two empty
    vectors score 0. Other columns are ignored. An empty table produces no matches.
    """

    blocks: DataFrame
    block_count: int
    scale: float

    @classmethod
    def build(
        cls, embeddings: DataFrame, scale: float = 256, block_rows: int = 32_768
    ) -> "BitSlicedIndex":
        """Build the index and materialise it in the shared directory for reuse across searches."""
        block_count = max(math.ceil(embeddings.count() / block_rows), 1)
        blocks = (
            _filter_valid_embeddings(embeddings)
            .select(
                "*",
                *named_columns(
                    block=f"pmod(xxhash64(vec_id, spark_partition_id()), {block_count})"
                ),
            )
            .groupBy("length", "block")
            .applyInArrow(lambda rows: _build_index_block(rows, scale), BLOCK_SCHEMA)
        )
        return cls(
            written(blocks, fresh_path(blocks.sparkSession, "bit-slices")),
            block_count,
            scale,
        )

    def top_k(
        self, queries: DataFrame, k: int = 5, batch_rows: int = 4_096
    ) -> DataFrame:
        """Return each query's top `k` inner products as `query_id`, `rank`, `vec_id` and `score`.

        Candidates are indexed vectors of the same dimension, excluding the query's own id.
        Duplicate rows are separate candidates, and ties are broken by ascending `vec_id`. Queries
        are deduplicated by id, keeping the smallest vector. The job fails with an error if a top
        `k` score overflows 64 bits.

        Each query batch is joined to each block once, and each pair emits up to `k` rows per query.
        """
        # Large batches minimise index replication. Use smaller ones only to keep all tasks busy.
        query_count = queries.count()
        num_partitions = shuffle_partitions(queries)
        min_batches = min(
            num_partitions // self.block_count, query_count // MIN_QUERIES
        )
        batch_count = max(math.ceil(query_count / batch_rows), min_batches, 1)
        query_batches = (
            _filter_valid_embeddings(queries)
            .groupBy("vec_id")
            .agg(*named_columns(vector="min(vector)"))
            .groupBy(
                *named_columns(
                    length="size(vector)",
                    batch=f"pmod(xxhash64(vec_id), {batch_count})",
                )
            )
            .agg(*named_columns(queries="collect_list(struct(vec_id, vector))"))
            .select(
                "*",
                *named_columns(block=f"explode(sequence(0L, {self.block_count - 1}))"),
            )
        )
        blocks = self.blocks.select(
            "*", *named_columns(batch=f"explode(sequence(0L, {batch_count - 1}))")
        )
        # Joined rows are small but CPU-intensive, so Spark must not coalesce partitions by size.
        join_keys = ["length", "block", "batch"]
        scale = self.scale
        matches = (
            blocks.repartition(num_partitions, *join_keys)
            .join(
                query_batches.repartition(num_partitions, *join_keys).hint("merge"),
                join_keys,
            )
            .mapInArrow(lambda batches: _search(batches, k, scale), MATCH_SCHEMA)
        )
        error_message = (
            "format_string('The score of %d and %d exceeds 64 bits.', query_id, vec_id)"
        )
        score = f"coalesce(try_cast(score AS BIGINT), raise_error({error_message}))"
        return top_per_group(matches, "query_id", "score DESC, vec_id", k).select(
            "query_id",
            *named_columns(rank="rank_no"),
            "vec_id",
            *named_columns(score=score),
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = "CAST(embedding AS ARRAY<DOUBLE>)"
    return embeddings.filter(f"vec_id IS NOT NULL AND {IS_FINITE_VECTOR}").select(
        *named_columns(vec_id="bigint(vec_id)", length="size(embedding)", vector=vector)
    )


def _is_narrow(values: np.ndarray, scale: float) -> np.ndarray:
    return (np.abs(values) < NARROW_LIMIT / scale).all(axis=-1)


def _quantise(values: np.ndarray, scale: float) -> np.ndarray:
    """Compute floor(scale * x) for each component, even if the product overflows float64."""

    def quantise_wide(x: float) -> int:
        return math.floor(
            x * scale if math.isfinite(x * scale) else Fraction(x) * Fraction(scale)
        )

    if _is_narrow(values, scale).all():
        return np.floor(values * scale).astype(np.int64)
    return np.frompyfunc(quantise_wide, 1, 1)(values)


def _build_index_block(rows: pa.Table, scale: float) -> pa.Table:
    """Build one index block, sorted by id, storing components as offsets from their minimum.

    Rows with wide components go in a separate part, so the other rows need no extra slices.
    """
    rows, dim = rows.sort_by("vec_id"), rows["length"][0].as_py()
    vectors = pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), dim)
    is_narrow, parts = _is_narrow(vectors, scale), []
    for mask in filter(np.any, (is_narrow, ~is_narrow)):
        values = _quantise(vectors[mask], scale)
        min_value = values.min() if values.size else 0
        slices = bit_slices.slice_attributes(values - min_value)
        part = {
            "length": rows["length"][:1],
            "block": rows["block"][:1],
            "vec_ids": [rows["vec_id"].to_numpy()[mask]],
            "lowest": [str(min_value)],
            "digits": np.int32([slices.shape[1]]),
            "slices": [slices.tobytes()],
        }
        parts.append(pa.table(part))
    return pa.concat_tables(parts)


def _search(
    batches: Iterator[pa.RecordBatch], k: int, scale: float
) -> Iterator[pa.RecordBatch]:
    types = pa.int64(), pa.int64(), pa.decimal128(38, 0)
    for batch in batches:
        for joined_row in batch.to_struct_array():
            if columns := list(zip(*_top_k_in_block(joined_row, k, scale))):
                arrays = list(map(pa.array, columns, types))
                yield pa.record_batch(arrays, names=["query_id", "vec_id", "score"])


def _top_k_in_block(
    joined_row: pa.StructScalar, k: int, scale: float
) -> Iterator[tuple[int, ...]]:
    """Yield the top `k` matches in one index block for each query in a batch.

    A negative weight is handled by applying its magnitude to the attribute's bitwise complement.
    This and the block's `lowest` offset shift all of a query's scores by the same constant, which
    is corrected after ranking.
    """
    vec_ids = joined_row["vec_ids"].values.to_numpy()
    min_value = int(joined_row["lowest"].as_py())
    shape = (
        joined_row["length"].as_py(),
        joined_row["digits"].as_py(),
        math.ceil(len(vec_ids) / 64),
    )
    slices = np.frombuffer(joined_row["slices"].as_py(), "<u8").reshape(shape)
    slices_by_sign = np.stack([slices, ~slices])
    attributes = np.arange(len(slices))
    max_encoded = 2 ** slices.shape[1] - 1
    for query in joined_row["queries"].as_py():
        weights = _quantise(np.array(query["vector"]), scale)
        score_slices = bit_slices.weighted_sum(
            slices_by_sign[1 * (weights < 0), attributes], np.abs(weights)
        )
        shift = sum(
            weight * min_value + min(weight, 0) * max_encoded
            for weight in weights.tolist()
        )
        top_indices = bit_slices.top_rows(
            score_slices, bit_slices.bitmaps(vec_ids != query["vec_id"]), k
        )
        for vec_id, value in zip(
            vec_ids[top_indices].tolist(),
            bit_slices.decode_values(score_slices, top_indices),
        ):
            yield query["vec_id"], vec_id, min(
                max(value + shift, -OVERFLOW_LIMIT), OVERFLOW_LIMIT
            )
