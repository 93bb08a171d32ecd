"""Spark SQL expressions and NumPy helpers that vector operators use to process `embedding`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# NaN sorts above infinity in Spark, and a null component makes the whole condition null.
IS_FINITE_VECTOR = "forall(embedding, x -> abs(x) < double('inf'))"
IS_FINITE_NONZERO_VECTOR = f"{IS_FINITE_VECTOR} AND exists(embedding, x -> x != 0)"
EMBEDDING_DIGEST = "struct(xxhash64(embedding) AS high, xxhash64(1, embedding) AS low)"


def to_matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def group_by_length(
    vectors: pa.ListArray | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by length and yield the row indices and matrix of each group."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        row_indices = np.flatnonzero(lengths == length)
        yield row_indices, to_matrix(vectors.take(row_indices))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row's largest magnitude to near 1, using a power of two to preserve precision."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows can have any nonzero magnitude."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
