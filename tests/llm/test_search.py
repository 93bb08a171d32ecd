"""Test bit-sliced arithmetic and vector search against plain integer arithmetic."""

import math
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from dayzero.definitions import load_sql_definitions
from dayzero.llm import bit_slices
from dayzero.llm.reports import nearest_vectors
from dayzero.llm.search import BitSlicedIndex
from tests.compare import assert_same_rows
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns


def vectors(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    )


@settings(max_examples=150, deadline=None)
@given(
    rows=st.integers(1, 140),
    attributes=st.integers(1, 9),
    digits=st.integers(0, 53),
    count=st.integers(1, 8),
    seed=st.integers(0),
)
def test_weighted_sum_and_top_rows_are_exact(rows, attributes, digits, count, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2**digits, (rows, attributes))
    weights = rng.integers(0, 2**digits + 1, attributes)
    candidate_mask = rng.random(rows) < 0.8
    expected_sums = (values.astype(object) @ weights.astype(object)).tolist()

    sum_slices = bit_slices.weighted_sum(bit_slices.slice_attributes(values), weights)
    assert bit_slices.decode_values(sum_slices, np.arange(rows)) == expected_sums
    expected_rows = sorted(
        np.flatnonzero(candidate_mask), key=lambda row: (-expected_sums[row], row)
    )[:count]
    assert sorted(
        bit_slices.top_rows(sum_slices, bit_slices.bitmaps(candidate_mask), count)
    ) == sorted(expected_rows)


def test_top_k_across_blocks_handles_ties_and_invalid_rows(spark):
    rng = random.Random(4)
    valid_rows = [
        (n, rng.choices([-0.3, -0.001, 0.0, 0.5], k=3)) for n in range(-20, 150)
    ]
    valid_rows += [
        valid_rows[0],
        (200, [0.0] * 3),
        (201, [1e6, -1e6, 3.0]),
        (202, [1.0]),
        (203, [-2.0]),
    ]
    valid_rows += [(204, []), (205, [])]
    invalid_embeddings = [None, [1.0, None, 1.0], [math.nan] * 3, [math.inf, 1.0, 1.0]]
    df = vectors(
        spark, [*valid_rows, *enumerate(invalid_embeddings, 300), (None, [9.0] * 3)]
    )

    quantised = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    expected = []
    for query_id, query in dict(quantised).items():
        candidates = [
            (i, v) for i, v in quantised if i != query_id and len(v) == len(query)
        ]
        top_matches = sorted(
            (-int(np.dot(query, vector)), i) for i, vector in candidates
        )[:5]
        expected += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(top_matches, 1)
        ]

    result_df = BitSlicedIndex.build(df, block_rows=40).top_k(df, batch_rows=70)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


def test_scores_include_small_and_large_components(spark):
    rows = [(0, [1 / 256, 0.0]), (1, [1e14, 0.0]), (2, [1.0, 0.0]), (50, [0.0, 1e14])]
    df = vectors(spark, rows)
    result_df = BitSlicedIndex.build(df).top_k(df.filter("vec_id % 50 = 0"))
    expected = [(0, 1, 1, 256 * 10**14), (0, 2, 2, 256), (0, 3, 50, 0)]
    assert to_sorted_tuples(result_df) == expected + [
        (50, rank, rank - 1, 0) for rank in (1, 2, 3)
    ]


def test_large_terms_cancel_exactly_and_only_returned_scores_must_fit_int64(spark):
    embeddings = [
        [1.7e308, 1.7e308, 1.0],
        [1e300, -1e300, 2.0],
        [0.0, 0.0, 1.0],
        [-1.0, 0.0, 9.0],
    ]
    df = vectors(spark, list(enumerate(embeddings)))
    index = BitSlicedIndex.build(df)
    query_df = df.filter("vec_id = 0")
    assert to_sorted_tuples(index.top_k(query_df, k=2)) == [
        (0, 1, 1, 2**17),
        (0, 2, 2, 2**16),
    ]
    with pytest.raises(PySparkException, match="The score of 0 and 3 exceeds 64 bits"):
        index.top_k(query_df, k=3).collect()


def test_empty_table_returns_no_matches(spark):
    assert (
        BitSlicedIndex.build(vectors(spark, [])).top_k(vectors(spark, [])).count() == 0
    )


def test_nearest_vectors_matches_sql_definition(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(
            connection.sql(load_sql_definitions()["nearest_vectors"]).arrow()
        )
    assert_same_rows(nearest_vectors(spark, sample_dir), expected)
