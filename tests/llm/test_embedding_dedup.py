"""Test the grid order join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa

from dayzero.llm import grid_join
from dayzero.llm.embedding_dedup import embedding_groups, find_candidate_block_pairs
from dayzero.llm.reports import near_duplicate_vectors
from tests.llm.corpus import (
    components,
    read_table_rows,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.plans import get_file_mtimes


def vectors(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    )


def reference_dedup(ids: list[int], points: np.ndarray) -> list[tuple]:
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(points), dtype=bool
    )
    groups = components(ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency)))
    counts = adjacency.sum(axis=1).tolist()
    return to_sorted_tuples(
        (i, n, min(groups[i]), i == min(groups[i])) for i, n in zip(ids, counts)
    )


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(grid_join, "LEAF_ROWS", 8)
    rng = np.random.default_rng(3)
    base_points = rng.normal(size=(300, 10)) * [4, 3, 2, *[0.6] * 7]
    dense_cluster = base_points[0] + rng.normal(size=(100, 10)) * 0.5
    points = np.concatenate(
        [base_points, dense_cluster, base_points[[1] * 200], base_points[:20] * 8]
    )
    ids = rng.permutation(len(points)).tolist()
    df = vectors(spark, list(zip(ids, points.tolist())))
    actual = embedding_groups(df, grid_axes=3, block_rows=40)
    assert to_sorted_tuples(actual) == reference_dedup(ids, points)


def test_report_matches_brute_force_and_cleans_up_intermediate_vectors(spark, samples):
    ids, points = zip(
        *read_table_rows(samples / "sf0.1", "embeddings", "vec_id", "embedding")
    )
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = get_file_mtimes(checkpoint_dir)
    report = near_duplicate_vectors(spark, str(samples / "sf0.1"))
    assert to_sorted_tuples(report) == reference_dedup(ids, np.array(points))
    assert all(
        "vector-groups" in str(file)
        for file in get_file_mtimes(checkpoint_dir).keys() - files_before
    )


def test_edge_case_vectors_and_pair_exactly_at_threshold(spark):
    at_threshold = [(1, [1.0, 0.0, 0.0, 0.0, 0.0]), (2, [19.0, 6.0, 1.0, 1.0, 1.0])]
    extreme = [(3, [1e300, 1e300]), *[(4, [1e-320, 1e-320])] * 2, (None, [1.0, 1.0])]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, math.inf],
    ] * 2
    singletons = [(5, [19.0, -6.0, -1.0, -1.0, -1.001]), *enumerate(invalid, 6)]
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *((i, 3, 3, i == 3) for i, _ in extreme),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _ in singletons]
    actual = embedding_groups(vectors(spark, at_threshold + extreme + singletons))
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(vectors(spark, [])).count() == 0


def test_collinear_blocks_are_paired_only_with_neighbours(spark):
    line = spark.range(200).selectExpr(
        "id DIV 2 AS block", "array(id / 2, 0D) AS coordinates"
    )
    expected = [(a, b) for a in range(100) for b in (a, a + 1) if b < 100]
    assert to_sorted_tuples(
        find_candidate_block_pairs(line, blocks=100, axes=2, reach=0.6)
    ) == to_sorted_tuples(expected)


def test_join_blocks_prunes_distant_points_on_a_circle(monkeypatch):
    comparison_counts = []

    def count_pairs(left, right, _):
        comparison_counts.append(len(left) * len(right))
        return []

    monkeypatch.setattr(grid_join, "LEAF_ROWS", 16)
    monkeypatch.setattr(grid_join, "_compare", count_pairs)
    circle = [[math.cos(n / 163), math.sin(n / 163)] for n in range(1_024)]
    constant_columns = {name: [2] * 1_024 for name in ("copies", "length")}
    table = pa.table(
        {"node": range(1_024), "embedding": circle, "coordinates": circle}
        | constant_columns
    )
    grid_join.join_blocks([table], 0.95)
    assert 0 < sum(comparison_counts) < 0.2 * 1_024**2 / 2
