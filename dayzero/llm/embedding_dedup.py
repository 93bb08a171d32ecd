"""Near-duplicate embedding detection with an exact epsilon grid order join (Boehm et al., 2001).

Normalized vectors are projected onto their top principal axes and sorted by grid cell, where the
cell width is the maximum distance of a match. Each interval of the sorted sequence then has a small
bounding box. Projection never increases distances, so intervals whose boxes are more than epsilon
apart cannot match. Spark splits and prunes interval pairs down to block level, and tasks continue
the recursion locally. Each block is written once to shared storage and read directly by the tasks,
so shuffle size grows only linearly.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    desc,
    explode,
    floor,
    sequence,
    size,
    transform,
)

from dayzero.functions.expressions import named_columns
from dayzero.llm.arrays import build_list_array
from dayzero.llm.grid_join import epsilon, join_blocks
from dayzero.llm.groups import with_component_id
from dayzero.llm.vectors import (
    EMBEDDING_DIGEST,
    IS_FINITE_NONZERO_VECTOR,
    normalize_vectors,
    to_matrix,
)
from dayzero.operators.skew import salted_join, shuffle_partitions
from dayzero.sources.folders import Folder
from dayzero.sources.workspace import fresh_path, scratch, written

# Number of sub-intervals that Spark splits an interval into at each level.
FAN_OUT = 8
SMALL_BLOCK_ROWS = 8_192
MAX_BLOCK_COMPONENTS = 2**22


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    grid_axes: int = 8,
    block_rows: int | None = None,
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows match if the cosine similarity of their `embedding`s, in double precision, is at least
    `threshold`. `n_links` counts the other rows that match directly, `component_id` is the smallest
    id in the row's connected component, and `kept` marks the row with that id. Identical vectors
    are deduplicated before the join, and matching pairs are never materialized outside a task.

    A vector that is null, empty or zero, or has a null or non-finite component, matches nothing.
    Vectors of different dimensions never match. Every input row produces one output row, even if
    its id is duplicated or null, so empty input gives empty output. Other columns are ignored.
    """
    input_df = embeddings.select(
        "embedding",
        *named_columns(
            vec_id="bigint(vec_id)",
            digest=f"IF({IS_FINITE_NONZERO_VECTOR}, {EMBEDDING_DIGEST}, NULL)",
        ),
    )
    output_path = fresh_path(embeddings.sparkSession, "vector-groups")
    with scratch(embeddings.sparkSession, "grid-join") as work_dir:
        distinct_df = written(
            input_df.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                *named_columns(
                    embedding="first(embedding)",
                    first_id="min(vec_id)",
                    copies="count(*)",
                )
            )
            .withColumn("length", size("embedding")),
            f"{work_dir}/distinct",
        )
        num_vectors, avg_dim = distinct_df.agg(count("*"), avg("length")).first()
        block_rows = block_rows or _choose_block_size(
            num_vectors, avg_dim or 1, shuffle_partitions(input_df)
        )
        num_blocks = max(math.ceil(num_vectors / block_rows), 1)
        blocks_dir = Folder(embeddings.sparkSession, f"{work_dir}/blocks")
        sorted_df = _store_in_grid_order(
            distinct_df, blocks_dir, num_blocks, grid_axes, epsilon(threshold)
        )
        pairs = find_candidate_block_pairs(
            sorted_df, num_blocks, grid_axes, epsilon(threshold)
        )
        edges = written(
            _join_block_pairs(pairs, blocks_dir.uri, threshold), f"{work_dir}/links"
        )
        digest_stats = written(
            with_component_id(
                sorted_df.select("node", "digest", "first_id", "copies"), edges
            )
            .join(
                edges.groupBy("node").agg(*named_columns(links="sum(links)")),
                "node",
                "left",
            )
            .select(
                "digest",
                "component_id",
                *named_columns(n_links="coalesce(links, 0) + copies - 1"),
            ),
            output_path,
        )
    return (
        salted_join(input_df.drop("embedding"), digest_stats, ["digest"], "left")
        .select(
            "vec_id",
            *named_columns(
                n_links="coalesce(n_links, 0)",
                component_id="coalesce(component_id, vec_id)",
            ),
        )
        .select("*", *named_columns(kept="vec_id <=> component_id"))
    )


def find_candidate_block_pairs(
    sorted_df: DataFrame, blocks: int, axes: int, reach: float
) -> DataFrame:
    """Return block pairs (`first` <= `second`) whose bounding boxes are at most `reach` apart.

    Starts with the whole sequence paired with itself and splits only pairs that survive pruning.
    """
    bound_exprs = {
        bound: f"array({', '.join(f'{agg_func}({bound}[{axis}])' for axis in range(axes))})"
        for bound, agg_func in (("low", "min"), ("high", "max"))
    }
    points = sorted_df.select(
        "block", *named_columns(low="coordinates", high="coordinates")
    )
    boxes = written(
        points.groupBy("block").agg(*named_columns(**bound_exprs)),
        fresh_path(sorted_df.sparkSession, "boxes"),
    )
    squared_distance = " + ".join(
        f"power(greatest(a.low[{axis}] - b.high[{axis}], b.low[{axis}] - a.high[{axis}], 0), 2)"
        for axis in range(axes)
    )
    pairs = boxes.filter("block = 0").select(
        *named_columns(first="block", second="block")
    )
    width = 1
    while width < blocks:
        width *= FAN_OUT
    while width > 1:
        width //= FAN_OUT
        intervals = boxes.groupBy(*named_columns(number=f"block DIV {width}")).agg(
            *named_columns(**bound_exprs)
        )
        for side, box_col in (("first", "a"), ("second", "b")):
            child_ids = sequence(col(side) * FAN_OUT, col(side) * FAN_OUT + FAN_OUT - 1)
            side_boxes = intervals.select(
                *named_columns(**{side: "number", box_col: "struct(low, high)"})
            )
            pairs = pairs.withColumn(side, explode(child_ids)).join(side_boxes, side)
        pairs = pairs.filter(
            f"first <= second AND {squared_distance} <= {reach**2}D"
        ).drop("a", "b")
    return pairs.select("first", "second")


def _join_block_pairs(pairs: DataFrame, blocks_uri: str, threshold: float) -> DataFrame:
    """Join block pairs. Only block ids are shuffled; each task reads the blocks it needs."""

    def join_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(blocks_uri)

        @lru_cache(maxsize=2)
        def read_block(block_id: int) -> pa.Table:
            return pq.read_table(
                f"{root}/block={block_id}", filesystem=fs, use_threads=False
            )

        for pair in chain.from_iterable(batch.to_pylist() for batch in batches):
            block_ids = sorted(set(pair.values()))
            yield from join_blocks(
                [*map(read_block, block_ids)], threshold
            ).to_batches()

    # Block pairs are tiny but expensive to process, so Spark must not coalesce partitions by size.
    return (
        pairs.repartition(shuffle_partitions(pairs), "first", "second")
        .sortWithinPartitions("first", "second")
        .mapInArrow(join_pairs, "node BIGINT, neighbour BIGINT, links BIGINT")
    )


def _choose_block_size(num_vectors: int, avg_dim: float, num_tasks: int) -> int:
    """Choose the number of rows per block.

    Larger blocks mean fewer reads, but each task should get a few pairs that fit in memory.
    """
    target_rows = max(num_vectors // math.isqrt(8 * num_tasks), SMALL_BLOCK_ROWS)
    return min(target_rows, math.ceil(MAX_BLOCK_COMPONENTS / avg_dim))


def _store_in_grid_order(
    vectors: DataFrame, folder: Folder, blocks: int, num_axes: int, cell_width: float
) -> DataFrame:
    """Add `coordinates` and write the vectors in grid cell order, partitioned by block.

    `node` increases in that order. The secondary sort keys spread a skewed cell across blocks.
    """
    cells = transform("coordinates", lambda x: floor(x / cell_width))
    sort_keys = "length", cells, "coordinates", "digest"
    sorted_df = (
        vectors.withColumn(
            "coordinates",
            _project_onto_axes(_compute_principal_axes(vectors, num_axes)),
        )
        .repartitionByRange(blocks, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            "*",
            *named_columns(
                block="spark_partition_id()", node="monotonically_increasing_id()"
            ),
        )
    )
    sorted_df.write.partitionBy("block").parquet(folder.path)
    return vectors.sparkSession.read.schema(sorted_df.schema).parquet(folder.path)


def _compute_principal_axes(vectors: DataFrame, num_axes: int) -> np.ndarray:
    """Return the top PCA axes, as columns, of normalized vectors of the most common dimension."""
    most_common = (
        vectors.groupBy("length").count().orderBy(desc("count"), "length").first()
    )
    dim, num_rows = most_common or (0, 0)

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim + 1, dim + 1))
        for batch in filter(len, batches):
            unit_vectors = normalize_vectors(to_matrix(batch["embedding"]))
            augmented = np.pad(unit_vectors, [(0, 0), (0, 1)], constant_values=1)
            sums += augmented.T @ augmented
        yield pa.record_batch({"entry": np.flatnonzero(sums), "value": sums[sums != 0]})

    entries = (
        vectors.filter(col("length") == dim)
        .select("embedding")
        .mapInArrow(sum_moments, "entry BIGINT, value DOUBLE")
        .groupBy("entry")
        .agg(*named_columns(value="sum(value)"))
        .toArrow()
    )
    means = np.zeros((dim + 1, dim + 1))
    means.flat[entries["entry"].to_numpy()] = entries["value"].to_numpy() / max(
        num_rows, 1
    )
    covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    axes = np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :num_axes]
    return np.pad(axes, [(0, 0), (0, num_axes - axes.shape[1])])


def _project_onto_axes(axes: np.ndarray) -> Column:
    """Project normalized embeddings onto `axes`. Vectors of other dimensions map to the origin."""

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        has_same_dim = pc.list_value_length(vectors).to_numpy() == len(axes)
        points = np.zeros((len(vectors), axes.shape[1]))
        if has_same_dim.any():
            points[has_same_dim] = (
                normalize_vectors(to_matrix(vectors.filter(has_same_dim))) @ axes
            )
        return build_list_array(
            np.arange(len(vectors) + 1) * axes.shape[1], points.ravel()
        )

    return project("embedding")
