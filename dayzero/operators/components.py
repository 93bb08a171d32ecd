"""Connected components of a graph stored as a DataFrame of edges."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dayzero.functions.expressions import named_columns
from dayzero.operators.skew import with_group_min
from dayzero.sources.workspace import fresh_path, scratch, written


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    `edges` has the columns `node` and `neighbour`. The result has `node` and `root`; roots
    themselves have no row. This is the alternating star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which contracts even a long chain in a logarithmic
    number of iterations. Each iteration is written to shared storage, and no task receives all
    edges of a high-degree node.

    Before the first iteration, each batch of edges is contracted locally into stars.
    """
    current_edges = edges.filter("node != neighbour").select(
        *named_columns(node="greatest(node, neighbour)", root="least(node, neighbour)")
    )
    current_edges = current_edges.distinct().mapInArrow(
        _contract_edges_per_batch, current_edges.schema
    )
    output_path = fresh_path(edges.sparkSession, "components")
    with scratch(edges.sparkSession, "component-passes") as temp_dir:
        for iteration in count():
            current_edges = written(current_edges.distinct(), f"{temp_dir}/{iteration}")
            if _is_star_forest(current_edges):
                return written(current_edges, output_path)
            current_edges = _small_star(_large_star(current_edges))


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component.

    One edge per node preserves connectivity, so a task's output for a dense component is linear
    in its size rather than quadratic.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[root]


def _contract_edges_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, roots = find_local_roots(
            *(column.to_numpy(zero_copy_only=False) for column in batch)
        )
        yield pa.record_batch([nodes, roots], batch.schema).filter(nodes != roots)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach the larger neighbours of each node to the smallest node in its neighbourhood."""
    return (
        with_group_min(_symmetrize_edges(edges), "node", "neighbour", "smallest")
        .filter("neighbour > node")
        .select(*named_columns(node="neighbour", root="least(node, smallest)"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to the smallest of them."""
    return with_group_min(edges, "node", "root", "smallest").select(
        *named_columns(node="IF(root = smallest, node, root)", root="smallest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            *named_columns(unsettled="count(*) > 1 AND count_if(neighbour < node) > 0")
        )
        .filter("unsettled")
        .isEmpty()
    )
