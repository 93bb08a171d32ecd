"""Approximate nearest neighbour search by inner product, using cross-polytope LSH.

The hash tables are partitioned into cells, which are groups of buckets that share a hash code
prefix. Each query is routed only to the cells in which it probes a bucket. The vectors in the
probed buckets are then reranked by exact inner product.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, shiftright, size

from dayzero.functions.expressions import named_columns
from dayzero.llm.arrays import iter_lists, build_list_array, lengths_to_offsets
from dayzero.llm.cross_polytope import CrossPolytopeHash, coarsen_affinities, probe
from dayzero.llm.vectors import (
    EMBEDDING_DIGEST,
    IS_FINITE_NONZERO_VECTOR,
    group_by_length,
    normalize_vectors,
)
from dayzero.operators.joins import union_by_name
from dayzero.operators.ranking import top_per_group
from dayzero.operators.skew import salted_join, shuffle_partitions
from dayzero.sources.workspace import fresh_path, written

log = logging.getLogger(__name__)

# A bucket lookup costs about as much as ranking a few vectors.
ROWS_PER_BUCKET = 4
# Cap each table at 2^16 cells to bound the size of the broadcast cell list.
MAX_CELL_BITS = 16
# Affinities are summed in single precision, so the measured threshold is lowered by this margin.
AFFINITY_TOLERANCE = 1e-5
# Maximum difference between a matrix product and a sequential sum, relative to |query| |vector|.
INNER_PRODUCT_TOLERANCE = 1e-12
MATCH_SCHEMA = "query BIGINT, vec_id BIGINT, score DOUBLE"


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """An LSH index that assigns each vector to a bucket in each of several hash tables.

    A row is excluded, both as a candidate and as a query, if its `vec_id` is null or its
    `embedding` is null, empty or zero or has a null or non-finite component. Rows are deduplicated
    by id, with the vector's hash as the tiebreaker. Vectors of different dimensions are never
    compared. Other columns are ignored, and empty input gives an index that returns no results.

    Attributes:
        vectors: One row per distinct `embedding` with its `codes` and its smallest `vec_ids`. Ties
            go to the smaller id, so a top-`k` search can never return the other duplicates.
        cells: Number of `vectors` in each non-empty `cell`, in ascending cell order.
        hashing: Hash functions for the tables.
        cell_bits: Number of code bits, after the table index, that identify a cell.
        block_rows: Approximate limit on the vectors, and on the queries, a task holds at once.
        k: Number of neighbours that a search returns.
    """

    vectors: DataFrame
    cells: pa.Table
    hashing: CrossPolytopeHash
    cell_bits: int
    block_rows: int
    k: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        k: int = 20,
        tables: int = 4,
        block_rows: int = 16_384,
        seed: int = 0,
    ) -> "CrossPolytopeIndex":
        """Build an index of all rows, sizing the hash tables for a few rows per bucket.

        More tables achieve the same recall with fewer candidates, but a search shuffles each vector
        once per table.
        """
        num_rows = max(embeddings.count(), 1)
        hashing = CrossPolytopeHash(
            tables, math.ceil(num_rows / ROWS_PER_BUCKET).bit_length(), seed
        )
        cell_bits = min(
            ((num_rows - 1) // block_rows).bit_length(), hashing.bits, MAX_CELL_BITS
        )

        @arrow_udf("array<bigint>")
        def hash_vectors(vectors: pa.Array) -> pa.Array:
            codes = np.zeros((len(vectors), tables), np.int64)
            for indices, matrix in group_by_length(vectors):
                codes[indices] = hashing.codes(normalize_vectors(matrix))
            return build_list_array(np.arange(len(vectors) + 1) * tables, codes.ravel())

        distinct_df = _deduplicate_vectors(
            embeddings, _get_vector_digests(embeddings), k + 1
        )
        vectors = written(
            distinct_df.withColumn("codes", hash_vectors("embedding")),
            fresh_path(embeddings.sparkSession, "hashed-vectors"),
        )
        cell_counts = (
            vectors.select(*named_columns(code="explode(codes)"))
            .groupBy(
                *named_columns(cell=f"shiftright(code, {hashing.bits - cell_bits})")
            )
            .agg(*named_columns(vectors="count(*)"))
        )
        return cls(
            vectors,
            cell_counts.toArrow().sort_by("cell"),
            hashing,
            cell_bits,
            block_rows,
            k,
        )

    def nearest(
        self, queries: DataFrame, recall: float = 0.95, sample_size: int = 256
    ) -> DataFrame:
        """Return each query's top `k` matches by inner product: `query_id`, `rank`, `vec_id`, `score`.

        Every row except the one with the query's id is a candidate, and ties go to the smaller id.
        Scores are exact: products of the original components, summed sequentially as doubles.

        The probing threshold is calibrated by answering up to `sample_size` queries by brute force.
        All queries then use the highest threshold that achieves the target `recall` on that sample.
        This holds for vectors of any norm, although only directions are hashed. A query with fewer
        than `k` results falls back to probing every bucket, so it gets `k` rows or all that exist.
        """
        work_dir = fresh_path(queries.sparkSession, "neighbours")
        query_digests = written(_get_vector_digests(queries), f"{work_dir}/askers")
        distinct_queries = written(
            _deduplicate_vectors(queries, query_digests, 1).selectExpr(
                "digest", "embedding", "vec_ids[0] AS query"
            ),
            f"{work_dir}/queries",
        )
        min_affinity = self.probing_floor(
            distinct_queries.orderBy("digest").limit(sample_size).toArrow(), recall
        )
        results = written(
            self._search(distinct_queries, min_affinity, self.hashing.tables),
            f"{work_dir}/found",
        )
        results = results.filter(size("matches") > self.k)
        fallback_queries = written(
            distinct_queries.join(results, "query", "left_anti"), f"{work_dir}/short"
        )
        if not fallback_queries.isEmpty():
            results = results.unionByName(
                self._search(fallback_queries, -math.inf, tables=1)
            )
        results_by_digest = results.join(
            distinct_queries.select("query", "digest"), "query"
        )
        non_self_matches = (
            f"slice(filter(matches, match -> match.vec_id != query_id), 1, {self.k})"
        )
        return (
            salted_join(
                query_digests.withColumnRenamed("vec_id", "query_id"),
                results_by_digest,
                ["digest"],
            )
            .selectExpr("query_id", f"posexplode({non_self_matches}) AS (place, match)")
            .selectExpr("query_id", "place + 1 AS rank", "match.vec_id", "match.score")
        )

    def probing_floor(self, sample: pa.Table, recall: float) -> float:
        """Return the highest affinity threshold that achieves `recall` on the sample queries.

        A single scan compares each query's `embedding` with every vector whose `digest` differs.
        """
        hashing, k = self.hashing, self.k
        broadcast_sample = self.vectors.sparkSession.sparkContext.broadcast(
            sample.combine_chunks()
        )

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_exact_neighbours(
                    broadcast_sample.value, batch, hashing, k
                )

        candidates = self.vectors.mapInArrow(
            search_brute_force, f"{MATCH_SCHEMA}, reach DOUBLE"
        )
        ground_truth = top_per_group(
            candidates, "query", "score DESC, vec_id", k
        ).toArrow()
        if not len(ground_truth):
            return math.inf
        affinities = ground_truth["reach"].to_numpy()
        min_affinity = np.sort(affinities)[
            math.floor((1 - recall) * (len(affinities) - 1))
        ]
        log.info(
            "A floor of %.4f has a recall of %.3f.",
            min_affinity,
            np.mean(affinities >= min_affinity),
        )
        return float(min_affinity) - AFFINITY_TOLERANCE

    def _search(
        self, queries: DataFrame, min_affinity: float, tables: int
    ) -> DataFrame:
        """Search the first `tables` hash tables for the top `k` + 1 `matches` of each `query`.

        Queries with no matches are omitted. A cell too large for one task is split into vector
        parts and query batches, and every part is paired with every batch.
        """
        spark = queries.sparkSession
        hashing = self.hashing
        top_k = self.k + 1
        routed_queries = written(
            self._routed(queries, min_affinity, tables), fresh_path(spark, "probes")
        )
        probes = routed_queries.select(
            "query", "embedding", *named_columns(cell="explode(cells)")
        )
        salt_counts = broadcast(
            probes.groupBy("cell")
            .agg(*named_columns(batches=f"ceil(count(*) / {self.block_rows})"))
            .join(broadcast(spark.createDataFrame(self.cells)), "cell")
            .select(
                "cell",
                "batches",
                *named_columns(parts=f"ceil(vectors / {self.block_rows})"),
            )
        )
        salted_vectors = (
            self.vectors.select(
                "vec_ids", "embedding", *named_columns(code="explode(codes)")
            )
            .withColumn("cell", shiftright("code", hashing.bits - self.cell_bits))
            .join(salt_counts, "cell")
            .select(
                "*",
                *_build_salt_columns("vec_ids", "part", "parts", "batch", "batches"),
            )
        )
        salted_queries = probes.join(salt_counts, "cell").select(
            "*", *_build_salt_columns("query", "batch", "batches", "part", "parts")
        )
        # Groups are small but expensive to process, so Spark must not coalesce partitions by size.
        group_keys = ["cell", "part", "batch"]
        rank_expr = "dense_rank() OVER (PARTITION BY query ORDER BY score DESC, vec_id)"
        return (
            union_by_name(salted_vectors, salted_queries)
            .drop("parts", "batches")
            .repartition(shuffle_partitions(queries), *group_keys)
            .groupBy(*group_keys)
            .applyInArrow(
                lambda group: _search_buckets(group, hashing, min_affinity, top_k),
                MATCH_SCHEMA,
            )
            .select("*", *named_columns(place=rank_expr))
            .filter(f"place <= {top_k}")
            .groupBy("query")
            .agg(
                *named_columns(
                    matches="sort_array(collect_set(struct(place, vec_id, score)))"
                )
            )
        )

    def _routed(
        self, queries: DataFrame, min_affinity: float, tables: int
    ) -> DataFrame:
        """Return each query with the non-empty `cells` in which it probes at least one bucket."""
        hashing, cell_bits = self.hashing, self.cell_bits
        broadcast_cells = queries.sparkSession.sparkContext.broadcast(
            self.cells["cell"].to_numpy()
        )

        @arrow_udf("array<bigint>")
        def find_cells(vectors: pa.Array) -> pa.Array:
            probed_cells = [[] for _ in range(len(vectors))]
            for indices, matrix in group_by_length(vectors):
                for table in range(tables):
                    affinities = coarsen_affinities(
                        hashing.affinities(normalize_vectors(matrix), table), cell_bits
                    )
                    for index, *query_affinities in zip(indices, *affinities):
                        probed_cells[index].append(
                            probe(
                                broadcast_cells.value,
                                table,
                                query_affinities,
                                min_affinity,
                            )
                        )
            cell_indices = [np.zeros(0, int), *map(np.concatenate, probed_cells)]
            offsets = lengths_to_offsets([*map(len, cell_indices)])[1:]
            return build_list_array(
                offsets, broadcast_cells.value[np.concatenate(cell_indices)]
            )

        return queries.select(
            "query", "embedding", find_cells("embedding").alias("cells")
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(
        f"vec_id IS NOT NULL AND {IS_FINITE_NONZERO_VECTOR}"
    ).select(
        "embedding", *named_columns(vec_id="bigint(vec_id)", digest=EMBEDDING_DIGEST)
    )


def _get_vector_digests(embeddings: DataFrame) -> DataFrame:
    """Return each valid `vec_id` with the `digest` of its vector."""
    return (
        _filter_valid_embeddings(embeddings)
        .groupBy("vec_id")
        .agg(*named_columns(digest="min(digest)"))
    )


def _deduplicate_vectors(
    embeddings: DataFrame, digests: DataFrame, max_ids: int
) -> DataFrame:
    """Return each distinct `embedding` with its `digest` and its `max_ids` smallest `vec_ids`."""
    ids = (
        top_per_group(digests, "digest", "vec_id", max_ids)
        .groupBy("digest")
        .agg(*named_columns(vec_ids="sort_array(collect_list(vec_id))"))
    )
    return (
        _filter_valid_embeddings(embeddings)
        .drop("vec_id")
        .dropDuplicates(["digest"])
        .join(ids, "digest")
    )


def _build_salt_columns(
    key_col: str,
    salt_col: str,
    count_col: str,
    other_salt_col: str,
    other_count_col: str,
) -> list:
    """Build columns that salt a row by its key and replicate it for each salt of the other side."""
    salt_expr = f"pmod(xxhash64({key_col}), {count_col})"
    return named_columns(
        **{
            salt_col: salt_expr,
            other_salt_col: f"explode(sequence(0L, {other_count_col} - 1))",
        }
    )


def _search_buckets(
    group: pa.Table, hashing: CrossPolytopeHash, min_affinity: float, top_k: int
) -> pa.Table:
    """Probe the group's indexed vectors and return the `top_k` matches for each of its queries."""
    indexed_rows = group.filter(pc.field("code").is_valid()).sort_by("code")
    queries = group.filter(pc.field("code").is_null())
    queries_by_dim = {
        matrix.shape[1]: (indices, matrix)
        for indices, matrix in group_by_length(queries["embedding"])
    }
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for vector_indices, vectors in group_by_length(indexed_rows["embedding"]):
        if vectors.shape[1] not in queries_by_dim:
            continue
        query_indices, matrix = queries_by_dim[vectors.shape[1]]
        codes = indexed_rows["code"].to_numpy()[vector_indices]
        ids = list(
            iter_lists(indexed_rows["vec_ids"].take(vector_indices).combine_chunks())
        )
        l1_norms = np.abs(vectors).sum(axis=1)
        table = int(codes[0] >> hashing.bits)
        affinities = hashing.affinities(normalize_vectors(matrix), table)
        for query_id, query, *query_affinities in zip(
            queries["query"].to_numpy()[query_indices], matrix, *affinities
        ):
            if len(candidates := probe(codes, table, query_affinities, min_affinity)):
                top_indices, scores = _rerank(
                    query, vectors, l1_norms, candidates, top_k
                )
                id_lists = [ids[index] for index in top_indices]
                vec_ids = np.concatenate(id_lists)
                scores = np.repeat(scores, [*map(len, id_lists)])
                order = np.lexsort([vec_ids, -scores])[:top_k]
                results.append(
                    (np.full(len(order), query_id), vec_ids[order], scores[order])
                )
    return pa.table([*map(np.concatenate, zip(*results))], ["query", "vec_id", "score"])


def _rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    l1_norms: np.ndarray,
    candidates: np.ndarray,
    top_k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidates that may rank in the `top_k`, with their exact inner products.

    A matrix product prefilters the candidates. Their terms are then summed sequentially, so a pair
    gets an identical score in every table and task.
    """
    if len(candidates) > top_k:
        approx_scores = vectors.take(candidates, axis=0) @ query
        error_bound = (
            INNER_PRODUCT_TOLERANCE * np.abs(query).max() * l1_norms[candidates]
        )
        candidates = candidates[
            ~(
                approx_scores + error_bound
                < np.partition(approx_scores - error_bound, -top_k)[-top_k]
            )
        ]
    return candidates, np.cumsum(vectors[candidates] * query, axis=1)[:, -1]


def _find_exact_neighbours(
    sample: pa.Table, batch: pa.RecordBatch, hashing: CrossPolytopeHash, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each sample query's `k` nearest neighbours in a batch, excluding its own vector.

    `reach` is the highest affinity threshold at which probing finds the neighbour.
    """
    queries_by_dim = {
        matrix.shape[1]: (indices, matrix)
        for indices, matrix in group_by_length(sample["embedding"])
    }
    for vector_indices, vectors in group_by_length(batch["embedding"]):
        if vectors.shape[1] not in queries_by_dim:
            continue
        query_indices, matrix = queries_by_dim[vectors.shape[1]]
        scores = matrix @ vectors.T
        top_k = min(k + 1, len(vectors))
        top_indices = np.argpartition(scores, -top_k, axis=1)[:, -top_k:].ravel()
        row_indices = np.repeat(np.arange(len(matrix)), top_k)
        queries, neighbours = sample.take(
            query_indices[row_indices]
        ).combine_chunks(), batch.take(vector_indices[top_indices])
        codes = neighbours["codes"].flatten().to_numpy().reshape(len(neighbours), -1)
        pairs = {
            "query": queries["query"].to_numpy(),
            "vec_id": pc.list_element(neighbours["vec_ids"], 0),
            "score": scores[row_indices, top_indices],
            "reach": hashing.reach(normalize_vectors(matrix), row_indices, codes),
        }
        digests = (
            pc.struct_field(side["digest"], 0).to_numpy()
            for side in (queries, neighbours)
        )
        yield pa.record_batch(pairs).filter(np.not_equal(*digests))
