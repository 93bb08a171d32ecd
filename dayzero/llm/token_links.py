"""Corpus-wide co-occurrence counts for the aligned token ids of two tokenizers.

A link is an A token and a B token in the same alignment group. Links outnumber tokens, so they are
never shuffled individually. Each task pre-aggregates them into distinct id pairs, first per
document and then per block of documents. Only the block-level pairs are shuffled for counting, and
the counts are then joined back to their blocks.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from dayzero.functions.expressions import named_columns
from dayzero.llm.alignment import ENCODE_BYTES, TokenAligner
from dayzero.llm.arrays import (
    list_offsets,
    build_list_array,
    lengths_to_offsets,
    segment_sums,
)
from dayzero.llm.inputs import select_texts
from dayzero.operators.skew import salted_join
from dayzero.sources.workspace import fresh_path, written

PAIR_KEYS = ["a_id", "b_id"]
BLOCK_SCHEMA = (
    "pairs ARRAY<STRUCT<a_id: INT, b_id: INT, holders: BIGINT>>, documents BINARY"
)
DOC_METRIC_COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
)
ROWS_PER_JOIN = 1_000


@dataclass(frozen=True)
class TokenLinks:
    """Token links for all documents, materialized in the shared folder.

    Every input row is treated as a document, even if its id is duplicated or null. Texts without
    tokens (see `TokenAligner.align`) have no links. Extra columns are ignored, and empty input
    produces no rows.

    Attributes:
        pair_counts: One row per linked `a_id` and `b_id`, with its document frequency (`count`)
            and an `is_best` flag for the highest count per `a_id`, including ties.
        blocks: One row per `block`, with its `pairs` and serialized `documents`.
        derived: Names of the text columns derived from each document's alignment groups.
    """

    pair_counts: DataFrame
    blocks: DataFrame
    derived: tuple[str, ...]

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        aligner: TokenAligner,
        derived: Mapping[str, Callable[[pa.ListArray], pa.StringArray]] | None = None,
        block_bytes: int = ENCODE_BYTES,
    ) -> "TokenLinks":
        """Align each full text once and count the token id pairs.

        Alignment groups are not stored. `derived` maps column names to functions that compute text
        columns from the groups.
        """
        derived = derived or {}

        def aggregate_batch(aligned: pa.RecordBatch) -> pa.RecordBatch:
            groups = aligned["groups"]
            text_columns = {name: derive(groups) for name, derive in derived.items()}
            return pa.record_batch(
                {"doc_id": aligned["doc_id"]} | _count_links(groups) | text_columns
            )

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for aligned_batches in aligner.blocks(batches, block_bytes):
                yield _pack_block(
                    pa.concat_batches([*map(aggregate_batch, aligned_batches)])
                )

        output_dir = fresh_path(docs.sparkSession, "token-links")
        blocks = select_texts(docs).mapInArrow(pack_blocks, BLOCK_SCHEMA)
        blocks = written(
            blocks.withColumn("block", monotonically_increasing_id()),
            f"{output_dir}/blocks",
        )
        pair_counts = (
            blocks.selectExpr("inline(pairs)")
            .groupBy(*PAIR_KEYS)
            .agg(*named_columns(count="sum(holders)"))
            .select(
                "*",
                *named_columns(is_best="count = max(count) OVER (PARTITION BY a_id)"),
            )
        )
        return cls(written(pair_counts, f"{output_dir}/pairs"), blocks, tuple(derived))

    def per_document(self) -> DataFrame:
        """Return token, group and link counts and link frequency metrics for each document.

        `n_best` counts the links whose pair is flagged `is_best`, and `count_sum` sums the pair
        `count` over all links. Texts without tokens get zeros. Derived columns come last.
        """
        block_pairs = self.blocks.selectExpr(
            "block", "posexplode(pairs) AS (slot, pair)"
        ).select("block", "slot", "pair.a_id", "pair.b_id")
        pair_stats = salted_join(block_pairs, self.pair_counts, PAIR_KEYS).drop(
            *PAIR_KEYS
        )
        columns = [*DOC_METRIC_COLUMNS, *self.derived]
        schema = ", ".join(
            f"{c} {'BIGINT' if c in DOC_METRIC_COLUMNS else 'STRING'}" for c in columns
        )
        return (
            self.blocks.selectExpr("block AS own_block", "documents")
            .groupBy("own_block")
            .cogroup(pair_stats.groupBy("block"))
            .applyInArrow(
                lambda block, stats: _score_block(block, stats).select(columns), schema
            )
        )


def _count_links(groups: pa.ListArray) -> dict[str, pa.Array | np.ndarray]:
    """Compute each document's token and group counts, distinct id `pairs` and `links` per pair.

    Duplicate ids within a group are aggregated before the two sides are cross joined. This keeps
    the cost linear rather than quadratic for a long run of one character in which the two
    tokenizers never share a token boundary.
    """
    doc_offsets = list_offsets(groups)
    flat_groups = groups.flatten()
    a_groups, a_ids, a_counts = _count_ids_per_list(flat_groups.field("a_ids"))
    b_groups, b_ids, b_counts = _count_ids_per_list(flat_groups.field("b_ids"))
    b_offsets = lengths_to_offsets(np.bincount(b_groups, minlength=len(flat_groups)))
    fanout = np.diff(b_offsets)[a_groups]
    a_idx = np.repeat(np.arange(len(a_ids)), fanout)
    b_idx = (
        np.arange(len(a_idx))
        + (b_offsets[a_groups] - lengths_to_offsets(fanout)[:-1])[a_idx]
    )

    pairs = pa.array((a_ids << 32)[a_idx] | b_ids[b_idx]).dictionary_encode()
    doc_prefixes = np.repeat(np.arange(len(groups)) << 32, np.diff(doc_offsets))[
        a_groups
    ]
    doc_pairs = pa.array(
        doc_prefixes[a_idx] | pairs.indices.to_numpy()
    ).dictionary_encode()
    link_counts = np.zeros(len(doc_pairs.dictionary), np.int64)
    np.add.at(
        link_counts, doc_pairs.indices.to_numpy(), a_counts[a_idx] * b_counts[b_idx]
    )
    # Dictionary entries are ordered by first occurrence, so each document's entries are contiguous.
    doc_pairs = doc_pairs.dictionary.to_numpy()
    pair_offsets = np.searchsorted(doc_pairs >> 32, np.arange(len(groups) + 1))
    return {
        "n_a": np.diff(list_offsets(flat_groups.field("a_ids"))[doc_offsets]).astype(
            np.int64
        ),
        "n_b": np.diff(list_offsets(flat_groups.field("b_ids"))[doc_offsets]).astype(
            np.int64
        ),
        "n_groups": np.diff(doc_offsets).astype(np.int64),
        "pairs": build_list_array(
            pair_offsets, pairs.dictionary.take(doc_pairs.astype(np.int32))
        ),
        "links": build_list_array(pair_offsets, link_counts),
    }


def _count_ids_per_list(ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the list index, id and occurrence count for each distinct id in each list."""
    list_prefixes = np.repeat(np.arange(len(ids)) << 32, np.diff(list_offsets(ids)))
    keys, counts = np.unique(
        list_prefixes | ids.flatten().to_numpy(), return_counts=True
    )
    return keys >> 32, keys & 2**32 - 1, counts


def _pack_block(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Pack a block into one row of distinct pairs and serialized documents that index into them."""
    encoded = documents["pairs"].flatten().dictionary_encode()
    pair_indices = build_list_array(list_offsets(documents["pairs"]), encoded.indices)
    sink = pa.BufferOutputStream()
    table = pa.table(
        documents.drop_columns(["pairs"]).append_column("slots", pair_indices)
    )
    pq.write_table(table, sink, compression="zstd", write_statistics=False)
    keys = encoded.dictionary.to_numpy()
    fields = (
        (keys >> 32).astype(np.int32),
        keys.astype(np.int32),
        np.bincount(encoded.indices),
    )
    pairs = pa.StructArray.from_arrays(fields, [*PAIR_KEYS, "holders"])
    serialized = pa.array([sink.getvalue().to_pybytes()], pa.binary())
    return pa.record_batch(
        {"pairs": build_list_array([0, len(pairs)], pairs), "documents": serialized}
    )


def _score_block(block: pa.Table, pair_stats: pa.Table) -> pa.Table:
    """Aggregate link metrics for each document in a block using corpus-wide pair statistics."""
    pair_stats = pair_stats.sort_by("slot")
    counts = pair_stats["count"].to_numpy()
    is_best = pair_stats["is_best"].to_numpy()
    documents = pq.ParquetFile(block["documents"][0].as_buffer())
    scored_batches = []
    for batch in documents.iter_batches(ROWS_PER_JOIN, use_threads=False):
        pair_indices, link_counts = (
            batch[name].flatten().to_numpy() for name in ("slots", "links")
        )
        weights = {
            "n_links": 1,
            "n_best": is_best[pair_indices],
            "count_sum": counts[pair_indices],
        }
        for name, weight in weights.items():
            totals = segment_sums(list_offsets(batch["links"]), link_counts * weight)
            batch = batch.append_column(name, pa.array(totals))
        scored_batches.append(batch.drop_columns(["slots", "links"]))
    return pa.Table.from_batches(scored_batches)
