"""Compute a value once per distinct word in a corpus and join it back to the documents.

Joining on individual word occurrences would shuffle several times the corpus size and skew on hot
keys such as "the". Instead, documents are dictionary-encoded in blocks: each block has a
vocabulary, and each document stores indices into it. Only the vocabularies are sent to the lookup
table, which is partitioned by word, so even the most frequent word is sent only once per block. The
results are shuffled back to their block and joined to the documents by vocabulary index.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from dayzero.llm.arrays import (
    lengths_to_offsets,
    release_memory,
    rebatch_by_text_size,
    hash_words,
)
from dayzero.llm.inputs import select_texts
from dayzero.operators.skew import shuffle_partitions

BLOCK_BYTES = 16 * 2**20
# Cache size limit per table. Once it is reached, uncached words are recomputed on each lookup.
TABLE_BYTES = 64 * 2**20
WORDS_PER_LOOKUP = 1_000_000
ROWS_PER_JOIN = 500
# Each block sends one payload to every bucket of a table. To keep payloads large, a job with N
# times this many shuffle partitions splits its tasks across N tables.
BUCKETS_PER_TABLE = 256
PAYLOAD_SCHEMA = "block STRING, bucket INT, content BINARY"


class WordTable:
    """In-memory cache of per-word values that calls `compute_values` only for cache misses."""

    def __init__(self, compute_values: Callable[[pa.Array], pa.Array]):
        self._describe = compute_values
        self._words = pa.array([], pa.string())
        self._values = compute_values(self._words)

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing any that are not cached."""
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        num_cached = len(self._words)
        values = pa.concat_arrays(
            [self._values, self._describe(encoded.dictionary[num_cached:])]
        )
        if self._words.nbytes + self._values.nbytes < TABLE_BYTES:
            self._words, self._values = encoded.dictionary, values
        return values.take(encoded.indices[num_cached:])


@dataclass(frozen=True)
class WordJoin:
    """Joins documents to the word lookup table in three steps: encode, look up and resolve.

    Attributes:
        code: Encodes a block of `doc_id` and `text` as a vocabulary and one row per document that
            references the vocabulary by index.
        describe: Computes a value for each word in an array of distinct words.
        resolve: Builds output rows from a block's encoded documents and its vocabulary's values.
        schema: Schema of the output rows.
    """

    code: Callable[[pa.RecordBatch], tuple[pa.Array, pa.RecordBatch]]
    describe: Callable[[pa.Array], pa.Array]
    resolve: Callable[[pa.RecordBatch, pa.Array], pa.Table]
    schema: str

    def apply(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Run the join and return the output rows for all documents.

        The documents are scanned once for each side of the join. They are sorted within partitions
        so that both scans, and any recomputation after executor loss, produce the same blocks.
        """
        texts = select_texts(docs).sortWithinPartitions("doc_id", xxhash64("text"))
        num_tables = max(shuffle_partitions(docs) // BUCKETS_PER_TABLE, 1)
        num_buckets = shuffle_partitions(docs) // num_tables

        def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            partition_id = TaskContext.get().partitionId()
            for block_idx, block in enumerate(
                rebatch_by_text_size(batches, block_bytes)
            ):
                words, documents = self.code(block)
                hashes = hash_words(words.to_pylist())
                block_id = (
                    f"{partition_id}-{block_idx}-{xxhash.xxh64_hexdigest(hashes)}"
                )
                bucket_ids = partition_id % num_tables * num_buckets + (
                    hashes % num_buckets
                ).astype(np.int32)
                yield block_id, words, bucket_ids, documents

        def emit_word_payloads(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, words, bucket_ids, _ in encode_blocks(batches):
                used_buckets, sizes = np.unique(bucket_ids, return_counts=True)
                sorted_words = words.take(np.argsort(bucket_ids, kind="stable"))
                yield _build_payloads(
                    pa.repeat(block_id, len(used_buckets)),
                    pa.array(used_buckets),
                    sorted_words,
                    sizes,
                )

        def emit_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, _, bucket_ids, documents in encode_blocks(batches):
                routes = _serialize_parquet(pa.record_batch({"bucket": bucket_ids}))
                yield pa.record_batch(
                    {
                        "block": [block_id],
                        "routes": [routes],
                        "documents": [_serialize_parquet(documents)],
                    }
                )

        lookup_results = (
            texts.mapInArrow(emit_word_payloads, PAYLOAD_SCHEMA)
            .repartitionById(num_tables * num_buckets, "bucket")
            .mapInArrow(self._answer, PAYLOAD_SCHEMA)
        )
        return (
            texts.mapInArrow(
                emit_documents, "block STRING, routes BINARY, documents BINARY"
            )
            .groupBy("block")
            .cogroup(lookup_results.groupBy("block"))
            .applyInArrow(
                lambda block, payloads: self._join_back(block, payloads), self.schema
            )
        )

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run the lookups for one bucket, replacing the words in each payload with their values."""
        table = WordTable(self.describe)
        for batch in batches:
            pending, num_pending_words = [], 0
            for end, content in enumerate(batch["content"], start=1):
                pending.append(_deserialize_parquet(content)["item"])
                num_pending_words += len(pending[-1])
                if num_pending_words >= WORDS_PER_LOOKUP or end == len(batch):
                    requests = batch[end - len(pending) : end]
                    sizes = list(map(len, pending))
                    values = table.look_up(pa.concat_arrays(pending))
                    yield _build_payloads(
                        requests["block"], requests["bucket"], values, sizes
                    )
                    pending, num_pending_words = [], 0

    def _join_back(self, block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        """Restore the lookup results to vocabulary order and build the block's output rows."""
        contents = lookup_results.sort_by("bucket")["content"]
        empty_values = self.describe(pa.array([], pa.string()))
        values = pa.concat_arrays(
            [
                empty_values,
                *(_deserialize_parquet(content)["item"] for content in contents),
            ]
        )
        routes = [
            _deserialize_parquet(content)["bucket"] for content in block["routes"]
        ]
        if [*map(len, routes)] != [len(values)]:
            raise RuntimeError(
                "The documents differed between two readings. Store them first."
            )
        values = values.take(pc.sort_indices(pc.sort_indices(routes[0])))
        documents = pq.ParquetFile(block["documents"][0].as_buffer())
        doc_batches = documents.iter_batches(ROWS_PER_JOIN, use_threads=False)
        release_memory()
        return pa.concat_tables(self.resolve(batch, values) for batch in doc_batches)


def _build_payloads(
    blocks: pa.Array, buckets: pa.Array, items: pa.Array, sizes
) -> pa.RecordBatch:
    """Split `items` into slices of the given sizes and serialize one row per block and bucket."""
    contents = [
        _serialize_parquet(pa.record_batch({"item": items.slice(start, size)}))
        for start, size in zip(lengths_to_offsets(sizes), sizes)
    ]
    return pa.record_batch(
        {"block": blocks, "bucket": buckets, "content": pa.array(contents, pa.binary())}
    )


def _serialize_parquet(rows: pa.RecordBatch) -> bytes:
    """Serialize words or integers to Parquet, which shuffles far fewer bytes than plain rows."""
    encoding = (
        "DELTA_BYTE_ARRAY"
        if rows.schema.types == [pa.string()]
        else "BYTE_STREAM_SPLIT"
    )
    options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(rows), sink, compression="zstd", column_encoding=encoding, **options
    )
    return sink.getvalue().to_pybytes()


def _deserialize_parquet(content: pa.BinaryScalar) -> pa.RecordBatch:
    table = pq.ParquetFile(content.as_buffer()).read(use_threads=False)
    return pa.record_batch(
        [column.combine_chunks() for column in table], table.column_names
    )
