"""Token id storage for training, with random access to individual documents.

A store contains one `.zst` file per `doc_id` range and a Parquet `manifest` table. Each document
is one frame of little-endian unsigned token ids, and the file's metadata lists the document ids.
Every task attempt writes to a unique file name, and only files listed in the manifest, which Spark
commits, are read. A failed or duplicate attempt can therefore leave an orphaned file, but never an
incorrect result.
"""

import json
import zlib
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path
from uuid import UUID, uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from dayzero.functions.expressions import named_columns
from dayzero.llm.arrays import (
    dictionary_encode_words,
    iter_lists,
    gather_token_ids,
    build_list_array,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from dayzero.llm.inputs import select_texts
from dayzero.llm.pretokens import JsonTokenizer
from dayzero.llm.seekable import SeekableReader, SeekableWriter
from dayzero.llm.word_table import WordTable
from dayzero.operators.running import with_prefix_sums
from dayzero.sources.folders import Folder

Batches = Iterator[pa.RecordBatch]

ENCODE_BYTES = 8 * 2**20
READ_BYTES = 4 * 2**20
MANIFEST_SCHEMA = """
    number BIGINT, file STRING, id_bytes BIGINT, first_doc_id BIGINT, last_doc_id BIGINT,
    documents BIGINT, tokens BIGINT
"""


@dataclass(frozen=True)
class _TokenizerHandle:
    """A tokenizer wrapped as a cache key. Per-task copies from the same write compare equal."""

    tokenizer: JsonTokenizer = field(compare=False)
    write: UUID = field(default_factory=uuid4)


@lru_cache(maxsize=1)
def _get_worker_word_table(encoding: _TokenizerHandle) -> WordTable:
    """Return the table shared by a write's tasks in a Python worker. Eviction only costs time."""
    return WordTable(encoding.tokenizer.encode)


def write_texts(
    docs: DataFrame, store_dir: str, tokenizer_path: str | Path, end_id: int
) -> None:
    """Encode each full text with a `tokenizers` file, append `end_id`, and store the ids.

    `store_dir` must be a new directory. Documents are sorted by `doc_id` ascending, nulls last.
    Rows with duplicate ids are all stored, in a deterministic order based on their text. A null
    text produces only `end_id`, and other columns are ignored. Empty input writes no token files.
    """
    tokenizer = JsonTokenizer(docs.sparkSession, tokenizer_path)
    tokenizer_handle = _TokenizerHandle(tokenizer)

    def encode(batches: Batches) -> Batches:
        word_table = _get_worker_word_table(tokenizer_handle)
        for block in rebatch_by_text_size(batches, ENCODE_BYTES):
            pretokens, slots = dictionary_encode_words(block["text"], tokenizer.cut)
            ids = gather_token_ids(slots, word_table.look_up(pretokens), last=end_id)
            yield pa.record_batch({"doc_id": block["doc_id"], "ids": ids})

    _write(
        select_texts(docs),
        store_dir,
        encode,
        max(tokenizer.vocabulary_size, end_id + 1),
    )


def write_ids(encoded_docs: DataFrame, store_dir: str, vocabulary_size: int) -> None:
    """Store `doc_id` and `ids` like `write_texts`; null lists are empty and null tokens skipped."""
    ids_expr = "CAST(coalesce(array_compact(ids), array()) AS ARRAY<INT>)"
    _write(
        encoded_docs.select(*named_columns(doc_id="bigint(doc_id)", ids=ids_expr)),
        store_dir,
        iter,
        vocabulary_size,
    )


def read_ids(
    spark: SparkSession, store_dir: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read stored documents as `doc_id`, `start` (global token offset), `ids` and `ids_crc32`.

    `ids_crc32` is computed over little-endian 32-bit ids, so it is comparable across id widths.
    If `doc_ids` is given, only files whose range covers a requested id are opened, and only the
    matching frames are fetched and decompressed. A frame checksum mismatch fails the job.
    """
    root_uri = Folder(spark, store_dir).uri
    requested_ids = (
        None if doc_ids is None else spark.sparkContext.broadcast(frozenset(doc_ids))
    )

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None or _may_contain_docs(entry, requested_ids.value):
                yield from _read_token_file(
                    root_uri, entry, requested_ids and requested_ids.value
                )

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{store_dir}/manifest")
    return (
        with_prefix_sums(manifest, ["number"], start="tokens", task="1")
        .repartitionById(max(manifest.count(), 1), col("task").cast("int"))
        .mapInArrow(
            read_partition,
            "doc_id BIGINT, start BIGINT, ids ARRAY<INT>, ids_crc32 BIGINT",
        )
    )


def _write(
    docs: DataFrame,
    store_dir: str,
    encode: Callable[[Batches], Batches],
    vocabulary_size: int,
) -> None:
    root_uri = Folder(docs.sparkSession, store_dir).uri
    sort_keys = col("doc_id").asc_nulls_last(), xxhash64(*docs.columns)
    (
        docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: _write_token_file(
                root_uri, encode(batches), vocabulary_size
            ),
            MANIFEST_SCHEMA,
        )
        .write.parquet(f"{store_dir}/manifest")
    )


def _write_token_file(root_uri: str, batches: Batches, vocabulary_size: int) -> Batches:
    """Write one partition to a token file and yield its manifest row. Skip empty partitions."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    task_context = TaskContext.get()
    file_name = (
        f"tokens-{task_context.partitionId():06d}-{task_context.taskAttemptId()}.zst"
    )
    id_bytes = 2 if vocabulary_size <= 2**16 else 4
    fs, path = FileSystem.from_uri(root_uri)
    fs.create_dir(path)
    doc_ids, token_count = [], 0
    with fs.open_output_stream(
        f"{path}/{file_name}", compression=None, buffer_size=2**20
    ) as stream:
        writer = SeekableWriter(stream)
        for batch in chain([first_batch], batches):
            all_ids = batch["ids"].flatten().to_numpy()
            if all_ids.min(initial=0) < 0 or all_ids.max(initial=0) >= vocabulary_size:
                raise ValueError(
                    f"An id lies outside the vocabulary of {vocabulary_size}."
                )
            for ids in iter_lists(batch["ids"]):
                writer.add(ids.astype(f"<u{id_bytes}").tobytes())
            doc_ids += batch["doc_id"].to_pylist()
            token_count += len(all_ids)
        writer.finish(json.dumps({"id_bytes": id_bytes, "doc_ids": doc_ids}).encode())
    non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None] or [None]
    yield pa.record_batch(
        {
            "number": [task_context.partitionId()],
            "file": [file_name],
            "id_bytes": [id_bytes],
            "first_doc_id": pa.array(non_null_ids[:1], pa.int64()),
            "last_doc_id": pa.array(non_null_ids[-1:], pa.int64()),
            "documents": [len(doc_ids)],
            "tokens": [token_count],
        }
    )


def _may_contain_docs(entry: dict, requested_ids: frozenset[int]) -> bool:
    min_id = entry["first_doc_id"]
    max_id = entry["last_doc_id"]
    return min_id is not None and any(
        min_id <= doc_id <= max_id for doc_id in requested_ids
    )


def _read_token_file(
    root_uri: str, entry: dict, requested_ids: frozenset[int] | None
) -> Batches:
    fs, path = FileSystem.from_uri(root_uri)
    with fs.open_input_file(f"{path}/{entry['file']}") as stream:
        reader = SeekableReader(stream)
        doc_ids = json.loads(reader.note)["doc_ids"]
        byte_offsets = lengths_to_offsets(reader.sizes)
        token_offsets = byte_offsets // entry["id_bytes"]
        frame_indices = np.flatnonzero(
            [requested_ids is None or doc_id in requested_ids for doc_id in doc_ids]
        )
        # Coalesce adjacent frames into reads of a few megabytes each.
        is_boundary = (np.diff(frame_indices) > 1) | (
            np.diff(byte_offsets[frame_indices] // READ_BYTES) > 0
        )
        for frame_run in filter(
            len, np.split(frame_indices, np.flatnonzero(is_boundary) + 1)
        ):
            start, end = frame_run[0], frame_run[-1] + 1
            ids = np.frombuffer(
                b"".join(reader.frames(start, end)), f"<u{entry['id_bytes']}"
            )
            id_lists = build_list_array(
                token_offsets[start : end + 1] - token_offsets[start],
                ids.astype(np.int32),
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[start:end], pa.int64()),
                    "start": entry["start"] + token_offsets[start:end],
                    "ids": id_lists,
                    "ids_crc32": [
                        zlib.crc32(token_ids.astype("<u4"))
                        for token_ids in iter_lists(id_lists)
                    ],
                }
            )
