"""SentencePiece encoding and decoding. Encoding uses a lookup table of distinct chunks."""

from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, arrow_udf
from sentencepiece import SentencePieceProcessor

from dayzero.llm.arrays import (
    dictionary_encode_words,
    split_texts,
    iter_lists,
    gather_token_ids,
    to_singleton_lists,
    get_utf8_buffers,
)
from dayzero.llm.word_table import BLOCK_BYTES, WordJoin

# SentencePiece replaces each space with this marker and prepends one to the text.
SPACE_MARKER = "▁"
# Characters that the usual normalisation rules would merge, replace or drop.
NORMALISATION_PROBE = " A  b\t\n\u00a0\u3000\u200bﬁe\u0301\x01 "
CHUNKS_PER_CALL = 50_000
TOKEN_IDS_TYPE = pa.list_(pa.int32())


class SentencePieceModel:
    """A SentencePiece model loaded from a file and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str | Path):
        processor = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        self._processor = spark.sparkContext.broadcast(processor)
        self._has_chunks = pieces_stay_within_chunks(processor)
        self._ends = [
            i if i >= 0 else None for i in (processor.bos_id(), processor.eos_id())
        ]

    def encode(
        self,
        docs: DataFrame,
        add_ends: bool = True,
        derived: Mapping[str, Callable[[pa.ListArray], pa.StringArray]] | None = None,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return `doc_id` and token `ids`, matching SentencePiece on full texts without sampling.

        A chunk is a run of whitespace markers and the word after it. Each distinct chunk in the
        corpus is segmented once, and the ids are joined back by position. If the model's pieces
        or normalisation can cross chunk boundaries, each text is treated as a single chunk.

        Returns one row per input row, including duplicate and null ids. A null or empty text has
        only the BOS and EOS ids, or no ids if `add_ends` is false. Other columns are ignored, and
        empty input produces no rows. The input is read twice; the job fails if the reads differ.

        `derived` maps extra string column names to functions of the ids, such as `decode_lists`.
        They run where the ids are built, avoiding the memory cost of a second Python round trip.
        """
        derived, bos_eos_ids = derived or {}, self._ends if add_ends else []

        def dictionary_encode(block: pa.RecordBatch) -> tuple[pa.Array, pa.RecordBatch]:
            chunks, slots = dictionary_encode_words(block["text"], self.cut)
            return chunks, pa.record_batch({"doc_id": block["doc_id"], "slots": slots})

        def resolve_token_ids(
            documents: pa.RecordBatch, chunk_ids: pa.Array
        ) -> pa.Table:
            ids = gather_token_ids(documents["slots"], chunk_ids, *bos_eos_ids)
            derived_cols = {name: derive(ids) for name, derive in derived.items()}
            return pa.table({"doc_id": documents["doc_id"], "ids": ids} | derived_cols)

        schema = "doc_id BIGINT, ids ARRAY<INT>" + "".join(
            f", {name} STRING" for name in derived
        )
        return WordJoin(
            dictionary_encode, self.segment, resolve_token_ids, schema
        ).apply(docs, block_bytes)

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into chunks. Runs on executors."""
        return (
            split_into_chunks(texts) if self._has_chunks else to_singleton_lists(texts)
        )

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Encode each chunk as token ids. Runs on executors."""
        segment_fn = _segment_chunks if self._has_chunks else _segment_texts
        return _segment_in_batches(
            lambda batch: segment_fn(self._processor.value, batch), chunks
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, treating null lists as empty and skipping null ids."""
        decode_udf = arrow_udf(lambda lists: self.decode_lists(lists), "string")
        return decode_udf(array_compact(ids).cast("array<int>"))

    def decode_lists(self, lists: pa.ListArray) -> pa.StringArray:
        """Decode a batch of token id lists, which must not contain null ids. Runs on executors."""
        decode = self._processor.value.decode
        return pa.array(
            [decode(ids) if len(ids) else "" for ids in iter_lists(lists)], pa.string()
        )


def pieces_stay_within_chunks(processor: SentencePieceProcessor) -> bool:
    """Check that normalisation only marks spaces and markers occur only at the start of pieces."""
    expected = SPACE_MARKER + NORMALISATION_PROBE.replace(" ", SPACE_MARKER)
    pieces = processor.id_to_piece(list(range(processor.piece_size())))
    return processor.normalize(NORMALISATION_PROBE) == expected and not any(
        SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
    )


def split_into_chunks(texts: pa.Array) -> pa.ListArray:
    """Split texts into chunks, each starting with a space that represents its first marker."""
    data, offsets = get_utf8_buffers(texts)
    starts = offsets[:-1][np.diff(offsets) > 0]
    data = np.insert(data, starts, ord(" "))
    offsets = offsets + np.searchsorted(starts, offsets)
    is_space = data == ord(" ")
    byte0, byte1, byte2 = SPACE_MARKER.encode()
    follows_marker = np.zeros(len(data), bool)
    follows_marker[1:] = is_space[:-1]
    follows_marker[3:] |= (
        (data[:-3] == byte0) & (data[1:-2] == byte1) & (data[2:-1] == byte2)
    )
    return split_texts(data, offsets, is_space & ~follows_marker)


def _segment_texts(
    processor: SentencePieceProcessor, texts: list[str]
) -> list[list[int]]:
    return processor.encode(texts, num_threads=1)


def _segment_chunks(
    processor: SentencePieceProcessor, chunks: list[str]
) -> list[list[int]]:
    """Encode chunks without their first marker; SentencePiece re-adds it for non-empty input."""
    marker_ids = [processor.piece_to_id(SPACE_MARKER)]
    return [
        ids or marker_ids for ids in _segment_texts(processor, [c[1:] for c in chunks])
    ]


def _segment_in_batches(
    segment: Callable[[list[str]], list[list[int]]], chunks: pa.Array
) -> pa.Array:
    starts = range(0, len(chunks), CHUNKS_PER_CALL)
    batches = (chunks.slice(start, CHUNKS_PER_CALL).to_pylist() for start in starts)
    return pa.concat_arrays(
        [
            pa.array([], TOKEN_IDS_TYPE),
            *(pa.array(segment(b), TOKEN_IDS_TYPE) for b in batches),
        ]
    )
