"""Token alignment between a byte-level tokenizer (A) and a SentencePiece model (B).

Vocabulary transfer and cross-tokenizer distillation need a mapping between the two token sequences
of a text. An alignment group ends at every byte offset that is a token boundary in both.
"""

import json
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers.pre_tokenizers import ByteLevel

from dayzero.llm import merge_path
from dayzero.llm.arrays import (
    dictionary_encode_words,
    gather_token_ids,
    list_offsets,
    build_list_array,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from dayzero.llm.inputs import select_texts
from dayzero.llm.pretokens import JsonTokenizer
from dayzero.llm.sentence_pieces import SPACE_MARKER, SentencePieceModel
from dayzero.llm.word_table import WordTable

# Batch sizes, in bytes of text, for word lookup and token alignment respectively.
ENCODE_BYTES = 8 * 2**20
ALIGN_BYTES = 2**18
GROUPS_SCHEMA = "ARRAY<STRUCT<a_ids: ARRAY<INT>, b_ids: ARRAY<INT>>>"
OVERLAPS_SCHEMA = "ARRAY<STRUCT<a: BIGINT, b: BIGINT, bytes: BIGINT>>"


class TokenAligner:
    """Aligns the tokens of a byte-level `tokenizers` file (A) and a SentencePiece model (B).

    Both are broadcast to the executors once. B prepends a space to every text, so A's input gets
    one too. Neither adds special tokens, and special token strings are treated as plain text.
    """

    def __init__(self, spark: SparkSession, a_path: str | Path, b_path: str | Path):
        self._a = JsonTokenizer(spark, a_path, special_strings=False)
        self._b = SentencePieceModel(spark, b_path)
        vocabs = load_byte_level_vocab(a_path), load_sentencepiece_vocab(b_path)
        self._spellings = spark.sparkContext.broadcast(vocabs)

    def align(self, docs: DataFrame) -> DataFrame:
        """Align each full text, returning `doc_id`, `groups` (`a_ids`, `b_ids`) and `overlaps`.

        An overlap holds the zero-based positions `a` and `b` of two tokens and the number of
        `bytes` they share.

        A text yields no tokens if it is null or empty, or if either tokenisation fails to
        round-trip byte for byte, e.g. when the text contains the SentencePiece space marker. Each
        input row produces one output row, even with a duplicate or null id, so empty input
        produces no rows. Other columns are ignored.
        """

        def align_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in self.blocks(batches, with_overlaps=True):
                yield from block

        schema = f"doc_id BIGINT, groups {GROUPS_SCHEMA}, overlaps {OVERLAPS_SCHEMA}"
        return select_texts(docs).mapInArrow(align_partition, schema)

    def blocks(
        self,
        batches: Iterable[pa.RecordBatch],
        block_bytes: int = ENCODE_BYTES,
        with_overlaps: bool = False,
    ) -> Iterator[Iterator[pa.RecordBatch]]:
        """Align texts within a task, yielding an iterator of small batches for each block.

        Encodings are cached, so each distinct word is encoded once per task.
        """
        encoders = {
            "a": (self._a.cut, WordTable(self._a.encode)),
            "b": (self._b.cut, WordTable(self._b.segment)),
        }
        for block in rebatch_by_text_size(batches, block_bytes):
            for side, (split_words, table) in encoders.items():
                texts = _prepend_space(block["text"]) if side == "a" else block["text"]
                words, indices = dictionary_encode_words(texts, split_words)
                block = block.append_column(
                    side, gather_token_ids(indices, table.look_up(words))
                )
            yield (
                self._aligned(batch, with_overlaps)
                for batch in rebatch_by_text_size([block], ALIGN_BYTES)
            )

    def _aligned(self, batch: pa.RecordBatch, with_overlaps: bool) -> pa.RecordBatch:
        """Align a batch of texts as one concatenated sequence.

        Both sides have a token boundary at the end of each text, so no group spans two texts.
        """
        expected = _prepend_space(batch["text"]).cast(pa.binary())
        is_valid = pc.binary_length(batch["text"]).to_numpy() > 0
        for side, vocab in zip("ab", self._spellings.value):
            tokens = build_list_array(
                list_offsets(batch[side]), vocab.take(batch[side].flatten())
            )
            is_valid &= np.asarray(pc.equal(pc.binary_join(tokens, b""), expected))

        ids, doc_offsets, byte_ends = {}, {}, {}
        for side, vocab in zip("ab", self._spellings.value):
            ids[side] = batch[side].filter(is_valid).flatten()
            doc_offsets[side] = lengths_to_offsets(
                np.diff(list_offsets(batch[side])) * is_valid
            )
            token_lengths = pc.binary_length(vocab).take(ids[side])
            byte_ends[side] = np.cumsum(token_lengths.to_numpy(), dtype=np.int64)

        overlaps = merge_path.overlaps(byte_ends["a"], byte_ends["b"])
        group_ends = np.flatnonzero(overlaps.closes)
        group_offsets = {
            side: np.append(0, pos[group_ends] + 1) for side, pos in zip("ab", overlaps)
        }
        groups = _to_struct_array(
            {
                f"{side}_ids": build_list_array(group_offsets[side], ids[side])
                for side in "ab"
            }
        )
        row_offsets = np.searchsorted(group_offsets["a"], doc_offsets["a"])
        result = {
            "doc_id": batch["doc_id"],
            "groups": build_list_array(row_offsets, groups),
        }
        if with_overlaps:
            row_offsets = np.searchsorted(overlaps.a, doc_offsets["a"])
            fields = {
                side: pos - np.repeat(doc_offsets[side][:-1], np.diff(row_offsets))
                for side, pos in zip("ab", overlaps)
            }
            shared_bytes = np.diff(
                np.minimum(byte_ends["a"][overlaps.a], byte_ends["b"][overlaps.b]),
                prepend=0,
            )
            result["overlaps"] = build_list_array(
                row_offsets, _to_struct_array(fields | {"bytes": shared_bytes})
            )
        return pa.record_batch(result)


def load_byte_level_vocab(path: str | Path) -> pa.BinaryArray:
    """Load the bytes of each token from a byte-level `tokenizers` file, indexed by token id.

    The alphabet maps printable bytes to themselves and the rest, in order, to U+0100 onwards.
    """
    alphabet = sorted(map(ord, ByteLevel.alphabet()))
    remapped = (code_point for code_point in alphabet if code_point > 255)
    byte_decoder = dict(zip(remapped, sorted(set(range(256)).difference(alphabet))))
    vocab = json.loads(Path(path).read_text(encoding="utf-8"))["model"]["vocab"]
    token_bytes = [b""] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        token_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
    return pa.array(token_bytes, pa.binary())


def load_sentencepiece_vocab(path: str | Path) -> pa.BinaryArray:
    """Load the bytes of each token from a SentencePiece model, indexed by token id.

    The space marker decodes to a space and <0xHH> to a single byte.
    """
    processor = SentencePieceProcessor(model_proto=Path(path).read_bytes())
    pieces = processor.id_to_piece(list(range(processor.piece_size())))
    return pa.array(
        (
            bytes.fromhex(piece[3:-1])
            if processor.is_byte(i)
            else piece.replace(SPACE_MARKER, " ").encode()
        )
        for i, piece in enumerate(pieces)
    )


def _prepend_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise("", texts.cast(pa.string()), " ")


def _to_struct_array(fields: dict[str, pa.Array | np.ndarray]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
