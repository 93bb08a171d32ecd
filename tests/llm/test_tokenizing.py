"""Tests that word-table encoding and token counts match the tokenizer libraries on whole texts."""

import hashlib
import json
import struct
import uuid

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dayzero.llm import recipe, sentence_pieces, word_table
from dayzero.llm.arrays import gather_token_ids, build_list_array, rebatch_by_text_size
from dayzero.llm.inputs import tokenizer_file
from dayzero.llm.pretokens import JsonTokenizer
from dayzero.llm.reports import document_lengths, piece_digests
from dayzero.llm.sentence_pieces import (
    SentencePieceModel,
    split_into_chunks,
    pieces_stay_within_chunks,
)
from dayzero.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    read_table_rows,
    to_sorted_tuples,
)

SENTENCEPIECE_MODEL_PATH = tokenizer_file(recipe.PIECE_MODEL)
BYTE_LEVEL_TOKENIZER_PATH = tokenizer_file(recipe.COUNTING_TOKENIZER)
PROCESSOR = SentencePieceProcessor(model_file=str(SENTENCEPIECE_MODEL_PATH))


def encode_with_sentencepiece(text: str | None) -> list[int]:
    return PROCESSOR.encode(text or "", add_bos=True, add_eos=True)


def count_bytes_and_tokens(
    rows: list[tuple], path=BYTE_LEVEL_TOKENIZER_PATH
) -> list[tuple]:
    encode = Tokenizer.from_file(str(path)).encode
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return [
        (i, len(t.encode()), len(encode(t, add_special_tokens=False))) for i, t in texts
    ]


@pytest.fixture(
    scope="module", params=[recipe.COUNTING_TOKENIZER, recipe.STORAGE_TOKENIZER]
)
def tokenizers(request, spark) -> tuple[JsonTokenizer, Tokenizer]:
    path = tokenizer_file(request.param)
    return JsonTokenizer(spark, path), Tokenizer.from_file(str(path))


def test_multi_block_encode_and_decode_match_library_on_edge_cases(spark):
    model = SentencePieceModel(spark, SENTENCEPIECE_MODEL_PATH)
    rows = make_edge_case_rows()
    encoded = model.encode(documents(spark, rows).repartition(3), block_bytes=600)
    expected = [
        (
            i,
            encode_with_sentencepiece(text),
            PROCESSOR.decode(encode_with_sentencepiece(text)),
        )
        for i, text in rows
    ]
    assert to_sorted_tuples(
        encoded.withColumn("text", model.decode("ids"))
    ) == to_sorted_tuples(expected)


def test_encoding_falls_back_to_whole_texts_when_pieces_can_cross_chunks(
    spark, monkeypatch
):
    assert pieces_stay_within_chunks(PROCESSOR)
    monkeypatch.setattr(sentence_pieces, "pieces_stay_within_chunks", lambda _: False)
    rows = [(1, " a  b"), (2, None)]
    encoded = SentencePieceModel(spark, SENTENCEPIECE_MODEL_PATH).encode(
        documents(spark, rows), add_ends=False
    )
    assert to_sorted_tuples(encoded) == [(1, PROCESSOR.encode(" a  b")), (2, [])]


def test_decoding_skips_nulls(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, *encode_with_sentencepiece("a")],)],
        "ids ARRAY<BIGINT>",
    )
    decoded = ids_df.select(
        SentencePieceModel(spark, SENTENCEPIECE_MODEL_PATH).decode("ids")
    )
    assert to_sorted_tuples(decoded) == [("",), ("",), ("a",)]


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXTS, max_size=4))
def test_chunked_encoding_matches_whole_text_encoding(texts):
    for text, chunks in zip(
        texts, split_into_chunks(pa.array(texts, pa.string())).to_pylist()
    ):
        ids = sentence_pieces._segment_chunks(PROCESSOR, chunks)
        assert sum(ids, []) == PROCESSOR.encode(text)


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXTS, max_size=4))
def test_pretoken_encoding_matches_whole_text_encoding(tokenizers, texts):
    tokenizer, reference = tokenizers
    pretokens = tokenizer.cut(pa.array(texts, pa.string()))
    indices = build_list_array(
        pretokens.offsets, pa.array(range(len(pretokens.flatten())), pa.int32())
    )
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        gather_token_ids(indices, tokenizer.encode(pretokens.flatten())).to_pylist()
        == expected
    )


def test_plain_text_is_split_into_individual_pretokens(tokenizers):
    pretokens = tokenizers[0].cut(pa.array(["Hé, 12 mo!\nNu"]))
    assert pretokens.to_pylist() == [["Hé", ",", " 12", " mo", "!", "\n", "Nu"]]


def test_edge_case_token_counts_match_library_across_word_tables(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "5"})
    monkeypatch.setattr(word_table, "BUCKETS_PER_TABLE", 2)
    counts = count_tokens(
        documents(spark, make_edge_case_rows()),
        BYTE_LEVEL_TOKENIZER_PATH,
        block_bytes=600,
    )
    assert to_sorted_tuples(counts) == to_sorted_tuples(
        count_bytes_and_tokens(make_edge_case_rows())
    )


def test_counting_falls_back_to_whole_texts_for_unknown_pipeline(spark, tmp_path):
    config = json.loads(BYTE_LEVEL_TOKENIZER_PATH.read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    rows = [(1, "tokenization,again\nand again"), (2, None)]
    assert to_sorted_tuples(
        count_tokens(documents(spark, rows), path)
    ) == count_bytes_and_tokens(rows, path)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_handles_empty_corpus(spark, rows):
    docs = documents(spark, rows)
    assert to_sorted_tuples(
        SentencePieceModel(spark, SENTENCEPIECE_MODEL_PATH).encode(docs)
    ) == [(i, [1, 2]) for i, _ in rows]
    assert to_sorted_tuples(count_tokens(docs, BYTE_LEVEL_TOKENIZER_PATH)) == [
        (i, 0, 0) for i, _ in rows
    ]


@pytest.mark.parametrize("room, described", [(10**6, "a bb ccc"), (0, "a bb bb ccc")])
def test_word_table_caches_results_within_size_limit(monkeypatch, room, described):
    monkeypatch.setattr(word_table, "TABLE_BYTES", room)
    cache_misses = []

    def compute_lengths(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int32())

    table = word_table.WordTable(compute_lengths)
    assert table.look_up(pa.array(["a", "bb", "a"])).to_pylist() == [1, 2, 1]
    assert table.look_up(pa.array(["bb", "ccc"])).to_pylist() == [2, 3]
    assert cache_misses == described.split()


def test_rebatching_is_independent_of_input_batch_size():
    table = pa.table({"text": ["x" * (n * 37 % 500) for n in range(200)]})
    sizes = [
        [len(b) for b in rebatch_by_text_size(table.to_batches(batch_size), 2_000)]
        for batch_size in (1, 7, 200)
    ]
    assert (
        sizes[0] == sizes[1] == sizes[2] and sum(sizes[0]) == 200 and len(sizes[0]) > 20
    )


def test_reports_match_reference_on_sample_documents(spark, samples):
    data_dir = str(samples / "sf0.001")
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")

    def compute_digests(ids: list[int]) -> tuple:
        payloads = struct.pack(f"<{len(ids)}I", *ids), PROCESSOR.decode(ids).encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (doc_id, *compute_digests(encode_with_sentencepiece(text)))
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(piece_digests(spark, data_dir)) == to_sorted_tuples(
        expected
    )
    expected = [(*row, row[2] > 512) for row in count_bytes_and_tokens(rows)]
    assert to_sorted_tuples(document_lengths(spark, data_dir)) == to_sorted_tuples(
        expected
    )


def test_nondeterministic_input_fails_the_job(spark):
    random_text_udf = udf(lambda: uuid.uuid4().hex).asNondeterministic()
    docs = spark.range(3).select(
        col("id").alias("doc_id"), random_text_udf().alias("text")
    )
    with pytest.raises(PySparkException, match="differed between two readings"):
        count_tokens(docs, BYTE_LEVEL_TOKENIZER_PATH).collect()
