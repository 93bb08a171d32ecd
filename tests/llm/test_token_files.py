"""Tests that token files round-trip exactly and that only the requested data is read."""

import io
import struct
import zlib
from itertools import accumulate

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from dayzero.llm import recipe
from dayzero.llm.inputs import tokenizer_file
from dayzero.llm.reports import stored_tokens
from dayzero.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from dayzero.llm.token_files import read_ids, write_ids, write_texts
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    read_table_rows,
    to_sorted_tuples,
)

TOKENIZER_PATH = tokenizer_file(recipe.STORAGE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
FRAMES = [b"first frame", b"", b"third frame"]


def encode_with_eos(text: str | None) -> list[int]:
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def build_seekable_file() -> bytes:
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    for frame in FRAMES:
        writer.add(frame)
    writer.finish(b"note")
    return stream.getvalue()


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output_dir = tmp_path / "with space é"
    write_texts(
        documents(spark, make_edge_case_rows()),
        str(output_dir),
        TOKENIZER_PATH,
        end_id=2,
    )
    assert len(list(output_dir.glob("*.zst"))) > 1
    # Simulate a partial file left by a task attempt whose executor was lost.
    (output_dir / "tokens-000000-999999.zst").write_bytes(b"half a file")

    stored = sorted(
        read_ids(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, encode_with_eos(text)) for doc_id, text in make_edge_case_rows()
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.ids) for row in stored
    ) == to_sorted_tuples(expected)
    non_null_ids = sorted(doc_id for doc_id, _ in expected if doc_id is not None)
    assert [row.doc_id for row in stored] == [*non_null_ids, None]
    assert [row.start for row in stored] == [
        0,
        *accumulate(len(row.ids) for row in stored[:-1]),
    ]

    subset = read_ids(spark, str(output_dir), doc_ids=[7, 60, 10**9])
    assert to_sorted_tuples(subset) == to_sorted_tuples(
        row for row in stored if row.doc_id in (7, 60)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_texts(documents(spark, []), str(output_dir), TOKENIZER_PATH, end_id=2)


def test_empty_input_writes_empty_store(spark, out):
    write_texts(documents(spark, []), out, TOKENIZER_PATH, end_id=2)
    assert read_ids(spark, out).count() == 0


def test_large_vocabulary_uses_four_bytes_and_ids_are_never_truncated(spark, tmp_path):
    rows = [(1, [70_000, None, 3]), (2, None), (3, [5])]
    encoded = spark.createDataFrame(rows, "doc_id INT, ids ARRAY<BIGINT>")
    write_ids(encoded, str(tmp_path / "wide"), vocabulary_size=70_001)
    stored = to_sorted_tuples(read_ids(spark, str(tmp_path / "wide")).drop("ids_crc32"))
    assert stored == [(1, 0, [70_000, 3]), (2, 2, []), (3, 2, [5])]
    with pytest.raises(PythonException, match="outside the vocabulary"):
        write_ids(encoded, str(tmp_path / "narrow"), vocabulary_size=50_000)


def test_standard_zstd_decompressor_reads_frames_and_skips_metadata():
    reader = zstandard.ZstdDecompressor().stream_reader(
        build_seekable_file(), read_across_frames=True
    )
    assert reader.read() == b"".join(FRAMES)


def test_corrupt_frame_does_not_affect_other_frames():
    # Deliberately corrupt the first frame.
    reader = SeekableReader(
        io.BytesIO(build_seekable_file().replace(b"first", b"worst"))
    )
    assert (reader.frames(1, 3), reader.note) == (FRAMES[1:], b"note")
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.frames(0, 1)


@pytest.mark.parametrize("length", [0, 30, -1])
def test_rejects_truncated_file(length):
    with pytest.raises(CorruptFileError):
        SeekableReader(io.BytesIO(build_seekable_file()[:length]))


def test_report_matches_reference_on_sample_documents(spark, samples):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows(samples / "sf0.001", "documents", "doc_id", "text")
    ):
        ids = encode_with_eos(text)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert to_sorted_tuples(
        stored_tokens(spark, str(samples / "sf0.001"))
    ) == to_sorted_tuples(expected)
