"""Test the pipeline end to end on the sample documents plus injected synthetic rows."""

import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from corpus_pipeline import STAGES, run
from dayzero.llm import recipe
from dayzero.llm.inputs import tokenizer_file
from dayzero.sources.stored_table import StoredTable
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    read_table_rows,
    to_sorted_tuples,
)

CLEAN, COPY, NEAR_COPY, QUOTING, JUNK = range(5_001, 5_006)


@pytest.fixture(scope="module")
def corpus(sample_dir) -> pa.Table:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    high_quality_ids = {
        i
        for i, label in read_table_rows(sample_dir, "labels", "doc_id", "quality")
        if label
    }
    words = " ".join(
        r["text"] for r in table.to_pylist() if r["doc_id"] in high_quality_ids
    ).split()[::-7]
    texts = {
        CLEAN: words[:5_000],
        COPY: words[:5_000],
        NEAR_COPY: words[:5_001],
        QUOTING: words[6_000:6_100] + words[200:280] + words[6_100:6_200],
        JUNK: [f"{word.upper()}!!" for word in words[7_000:7_200]],
    }
    injected = [(doc_id, " ".join(text)) for doc_id, text in texts.items()] * 2
    edge_cases = [
        (doc_id and 6_000 + doc_id % 100, text)
        for doc_id, text in make_edge_case_rows()[1:]
    ]
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*injected, *edge_cases, (7_000, None)]
    ]
    table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
    for name in [*CONFLICTING_COLUMNS, "removed"]:
        table = table.append_column(name, pa.repeat(name, len(table)))
    return table


def make_data_dir(documents: pa.Table, sample_dir: str, data_dir) -> str:
    pq.write_table(documents, data_dir / "documents.parquet")
    shutil.copyfile(f"{sample_dir}/labels.parquet", data_dir / "labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def built(spark, corpus, sample_dir, tmp_path_factory) -> str:
    data_dir = make_data_dir(corpus, sample_dir, tmp_path_factory.mktemp("corpus"))
    run(spark, data_dir, f"{data_dir}/out")
    return data_dir


@pytest.fixture(scope="module")
def stages(spark, built) -> list[list[dict]]:
    tables = (StoredTable.latest(spark, f"{built}/out/{name}") for name, _ in STAGES)
    return [table.toArrow().to_pylist() for table in tables]


def test_all_stages_except_last_preserve_columns(corpus, stages):
    for rows in stages[:-1]:
        assert list(rows[0]) == corpus.column_names
        assert all(
            row[name] == name
            for row in rows
            for name in [*CONFLICTING_COLUMNS, "removed"]
        )


def test_each_injected_case_is_handled_by_expected_stage(corpus, stages):
    def get_injected_ids(rows: list[dict]) -> list[int]:
        return sorted(
            row["doc_id"] for row in rows if row["doc_id"] in range(CLEAN, JUNK + 1)
        )

    assert get_injected_ids(stages[0]) == sorted([CLEAN, COPY, NEAR_COPY, QUOTING] * 2)
    assert (
        get_injected_ids(stages[1]) == get_injected_ids(stages[2]) == [CLEAN, QUOTING]
    )
    before, after = ({row["doc_id"]: row for row in rows} for rows in stages[1:3])
    assert after[CLEAN] == before[CLEAN]
    assert len(after[QUOTING]["text"].split()) == 200
    assert after[QUOTING]["n_chars"] == len(after[QUOTING]["text"])


def test_mix_upsamples_and_downsamples_remaining_documents(stages):
    before, after = (
        Counter(tuple(row.values()) for row in rows) for rows in stages[2:4]
    )
    assert set(after) < set(before)
    assert set(after.values()) == {1, 2, 3}


def test_every_mixed_row_is_tokenized(stages):
    encode = SentencePieceProcessor(
        model_file=str(tokenizer_file(recipe.PIECE_MODEL))
    ).encode
    expected = [
        (row["doc_id"], [1, *encode(row["text"] or ""), 2]) for row in stages[3]
    ]
    assert to_sorted_tuples(
        (row["doc_id"], row["ids"]) for row in stages[4]
    ) == to_sorted_tuples(expected)


def test_rerun_skips_completed_stages(spark, built, stages, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, None) for name, _ in STAGES])
    assert run(spark, built, f"{built}/out").count() == len(stages[-1])


def test_stages_rerun_when_input_recipe_or_tokenizer_changes(
    spark, corpus, sample_dir, tmp_path, monkeypatch
):
    executed_stages = []

    def make_stub_stage(name: str):
        return name, lambda spark, docs, sf_dir: executed_stages.append(
            name
        ) or docs.select("doc_id")

    def run_and_count() -> tuple[int, int]:
        executed_stages.clear()
        return run(spark, str(tmp_path), str(tmp_path / "out")).count(), len(
            executed_stages
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stub_stage(name) for name, _ in STAGES[-2:]]
    )
    make_data_dir(corpus[:3], sample_dir, tmp_path)
    assert [run_and_count(), run_and_count()] == [(3, 2), (3, 0)]
    pq.write_table(corpus[:4], tmp_path / "documents.parquet")
    assert run_and_count() == (4, 2)
    pq.write_table(
        pa.table({"doc_id": [1], "quality": [0]}), tmp_path / "labels.parquet"
    )
    assert run_and_count() == (4, 2)
    monkeypatch.setattr(recipe, "MAX_REPEATS", 2)
    assert run_and_count() == (4, 2)
    # A dummy file is enough because the stub stages never load the model.
    (tmp_path / recipe.PIECE_MODEL).write_bytes(b"another model")
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    assert [run_and_count(), run_and_count()] == [(4, 1), (4, 0)]


def test_all_stages_handle_empty_input(spark, corpus, sample_dir, tmp_path):
    result = run(spark, make_data_dir(corpus[:0], sample_dir, tmp_path))
    assert (result.count(), result.columns) == (
        0,
        ["doc_id", "ids", "n_tokens", "decoded_sha256"],
    )
