"""Tests for line, paragraph and passage deduplication. All texts are synthetic."""

import random
import unicodedata
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from dayzero.llm import recipe, repeats
from dayzero.llm.repeats import remove_repeats
from dayzero.llm.reports import repeated_text
from dayzero.llm.units import DedupUnits, remove_spans
from dayzero.operators import skew
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    make_prose,
    read_table_rows,
    to_sorted_tuples,
)

LINE_UNITS = DedupUnits(passage_words=None)


def reference_remove_spans(text: str, spans) -> str:
    removed_positions = {pos for start, end, _ in spans for pos in range(start, end)}
    return "".join(
        character for pos, character in enumerate(text) if pos not in removed_positions
    )


def texts_by_id(df) -> dict:
    return {row.doc_id: row.text for row in df.collect()}


def count_non_duplicate_words(
    texts: dict[int, str], passage_words: int, with_lines: bool = True
) -> dict:
    """Return each document's words that are not part of a previously seen line, text or passage."""
    seen, remaining_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = text.split(), set()
        normalized = [unicodedata.normalize("NFKC", word).casefold() for word in words]
        line_offsets = [0, *accumulate(len(line.split()) for line in text.split("\n"))]
        passages = [
            (end - passage_words, end) for end in range(passage_words, len(words) + 1)
        ]
        lines = [
            (a, b)
            for a, b in pairwise(line_offsets)
            if any(map(str.isalnum, "".join(words[a:b])))
        ]
        for start, end in sorted(
            {*(lines if with_lines else []), (0, len(words)), *passages}
        ):
            unit = " ".join(normalized[start:end])
            removed_positions.update(range(start, end) if unit in seen else ())
            seen.add(unit)
        remaining_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return remaining_words


def test_line_dedup_matches_sequential_reference(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 1_000)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    rng = random.Random(6)
    lines = [make_prose(3, n) for n in range(150)] + [
        "Ｈot  STRAßE",
        " hot\tstrasse\r",
        "",
        " ",
    ] * 25
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(0, 6)))) for n in range(120)]

    def split_words_by_line(text: str) -> list[list[str]]:
        return [line.split() for line in text.split("\n") if line.split()]

    seen = set()
    expected = {doc_id: [] for doc_id, _ in rows}
    for doc_id, text in rows:
        for words in split_words_by_line(text):
            normalized = unicodedata.normalize("NFKC", " ".join(words)).casefold()
            expected[doc_id] += [words] * (normalized not in seen)
            seen.add(normalized)

    result = remove_repeats(documents(spark, rows).repartition(3), LINE_UNITS).collect()
    assert {row.doc_id: split_words_by_line(row.text) for row in result} == expected
    assert all(
        row.text == reference_remove_spans(rows[row.doc_id][1], row.removed)
        for row in result
    )


@pytest.mark.parametrize(
    "text, left",
    [
        ("X\nb", "b"),
        ("é\nX\n", "é\n"),
        ("a\n  X\n  b", "a\n  b"),
        ("a\n\nX\nb", "a\n\nb"),
        ("a X\nb", "a\nb"),
        ("é X X é X", "é é"),
        (" X\nX\n", ""),
    ],
)
def test_remove_spans_keeps_whitespace_on_one_side(text, left):
    spans = [
        (offset, offset + 1, 0)
        for offset, byte in enumerate(text.encode())
        if byte == ord("X")
    ]
    cleaned, removed = remove_spans(text, spans * 2)
    assert cleaned == left == reference_remove_spans(text, removed)


def test_paragraph_dedup_respects_min_chars_and_priority(spark):
    rows = [
        (1, "one two\nthree\n\nok", None),
        (2, "ok\n \none\ntwo three", 5),
        (3, "one two", 1),
    ]
    docs = documents(spark, rows, "crawled INT")
    result = remove_repeats(
        docs, DedupUnits("paragraph", min_chars=3), priority="crawled"
    )
    assert texts_by_id(result) == {1: "ok", 2: rows[1][1], 3: "one two"}


def test_recipe_removes_short_duplicate_lines_regardless_of_frequency(spark):
    rows = [(n, f"own{n}\nShare this page") for n in range(20)] + [
        (20, "ok\na"),
        (21, "b\nOK"),
    ]
    result = remove_repeats(documents(spark, rows).repartition(3), recipe.REPEAT_UNITS)
    assert texts_by_id(result) == dict(rows) | {n: f"own{n}" for n in range(1, 20)} | {
        21: "b"
    }


def test_removes_short_duplicates_regardless_of_line_wrapping(spark):
    rows = [(1, "a b\nc d"), (2, "a\nb c\nd"), (3, "e\nA B C D"), (4, "a b c\nf")]
    result = remove_repeats(documents(spark, rows).coalesce(1), recipe.REPEAT_UNITS)
    assert texts_by_id(result) == dict(rows) | {2: "", 3: "e"}


def test_removes_duplicate_passages_within_and_across_lines(spark):
    rows = []
    for n in range(30):
        passage = [f"p{n}w{pos}" for pos in range(50 if n % 3 else 39)]
        rewrapped = " ".join(passage[:20]) + "\n" + " ".join(passage[20:])
        rows.append(
            (
                n,
                f"{make_prose(n, n)} before{n} {' '.join(passage)} after{n} {make_prose(9, 50 + n)}",
            )
        )
        rows.append(
            (100 + n, f"{make_prose(20, 100 + n)} {rewrapped} {make_prose(n, 150 + n)}")
        )
    cleaned = texts_by_id(remove_repeats(documents(spark, rows)))
    for doc_id, text in rows:
        if doc_id < 100 or doc_id % 100 % 3 == 0:
            assert cleaned[doc_id] == text
        else:
            assert cleaned[doc_id].split() == [
                word for word in text.split() if word.isalpha()
            ]


def test_removes_duplicate_excerpts_entirely(spark):
    words = make_prose(300).split()
    rows = [(0, " ".join(words))] + [
        (n, " ".join(words[7 * n : 8 * n + 49])) for n in range(1, 20)
    ]
    cleaned = texts_by_id(remove_repeats(documents(spark, rows), recipe.REPEAT_UNITS))
    assert cleaned == dict(rows) | dict.fromkeys(range(1, 20), "")


@pytest.mark.parametrize(
    "passage_words, block_bytes", [(10, 1), (10, 2_000), (50, 10**6)]
)
def test_passage_dedup_matches_sequential_reference(
    spark, monkeypatch, passage_words, block_bytes
):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 4)
    rng = random.Random(7)
    sources = [make_prose(20 * passage_words, n).split() for n in range(4)] + [
        ["é", "ß"] * 200
    ]

    def make_excerpt() -> str:
        words = rng.choice(sources)
        words = words[rng.randrange(len(words)) :][: rng.randint(1, 2 * passage_words)]
        return "".join(word + rng.choice(" " * 20 + "\n") for word in words)

    rows = [
        (n, "".join(make_excerpt() for _ in range(rng.randint(0, 4))))
        for n in range(100)
    ]
    docs = documents(spark, rows + rows[::5]).repartition(3)
    result = remove_repeats(docs, DedupUnits(passage_words=passage_words)).collect()
    expected = count_non_duplicate_words(dict(rows), passage_words)
    assert len(result) == 120
    assert [row.text.split() for row in result] == [
        expected[row.doc_id] for row in result
    ]


def test_removed_spans_are_labeled_with_coarsest_duplicate_kind(spark):
    passage = make_prose(60)
    unique_texts = [make_prose(9, n) for n in range(1, 6)]
    original = f"Share this\n{unique_texts[0]} {passage} {unique_texts[1]}"
    mixed = f"Share this\n{unique_texts[2]} {passage}\nShare this\n{unique_texts[3]}"
    result = remove_repeats(
        documents(
            spark, [(1, original), (2, mixed), (3, original), (4, unique_texts[4])]
        )
    )
    kinds = {
        row.doc_id: [span.kind for span in row.removed] for row in result.collect()
    }
    assert kinds == {1: [], 2: ["line", "passage"], 3: ["text"], 4: []}


def test_non_alphanumeric_lines_are_removed_only_from_duplicate_documents(spark):
    code = "int one() {\n  return 1;\n}\n---\nint two() {\n  return 2;\n}\n---\n"
    rows = [(1, code), (2, code), (3, "}\n٣\n٣\n* * *"), (4, "* * *"), (5, "* * *")]
    cleaned = texts_by_id(remove_repeats(documents(spark, rows), LINE_UNITS))
    assert cleaned == {1: code, 2: "", 3: "}\n٣\n* * *", 4: "* * *", 5: ""}


def test_salting_spreads_hot_key_across_partitions(spark, configure, monkeypatch):
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    constant_columns = [
        f"0 AS {name}" for name in "priority content start end kind high low".split()
    ]
    duplicates = spark.range(0, 8_000, 1, 4).selectExpr(
        "id AS doc_id", *constant_columns
    )
    ranked = repeats.rank_with_salting(
        duplicates, skew.find_hot_keys(duplicates, col("high"))
    )
    partition_sizes = [
        row[1] for row in ranked.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 1_000
    assert ranked.filter("NOT is_later").count() <= 8_000 / 100 * skew.SALTS_PER_SHARE


def test_passages_do_not_cross_document_boundaries():
    units = DedupUnits().find(pa.array([make_prose(49, 1), "", make_prose(49, 2)]))
    assert units["row"].tolist() == [0, 2]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = documents(
        spark, make_edge_case_rows() + [(None, "no id"), (None, "SAME ID")]
    )
    result = remove_repeats(docs.withColumn("removed", docs.doc_id).repartition(3))
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "removed"]
    assert to_sorted_tuples(result.drop("text", "removed")) == to_sorted_tuples(
        docs.drop("text")
    )
    texts = to_sorted_tuples(
        result.filter("doc_id < 9 OR doc_id IS NULL").select("doc_id", "text")
    )
    # Documents 4 and 8 have the same words as documents 3 and 7, respectively.
    unchanged = [
        row
        for row in make_edge_case_rows()
        if row[0] is None or row[0] < 8 and row[0] != 4
    ]
    assert texts == to_sorted_tuples(
        [*unchanged, (4, ""), (8, ""), (None, "no id"), (None, "")]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_handles_empty_corpus(spark, rows):
    assert (
        to_sorted_tuples(
            remove_repeats(documents(spark, rows)).select("doc_id", "text")
        )
        == rows
    )


def test_report_matches_reference_on_sample_documents(spark, samples):
    originals = dict(
        read_table_rows(samples / "sf0.001", "documents", "doc_id", "text")
    )
    first_id_by_text = {text: doc_id for doc_id, text in reversed(originals.items())}
    report = repeated_text(spark, str(samples / "sf0.001")).collect()
    assert len(report) == len(originals)
    assert any(row.has_repeated_passage for row in report)
    expected = count_non_duplicate_words(originals, 50)
    without_line_dedup = count_non_duplicate_words(originals, 50, with_lines=False)
    for row in report:
        original = originals[row.doc_id]
        assert row.text.split() == expected[row.doc_id]
        assert bool(row.removed) == (expected[row.doc_id] != original.split())
        assert row.has_repeated_passage == (
            without_line_dedup[row.doc_id] != original.split()
        )
        assert row.text == reference_remove_spans(original, row.removed)
        assert row.removed_chars == len(original) - len(row.text)
        if first_id_by_text[original] != row.doc_id:
            assert row.text == ""
