"""Test merge-path alignment and link counts against a reference built on the tokenizer libraries."""

from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dayzero.llm import merge_path, recipe
from dayzero.llm.alignment import TokenAligner
from dayzero.llm.inputs import tokenizer_file
from dayzero.llm.reports import tokenizer_agreement
from dayzero.llm.token_links import TokenLinks
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_prose,
    read_table_rows,
    to_sorted_tuples,
)

Groups = list[tuple[list[int], list[int]]]


class ReferenceAligner:
    """Align one text at a time by calling both tokenizer libraries directly."""

    def __init__(self):
        self.a = Tokenizer.from_file(str(tokenizer_file(recipe.COUNTING_TOKENIZER)))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(
            model_file=str(tokenizer_file(recipe.PIECE_MODEL))
        )

    def tokens(self, text: str | None) -> list[list[tuple[int, int]]]:
        """Return the (token ID, end offset) pairs from each tokenizer."""
        a_encoding = self.a.encode(f" {text}", add_special_tokens=False)
        b_ids = self.b.encode(text or "")
        b_token_bytes = [
            (
                bytes([int(piece[1:-1], 16)])
                if self.b.is_byte(i)
                else piece.replace("▁", " ").encode()
            )
            for i, piece in zip(b_ids, map(self.b.id_to_piece, b_ids))
        ]
        if not text or b"".join(b_token_bytes) != f" {text}".encode():
            return [[], []]
        sides = (a_encoding.ids, a_encoding.tokens), (b_ids, b_token_bytes)
        return [list(zip(ids, accumulate(map(len, tokens)))) for ids, tokens in sides]

    def groups(self, text: str | None) -> Groups:
        sides = self.tokens(text)
        shared_offsets = set.intersection(*({end for _, end in side} for side in sides))
        grouped_ids = []
        for side in sides:
            boundaries = [
                0,
                *(n for n, (_, end) in enumerate(side, 1) if end in shared_offsets),
            ]
            grouped_ids.append(
                [[i for i, _ in side[start:end]] for start, end in pairwise(boundaries)]
            )
        return list(zip(*grouped_ids))


def links_of(groups: Groups) -> Counter:
    links = Counter()
    for a_ids, b_ids in groups:
        for a, a_count in Counter(a_ids).items():
            for b, b_count in Counter(b_ids).items():
                links[a, b] += a_count * b_count
    return links


def reference_metrics(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected per-document metrics (with digests) and token ID pair counts."""
    doc_groups = [*map(ReferenceAligner().groups, (text for _, text in rows))]
    doc_links = [*map(links_of, doc_groups)]
    counts = Counter(pair for links in doc_links for pair in links)
    max_counts = Counter()
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    metrics = []
    for (doc_id, _), groups, links in zip(rows, doc_groups, doc_links):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        metrics.append(
            (
                doc_id,
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                links.total(),
                sum(
                    n_links
                    for pair, n_links in links.items()
                    if counts[pair] == max_counts[pair[0]]
                ),
                sum(n_links * counts[pair] for pair, n_links in links.items()),
                serialized and sha256(serialized.encode()).hexdigest(),
            )
        )
    return metrics, [
        (a, b, count, count == max_counts[a]) for (a, b), count in counts.items()
    ]


@pytest.fixture(scope="module")
def aligner(spark) -> TokenAligner:
    names = recipe.COUNTING_TOKENIZER, recipe.PIECE_MODEL
    return TokenAligner(spark, *map(tokenizer_file, names))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = [
        "a<|endoftext|>b <s> </s> <unk> <0x41>",
        "mark▁er",
        "中한😀é",
        make_prose(900, 3),
    ]
    texts += [
        prefix + unit * 301
        for prefix in ("", "a")
        for unit in "= 0 re ll . - \n".split(" ")
    ]
    return [*make_edge_case_rows(), *enumerate(texts, 500)]


@settings(max_examples=200, deadline=None)
@given(
    cuts=st.lists(st.sampled_from(["a", "b", "ab", ""])), piece_steps=st.integers(1, 9)
)
def test_overlaps_match_sequential_merge_for_any_chunk_size(cuts, piece_steps):
    a, b = (
        [n for n, cut in enumerate([*cuts, "ab"], 1) if side in cut] for side in "ab"
    )
    expected = [
        (i, j, a_end == b_end)
        for i, (a_start, a_end) in enumerate(pairwise([0, *a]))
        for j, (b_start, b_end) in enumerate(pairwise([0, *b]))
        if max(a_start, b_start) < min(a_end, b_end)
    ]
    assert (
        list(zip(*merge_path.overlaps(np.array(a), np.array(b), piece_steps)))
        == expected
    )

    merged = [side for _, side in sorted([(n, "a") for n in a] + [(n, "b") for n in b])]
    diagonals = np.arange(len(merged) + 1)
    splits = merge_path.find_diagonal_splits(np.array(a), np.array(b), diagonals)
    assert splits.tolist() == [merged[:steps].count("a") for steps in diagonals]


def test_groups_and_overlaps_match_reference_on_edge_cases(spark, aligner, rows):
    reference = ReferenceAligner()
    actual = aligner.align(documents(spark, rows)).toArrow().to_pylist()
    groups = (
        (r["doc_id"], [(g["a_ids"], g["b_ids"]) for g in r["groups"]]) for r in actual
    )
    assert to_sorted_tuples(groups) == to_sorted_tuples(
        (i, reference.groups(text)) for i, text in rows
    )

    by_id = {row["doc_id"]: row for row in actual}
    assert by_id[500]["groups"] and not by_id[501]["groups"]
    for doc_id, text in [*rows[9:69], *rows[-18:]]:
        byte_to_token = [
            [
                n
                for n, (start, end) in enumerate(pairwise([0, *ends]))
                for _ in range(start, end)
            ]
            for ends in ([end for _, end in side] for side in reference.tokens(text))
        ]
        expected = [
            (*pair, size) for pair, size in Counter(zip(*byte_to_token)).items()
        ]
        assert [
            tuple(overlap.values()) for overlap in by_id[doc_id]["overlaps"]
        ] == expected


def test_links_are_counted_across_blocks_and_tasks(spark, aligner, rows):
    expected_metrics, expected_pairs = reference_metrics(rows)
    links = TokenLinks.build(
        documents(spark, rows).repartition(3), aligner, block_bytes=600
    )
    assert links.blocks.count() > 10
    assert to_sorted_tuples(links.per_document()) == to_sorted_tuples(
        row[:-1] for row in expected_metrics
    )
    assert to_sorted_tuples(links.pair_counts) == to_sorted_tuples(expected_pairs)


def test_counts_billions_of_links_without_materializing_them(spark, aligner):
    text = "re" * 70_000
    (expected,), _ = reference_metrics([(1, text)])
    assert expected[4] > 2**32
    actual = TokenLinks.build(documents(spark, [(1, text)]), aligner).per_document()
    assert to_sorted_tuples(actual) == [expected[:-1]]


def test_report_matches_reference(spark, samples):
    data_dir = str(samples / "sf0.001")
    expected, _ = reference_metrics(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    assert to_sorted_tuples(tokenizer_agreement(spark, data_dir)) == to_sorted_tuples(
        expected
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_tokens(spark, aligner, tmp_path, texts):
    docs = documents(spark, list(enumerate(texts)))
    assert to_sorted_tuples(aligner.align(docs)) == [
        (n, [], []) for n in range(len(texts))
    ]
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    expected = [(n, 0, 0, 0, 0, 0, 0, "") for n in range(len(texts))]
    assert to_sorted_tuples(tokenizer_agreement(spark, str(tmp_path))) == expected
