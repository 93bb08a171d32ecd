"""Test the branch-and-bound collocation search against brute-force phrase counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from dayzero.definitions import load_sql_definitions
from dayzero.llm import collocations
from dayzero.llm.collocations import top_collocations
from dayzero.llm.phrase_counts import extension_counts, count_unigrams_and_bigrams
from dayzero.llm.reports import top_phrases
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import documents, make_edge_case_rows, to_sorted_tuples


def corpus(spark, rows: list[tuple[str | None, str | None]]):
    return documents(spark, [(1, text, lang) for lang, text in rows], "lang STRING")


def count_phrases(rows: list[tuple]) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^ \t]+", segment)
            for length in (1, 2, 3):
                phrases = zip(*(words[shift:] for shift in range(length)))
                counts["und" if lang is None else lang].update(phrases)
    return counts


def reference_collocations(
    rows: list[tuple], limit: int, min_count: int
) -> list[tuple]:
    expected = []
    for lang, counts in count_phrases(rows).items():
        n_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase: count
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed = {
            subphrase
            for phrase, count in candidates.items()
            for subphrase in (phrase[:-1], phrase[1:])
            if 100 * count >= 50 * counts[subphrase]
        }
        scored = []
        for phrase in candidates.keys() - subsumed:
            count = counts[phrase]
            splits = [
                (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
            ]
            left, right = min(
                splits, key=lambda split: 10**6 * count * count // (split[0] * split[1])
            )
            scored.append(
                (
                    " ".join(phrase),
                    count,
                    left,
                    right,
                    n_words,
                    10**6 * count * count // (left * right),
                )
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        expected += [(lang, rank, *row) for rank, row in enumerate(scored[:limit], 1)]
    return expected


def make_phrase_corpus(seed: int) -> list[tuple]:
    """Generate texts from a small vocabulary and fixed phrases to produce tied counts and scores."""
    rng = random.Random(seed)
    terms = [
        *"a b c d E É é 😀 ￿ x\xa0y \x00".split(" "),
        "p q",
        "r s t",
        "u v w z",
        "c k",
    ]
    separators = [" "] * 9 + ["\t", "  ", ". ", ",", "\n", "\r", "?!"]

    def make_text() -> str:
        return "".join(
            rng.choice(terms) + rng.choice(separators)
            for _ in range(rng.randint(0, 60))
        )

    return [
        (rng.choice(["en", "en", "EN", "", "und", None]), make_text().strip())
        for _ in range(150)
    ]


@pytest.fixture
def waves(monkeypatch) -> list[set[str]]:
    """Record the bigrams expanded in each search iteration."""
    expanded = []

    def spy_extension_counts(docs, pairs, block_bytes):
        expanded.append({row.phrase for row in pairs.collect()})
        return extension_counts(docs, pairs, block_bytes)

    monkeypatch.setattr(collocations, "extension_counts", spy_extension_counts)
    return expanded


def test_unigram_and_bigram_counts_are_exact_on_edge_cases(spark):
    rows = [
        (["en", None, "fr"][n % 3], text)
        for n, (_, text) in enumerate(make_edge_case_rows())
    ]
    expected = []
    for lang, counts in count_phrases(rows).items():
        expected += [
            (lang, " ".join(p), count) for p, count in counts.items() if len(p) < 3
        ]
        expected += [
            (lang, "", sum(count for p, count in counts.items() if len(p) == 1))
        ]
    actual = count_unigrams_and_bigrams(
        corpus(spark, rows).repartition(3), block_bytes=500
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


@pytest.mark.parametrize(("limit", "min_count"), [(1, 3), (7, 2), (10_000, 1)])
def test_top_collocations_match_brute_force(spark, limit, min_count):
    rows = make_phrase_corpus(limit) + [
        (None, text) for _, text in make_edge_case_rows()[:6]
    ]
    actual = top_collocations(
        corpus(spark, rows).repartition(3), limit, min_count, block_bytes=900
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_collocations(rows, limit, min_count)
    )


def test_prunes_bigrams_with_low_upper_bound(spark, waves):
    strong_bigrams = [f"left{n} right{n}" for n in range(8)]
    weak_phrases = [f"the word{n % 5} of{n}" for n in range(30)]
    rows = [("en", ". ".join(strong_bigrams + weak_phrases))] * 10
    actual = top_collocations(corpus(spark, rows), limit=2)
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_collocations(rows, 2, 10)
    )
    assert waves == [set(strong_bigrams)]


def test_search_continues_when_top_candidates_are_subsumed(spark, waves):
    """Each high-scoring bigram is subsumed by a low-scoring trigram that starts with a weak bigram."""
    trigrams = [f"the left{n} right{n}" for n in range(9)]
    rows = [("en", ". ".join([*trigrams, "good pair", "good", "pair"]))] * 10
    actual = top_collocations(corpus(spark, rows), limit=1)
    assert to_sorted_tuples(actual) == [
        ("en", 1, "good pair", 10, 20, 20, 310, 250_000)
    ]
    assert len(waves) == 2 and "good pair" in waves[1] - waves[0]


def test_counts_overlapping_occurrences_and_uses_first_split_on_ties(spark):
    rows = [
        ("en", "Ha " * 30),
        ("de", "a b c. " * 10 + "a b. " * 10 + "a. " * 20 + "c. " * 10),
    ]
    assert to_sorted_tuples(top_collocations(corpus(spark, rows))) == [
        ("de", 1, "a b c", 10, 40, 10, 80, 250_000),
        ("en", 1, "ha ha ha", 28, 30, 29, 30, 901_149),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**15 - 1
    left = 10**15
    right = 10**15 - 1
    score_expr = collocations._scaled_ratio(
        (str(count), str(count)), (str(left), str(right))
    )
    assert spark.sql(f"SELECT {score_expr}").first()[0] == 999_999


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", "too rare")]])
def test_input_without_candidates_returns_no_rows(spark, rows):
    actual = top_collocations(corpus(spark, rows))
    assert (actual.count(), " ".join(actual.columns)) == (
        0,
        "lang rank phrase a l r n score",
    )


def test_report_matches_sql_definition(spark, samples):
    data_dir = samples / "sf0.1"
    assert_same_rows(
        top_phrases(spark, str(data_dir)),
        run_sql(load_sql_definitions()["top_phrases"], data_dir),
    )
