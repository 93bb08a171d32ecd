"""Tests that SimHash fingerprints and groups match bitwise and all-pairs reference implementations."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from dayzero.llm import simhash
from dayzero.llm.hamming import (
    hamming_ball_size,
    find_hamming_links,
    generate_flip_masks,
)
from dayzero.llm.reports import near_duplicate_documents
from dayzero.llm.simhash import drop_near_duplicates, fingerprint, simhash_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    make_prose,
    read_table_rows,
    to_sorted_tuples,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def cluster_by_hamming_distance(values, radius: int) -> dict:
    edges = [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return components(values, edges)


@given(st.lists(EDGE_CASE_TEXTS, max_size=12).map(" ".join))
def test_fingerprint_matches_bitwise_majority_vote(text):
    assert fingerprint(text.encode()) == signed(reference_simhash(text))


def test_long_text_is_fingerprinted_in_batches(monkeypatch):
    assert fingerprint(b"same " * 140_000) == fingerprint(b"same same same same")
    monkeypatch.setattr(simhash, "SHINGLES_PER_TALLY", 7)
    assert fingerprint(make_prose(100).encode()) == signed(
        reference_simhash(make_prose(100))
    )


@pytest.mark.parametrize("radius, stem_variants", [(0, 10**6), (3, 10**6), (4, 90_000)])
def test_hamming_links_yield_same_components_as_brute_force(
    spark, radius, stem_variants
):
    rng = random.Random(radius)

    def flip_random_bits(value: int, distance: int) -> int:
        return value ^ sum(2**bit for bit in rng.sample(range(64), distance))

    centers = [0, 2**64 - 1, 2**63] + [rng.getrandbits(64) for _ in range(60)]
    values = centers + [
        flip_random_bits(center, rng.randint(1, 6)) for center in centers * 2
    ]
    dense_cluster = [
        flip_random_bits(centers[-1], rng.randint(2, 6)) for _ in range(200)
    ]
    fingerprints = sorted(set(map(signed, values + dense_cluster)))
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint BIGINT"
    )
    links = find_hamming_links(df, radius, stem_variants).collect()
    assert components(fingerprints, links) == cluster_by_hamming_distance(
        fingerprints, radius
    )


def test_flip_masks_cover_hamming_ball_without_duplicates():
    assert (
        len(set(generate_flip_masks(0, 64, 2).tolist()))
        == len(generate_flip_masks(0, 64, 2))
        == hamming_ball_size(64, 2)
        == 2_081
    )
    assert generate_flip_masks(64, 64, 2).tolist() == [0]


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    long_text = make_prose(6_000)
    rows = [
        (5, long_text),
        (5, long_text),
        (3, long_text.upper()),
        (9, f"{long_text} more"),
        (8, make_prose(40, 1)),
    ]
    rows += [
        (8, make_prose(40, 2)),
        (2, None),
        (1, " \n"),
        (None, make_prose(40, 3)),
        (None, long_text),
    ]
    docs = documents(spark, rows)
    expected_groups = zip([i for i, _ in rows], [3, 3, 3, 3, 8, 8, 1, 1, None, 3])
    assert to_sorted_tuples(
        simhash_groups(docs).drop("fingerprint")
    ) == to_sorted_tuples(expected_groups)
    expected_docs = documents(spark, [rows[n] for n in (2, 4, 5, 7, 8)])
    assert to_sorted_tuples(drop_near_duplicates(docs.union(docs))) == to_sorted_tuples(
        expected_docs
    )


def test_dedup_tie_break_is_independent_of_row_order(spark):
    rows = [
        (1, make_prose(30), "web"),
        (1, make_prose(30), "books"),
        (2, None, "x"),
        (2, "", "x"),
    ]
    input_dfs = (
        documents(spark, rows[::step], "source STRING").coalesce(1) for step in (1, -1)
    )
    forward, backward = (
        to_sorted_tuples(drop_near_duplicates(docs)) for docs in input_dfs
    )
    assert forward == backward and [row[2] for row in forward] == ["books", "x"]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_report_matches_reference_on_sample_documents(spark, samples):
    rows = read_table_rows(samples / "sf0.001", "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    groups = cluster_by_hamming_distance(set(fingerprints.values()), 4)
    min_doc_ids = {
        v: min(i for i, other in fingerprints.items() if other in groups[v])
        for v in groups
    }
    expected = [
        (i, f"{v:016x}", min_doc_ids[v], i == min_doc_ids[v])
        for i, v in fingerprints.items()
    ]
    report = near_duplicate_documents(spark, str(samples / "sf0.001"))
    assert to_sorted_tuples(report) == to_sorted_tuples(expected)
