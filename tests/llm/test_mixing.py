"""Test mix targets against iterative budget redistribution, and copy counts against sampling rates."""

import math
import random
from collections import Counter

import pytest
import xxhash

from dayzero.llm import mixing
from dayzero.llm.mixing import mix, plan_mix, source_sizes
from dayzero.llm.reports import source_mix
from tests.llm.corpus import documents, has_python_stage, to_sorted_tuples


def reference_budget_allocation(sizes: dict, weights: dict, budget: float) -> dict:
    allocated = {}
    while remaining := [s for s in sizes if s not in allocated and weights.get(s)]:
        per_weight = (budget - sum(allocated.values())) / sum(
            weights[s] for s in remaining
        )
        capped = {
            s: 3 * sizes[s] for s in remaining if per_weight * weights[s] > 3 * sizes[s]
        }
        allocated |= capped or {s: per_weight * weights[s] for s in remaining}
    return dict.fromkeys(sizes, 0) | allocated


@pytest.mark.parametrize("share", [0.5, 2.0, 5.0])
def test_targets_match_iterative_budget_allocation(spark, share):
    rng = random.Random(2)
    sizes = {f"s{n}": int(3 ** rng.uniform(0, 8)) for n in range(20)} | {
        None: 40,
        "empty": 0,
    }
    weights = {source: rng.choice([1, 2, 5]) for source in sizes} | {
        "s0": 0,
        "s1": None,
        "no": 9,
    }
    plan = plan_mix(
        spark.createDataFrame(sizes.items(), "source STRING, source_size BIGINT"),
        spark.createDataFrame(weights.items(), "source STRING, weight INT"),
        share,
    )
    expected = reference_budget_allocation(sizes, weights, share * sum(sizes.values()))
    assert {row.source: row.target for row in plan.collect()} == pytest.approx(expected)


def test_copy_counts_match_rates_regardless_of_partitioning_and_join_strategy(
    spark, monkeypatch
):
    rates = {"a": 2.25, None: 0.5, "": 3.0, "none": 0.0}
    rows = [(n, None, [*rates, "unplanned"][n % 5]) for n in range(5_000)]
    docs = documents(spark, rows, "source STRING")
    plan = spark.createDataFrame(rates.items(), "source STRING, rate DOUBLE")
    mixed = mix(docs, plan)
    assert mixed.dtypes == docs.dtypes
    copies = Counter(row.doc_id for row in mixed.collect())
    for source, rate in (rates | {"unplanned": 0}).items():
        counts = [
            copies[doc_id] for doc_id, _, doc_source in rows if doc_source == source
        ]
        assert set(counts) == {math.floor(rate), math.ceil(rate)}
        assert sum(counts) / len(counts) == pytest.approx(rate, abs=0.05)

    assert Counter(row.doc_id for row in mix(docs, plan, seed=1).collect()) != copies
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 1)
    assert to_sorted_tuples(mix(docs.repartition(3), plan)) == to_sorted_tuples(mixed)


def test_copy_count_is_determined_by_doc_id_hash(spark):
    rates, seed = {"a": 0.3, "b": 2.75, None: 1.0}, 5
    rows = [(n, "w", list(rates)[n % 3]) for n in range(-150, 150)]
    seed_hash = xxhash.xxh64_intdigest(seed.to_bytes(4, "little"), 42)
    expected = Counter()
    for doc_id, _, source in rows:
        doc_hash = xxhash.xxh64_intdigest(
            doc_id.to_bytes(8, "little", signed=True), seed_hash
        )
        base_copies, fraction = divmod(rates[source], 1)
        expected[doc_id] = int(base_copies) + ((doc_hash >> 11) / 2**53 < fraction)
    plan = spark.createDataFrame(list(rates.items()), "source STRING, rate DOUBLE")
    mixed = mix(documents(spark, rows, "source STRING"), plan, seed)
    assert Counter(row.doc_id for row in mixed.collect()) == expected


def test_splits_words_on_ascii_whitespace_only(spark):
    rows = [
        (1, " a\tb\x0bc\xa0d\n", "s"),
        (2, None, "s"),
        (3, "", None),
        (4, "w " * 50_000, "x"),
    ]
    sizes = source_sizes(documents(spark, rows + rows[:1], "source STRING"))
    assert dict(sizes.collect()) == {"s": 6, None: 0, "x": 50_000}


def test_report_assigns_weights_in_source_name_order(spark, tmp_path):
    rows = [
        (1, "w", "B"),
        (2, "w " * 50, "a"),
        (3, "w " * 22, "é"),
        (4, "w " * 30, None),
    ]
    docs = documents(spark, [*rows, (5, None, "a")], "source STRING")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report = source_mix(spark, str(tmp_path))
    assert not has_python_stage(report)
    # B is capped at 3 words of the 103-word budget. The remaining 100 are split 2:1:5.
    metrics = to_sorted_tuples(
        report.select("doc_id", "size", "source_size", "target", "taken")
    )
    expected = [
        (1, 1, 1, 3),
        (2, 50, 50, 25),
        (3, 22, 22, 12.5),
        (4, 30, 30, 62.5),
        (5, 0, 50, 25),
    ]
    assert [row[:4] for row in metrics] == expected
    for row, allowed_values in zip(metrics, [{3}, {0, 50}, {0, 22}, {60, 90}, {0}]):
        assert row[4] in allowed_values


def test_empty_input_returns_empty_mix(spark, tmp_path):
    documents(spark, [], "source STRING").write.parquet(f"{tmp_path}/documents.parquet")
    assert source_mix(spark, str(tmp_path)).count() == 0


def test_report_counts_duplicate_rows(spark, tmp_path):
    rows = [(1, "a b", "x")] * 3 + [(None, "c d", "x")] * 2
    rows += [(2, "e f g h", None), (3, None, None)]
    documents(spark, rows, "source STRING").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = source_mix(spark, str(tmp_path)).select(
        "doc_id", "size", "source_size", "taken"
    )
    expected = (
        [(1, 2, 10, 2)] * 3 + [(None, 2, 10, 2)] * 2 + [(2, 4, 4, 4), (3, 0, 4, 0)]
    )
    assert to_sorted_tuples(report) == to_sorted_tuples(expected)
