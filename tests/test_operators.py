"""Tests for reusable operators against brute-force reference implementations."""

import hashlib
import random
from collections import defaultdict

import pytest

from dayzero.concurrency import map_concurrently, run_concurrently
from dayzero.functions.dates import Span
from dayzero.operators import narrowing, skew
from dayzero.operators.as_of import as_of_join
from dayzero.operators.campaign_set import CampaignSet
from dayzero.operators.components import connected_components
from dayzero.operators.masks import count_distinct_per_promo_date
from dayzero.operators.narrowing import KeyFilter
from dayzero.operators.ranking import sample_per_group
from dayzero.operators.running import with_prefix_sums
from tests.compare import assert_same_rows
from tests.tables import day


def make_campaign_set(spark, offsets, max_lookup_rows=10_000) -> CampaignSet:
    rows = [(f"c{offset}", day(offset), 1) for offset in offsets]
    schema = "campaign_id STRING, promo_date DATE, product_id BIGINT"
    return CampaignSet(spark.createDataFrame(rows, schema), max_lookup_rows)


@pytest.mark.parametrize("limit, is_small", [(3, True), (2, False)])
def test_broadcast_threshold_counts_only_distinct_rows(spark, limit, is_small):
    campaigns = make_campaign_set(spark, [5, 0, *[9] * 50], limit)
    df = spark.range(1)
    assert (campaigns.lookup(df) is not df) == is_small
    assert campaigns.lookup(df, times=2) is df
    assert campaigns.promo_days == [day(0), day(5), day(9)]
    assert campaigns.products.count() == campaigns.calendar.count() == 3


@pytest.mark.parametrize(
    "block_bits, most", [(21, 1_010), (1, 100_000)], ids=["roomy", "full"]
)
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, block_bits, most):
    monkeypatch.setattr(narrowing, "MAX_BLOCK_BITS", block_bits)
    keys_df = spark.range(-50_000, 50_000, 100).selectExpr("int(id) AS id")
    filtered_df = KeyFilter.of(keys_df.union(keys_df), "id", 1e-4).narrow(
        spark.range(-50_000, 50_000), "id"
    )
    assert (
        filtered_df.filter("id % 100 = 0").count()
        == 1_000
        <= filtered_df.count()
        <= most
    )


@pytest.mark.parametrize("keys", [2_700, 2_800_000])
@pytest.mark.parametrize("error_rate", [0.01, 0.001])
def test_bloom_filter_meets_false_positive_rate_and_scales_with_key_count(
    spark, keys, error_rate
):
    bloom_filter = KeyFilter.of(spark.range(0, 7 * keys, 7, 4), "id", error_rate)
    absent_keys_df = spark.range(3, 7_000_000, 7, 4)
    false_positive_rate = (
        bloom_filter.narrow(absent_keys_df, "id").count() / absent_keys_df.count()
    )
    assert false_positive_rate <= bloom_filter.error_rate <= error_rate
    assert 10 < bloom_filter.block_count * 512 / keys < 40


def test_bloom_filter_respects_size_limit_and_is_skipped_when_saturated(
    spark, monkeypatch
):
    assert (
        narrowing.estimate_false_positive_rate(100e6, 2**narrowing.MAX_BLOCK_BITS)
        < 0.011
    )
    monkeypatch.setattr(narrowing, "MAX_BLOCK_BITS", 6)
    capped_filter = KeyFilter.of(spark.range(6_000), "id")
    facts_df = spark.range(100_000)
    assert capped_filter.blocks.count() == 64
    assert (
        6_000
        < capped_filter.narrow(facts_df, "id").count()
        < 6_000 + 94_000 * capped_filter.error_rate
    )
    assert (
        capped_filter.narrow(facts_df, "id")
        .union(capped_filter.strangers(facts_df, "id"))
        .count()
        == 100_000
    )
    assert (
        narrowing.bloom_filter_by_key(facts_df, spark.range(60_000), "id") is facts_df
    )
    assert narrowing.bloom_filter_by_key(facts_df, spark.range(0), "id").isEmpty()


def test_as_of_join_matches_latest_row_at_or_before_each_time(spark):
    rng = random.Random(8)

    def generate_rows(count: int) -> list[tuple]:
        keys, times = ["a", "b", None], [*range(25), None]
        return [
            (rng.choice(keys), rng.choice(times), rng.randrange(9))
            for _ in range(count)
        ]

    left_rows = [*generate_rows(150), ("unread", 5, 0)]
    right_rows = generate_rows(40)
    valid_right_rows = [row for row in right_rows if None not in row]

    def find_latest_match(key: str | None, time: int | None) -> tuple:
        candidates = (
            r[1:]
            for r in valid_right_rows
            if r[0] == key and time is not None and r[1] <= time
        )
        return max(candidates, default=(None, None))

    joined_df = as_of_join(
        spark.createDataFrame(left_rows, "k STRING, asked INT, note INT"),
        spark.createDataFrame(right_rows, "k STRING, seen INT, level INT"),
        ["k"],
        "asked",
        "seen",
    )
    expected = [(*row, *find_latest_match(*row[:2])) for row in left_rows]
    assert sorted(map(tuple, joined_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_summary_includes_campaigns_without_rows(spark):
    df = spark.createDataFrame([("c0", 2), ("c0", 3)], "campaign_id STRING, x INT")
    summary_df = make_campaign_set(spark, [0, 1]).summarise(df, n="count(x)")
    assert dict(summary_df.collect()) == {"c0": 2, "c1": 0}


def test_distinct_counts_span_multiple_bitmask_words(spark):
    rng = random.Random(3)
    offsets = rng.sample(range(200), 140)
    span = Span(-20, -3)
    facts = [
        (rng.choice(["a", "b", None]), rng.randrange(60), day(rng.randrange(-30, 210)))
        for _ in range(1_500)
    ]
    expected = defaultdict(set)
    for offset in offsets:
        for group, entity, event_date in facts:
            if day(offset + span.first) <= event_date <= day(offset + span.last):
                expected[day(offset), group].add(entity)

    df = spark.createDataFrame(facts, "g STRING, entity INT, day DATE")
    campaigns = make_campaign_set(spark, offsets)
    counts_df = count_distinct_per_promo_date(
        df, campaigns, span, "entity", by=["g"], name="n"
    )
    assert {(r.promo_date, r.g): r.n for r in counts_df.collect()} == {
        key: len(entities) for key, entities in expected.items()
    }


@pytest.mark.parametrize("batch_rows", ["1", "10000"])
def test_connected_components_handles_long_chains_stars_and_cycles(
    spark, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    nodes = random.Random(5).sample(range(10_000), 400)
    chain = nodes[:300]
    star = nodes[300:350]
    cycle = nodes[350:399]
    edges = list(zip(chain, chain[1:])) + list(zip(cycle, cycle[1:] + cycle[:1]))
    edges += [(max(star), leaf) for leaf in star] * 2 + [(nodes[-1], nodes[-1])]
    roots_df = connected_components(
        spark.createDataFrame(edges, "node INT, neighbour INT")
    )
    expected = [
        (n, min(component))
        for component in (chain, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert sorted(map(tuple, roots_df.collect())) == sorted(expected)


@pytest.mark.parametrize("size", [1, 40, 700])
def test_sample_per_group_matches_first_n_in_hash_order(spark, size):
    members = {"big": range(-5, 3_000), "ñ": range(40), "one": range(1)}
    rows = [(group, member) for group, ids in members.items() for member in ids]
    df = spark.createDataFrame(rows, "g STRING, m BIGINT")
    sample_df = sample_per_group(df, "g", "m", size, lookup=lambda limits_df: limits_df)
    expected = []
    for group, ids in members.items():
        member_by_hash = {
            hashlib.md5(f"{group}|{member}".encode()).digest(): member for member in ids
        }
        expected += [
            (group, member_by_hash[digest], len(ids))
            for digest in sorted(member_by_hash)[:size]
        ]
    assert sorted(map(tuple, sample_df.collect())) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    key_counts = {None: 9, 1: 8, 2: 7, 3: 6, 4: 1, 5: 1}
    left_df = spark.createDataFrame(
        [(k,) for k, n in key_counts.items() for _ in range(n)], "k INT"
    )
    right_rows = [(None, "n"), (1, "a"), (1, "b"), (3, "c"), (4, "d")]
    right_df = spark.createDataFrame(right_rows, "k INT, v STRING")
    assert_same_rows(
        skew.salted_join(left_df, right_df, ["k"], how),
        left_df.join(right_df, "k", how),
    )


def test_group_min_is_added_to_every_row(spark):
    df = spark.range(500).selectExpr("least(id % 7, 2) AS g", "nullif(id, 1) AS v")
    group_min_df = (
        skew.with_group_min(df, "g", "v", "least").groupBy("g", "least").count()
    )
    assert sorted(map(tuple, group_min_df.collect())) == [
        (0, 0, 72),
        (1, 8, 72),
        (2, 2, 356),
    ]


def test_prefix_sums_accumulate_across_range_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(100).repartition(3)
    totals_df = with_prefix_sums(
        df, ["id"], position="1", odd="IF(id % 2 = 1, id, NULL)"
    )
    assert sorted(map(tuple, totals_df.collect())) == [
        (n, n, (n // 2) ** 2) for n in range(100)
    ]
    assert with_prefix_sums(df.filter("id < 0"), ["id"], position="1").isEmpty()


def test_failed_concurrent_action_does_not_stop_others(spark):
    futures = run_concurrently(spark, lambda n: 6 // n, [0, 2])
    assert isinstance(futures[0].exception(), ZeroDivisionError)
    assert futures[1].result() == 3
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 6 // n, [2, 0])
