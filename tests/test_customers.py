"""Tests for buyer segments, retention, purchase habits and control groups on handcrafted data."""

from dataclasses import replace

import pytest

from dayzero.basket.companions import companion_product_affinity
from dayzero.customers.controls import (
    control_group_sample,
    matched_control_lift,
    stockpiling_test,
)
from dayzero.customers.habits import (
    product_buyer_class,
    product_buyer_class_all_time,
    repeat_purchase,
)
from dayzero.customers.lifetime import buyer_lifetime_value
from dayzero.customers.overlap import campaign_buyer_overlap
from dayzero.customers.retention import (
    new_user_return_30d,
    organic_return_benchmark,
    retention_by_segment,
    retention_by_segment_since,
    retention_summary,
)
from dayzero.customers.segments import (
    buyer_segments,
    buyer_segments_since,
    impact_user_mix,
)
from dayzero.program.rollups import program_user_metrics
from dayzero.settings import DEFAULT_SETTINGS
from tests.compare import assert_row, column_by_key, approx_values_by_key
from tests.tables import CAMPAIGN, PROMO_DAY, day, line, timestamp_at, order, sku_row


@pytest.fixture
def ordering(given):
    """Return a factory that writes channel orders for buyers and other users at given day offsets."""

    def write_tables(
        buyers: dict[int, list[int]], others: dict[int, list[int]] | None = None
    ) -> str:
        users = buyers | (others or {})
        orders_to_duplicate = [
            order(None, user, offset)
            for user, offsets in users.items()
            for offset in offsets
        ]
        return given(
            campaign_skus=[sku_row()],
            order_lines=[line(user) for user in buyers],
            app_orders=[order(user, user) for user in buyers] + orders_to_duplicate * 2,
        )

    return write_tables


def test_segment_boundaries_for_both_lookback_windows(spark, ordering):
    data_dir = ordering({1: [-30], 2: [-31], 3: [-120], 4: [-121], 5: [0, 1]})
    short_lookback = column_by_key(
        buyer_segments(spark, data_dir), "segment", by="user_id"
    )
    assert short_lookback == {
        1: "EXISTING",
        2: "REACTIVATED",
        3: "REACTIVATED",
        4: "NEW",
        5: "NEW",
    }
    long_lookback = column_by_key(
        buyer_segments_since(spark, data_dir), "segment", by="user_id"
    )
    assert long_lookback == short_lookback | {4: "REACTIVATED"}


def test_retention_excludes_second_order_on_promo_day(spark, ordering):
    data_dir = ordering({1: [0, 61], 2: [15, 15], 3: [16], 4: [46, 60]})
    assert_row(
        retention_by_segment(spark, data_dir),
        cohort_size=4,
        returned_15d=1,
        returned_30d=2,
        returned_45d=2,
        returned_60d=3,
        avg_orders_60d=1.3,
    )


def test_organic_benchmark_uses_new_users_without_promo_purchases(spark, ordering):
    data_dir = ordering(
        buyers={1: [30], 2: [31], 3: [-120, 1]},
        others={4: [-121, 0, 1], 5: [-1, 0], 6: [1]},
    )
    benchmark = organic_return_benchmark(spark, data_dir)
    assert_row(benchmark, promoted_new=2, organic_new=1, measured_gap=-50)


def test_cancelled_purchases_count_only_in_all_time_buyer_class(spark, given):
    data_dir = given(
        campaign_skus=[sku_row(1), sku_row(2)],
        order_lines=[line(1), line(2, -5, 1), line(2, -5, 2), line(3, -120)]
        + [line(4, -9, count_to_gmv=False)],
        app_orders=[order(1, 7), order(2, 7, -5), order(3, 7, -120), order(4, 7, -9)],
    )
    assert_row(product_buyer_class(spark, data_dir), buyers=1, occasional=1)
    assert_row(product_buyer_class_all_time(spark, data_dir), buyers=1, frequent=1)


def test_repeat_order_can_be_both_full_price_and_discounted(spark, given):
    data_dir = given(
        campaign_skus=[sku_row()],
        order_lines=[line(1), line(2, 60), line(2, 60, disc_makers=1, gmv=7)]
        + [line(3, 1), line(4, 5)],
        app_orders=[order(1, 7), order(2, 7, 60)]
        + [order(3, 7, created_at=timestamp_at(0, 0)), order(4, 8, 5)],
    )
    assert_row(
        repeat_purchase(spark, data_dir),
        repeat_orders=1,
        full_price_orders=1,
        discounted_orders=1,
        full_price_gmv=10,
        discounted_gmv=7,
    )


@pytest.mark.parametrize("orders_after, is_stockpiling", [(9, False), (8, True)])
def test_stockpiling_requires_gap_above_ten_points(
    spark, ordering, orders_after, is_stockpiling
):
    data_dir = ordering(
        {1: [-7] * 10 + [7] * orders_after}, others={2: [-1, 0, 1], 3: [-8, 1]}
    )
    assert_row(
        stockpiling_test(spark, data_dir),
        controls=1,
        control_before=1,
        control_after=1,
        is_stockpiling=is_stockpiling,
    )
    assert_row(control_group_sample(spark, data_dir), user_id=2, eligible_users=1)


def test_buyers_are_matched_to_controls_by_activity_level(spark, ordering):
    data_dir = ordering(
        buyers={1: [-1, 1, 2, 3], 2: [-1] * 9 + [1], 3: [-1, -2], 4: [1]},
        others={5: [-30], 6: [-9, 30], 7: [-1] * 5 + [1, 2]},
    )
    lift = matched_control_lift(spark, data_dir)
    assert_row(
        lift, matched_buyers=2, buyer_avg_orders=2, control_avg_orders=(0.5 + 2) / 2
    )


def test_overlap_lists_earlier_campaign_first(spark, given):
    data_dir = given(
        campaign_skus=[sku_row(), sku_row(name="Agua", on=5)],
        order_lines=[line(1), line(2), line(3, 5), line(4, 5)],
        app_orders=[order(1, 7), order(2, 8), order(3, 7, 5), order(4, 9, 5)],
    )
    overlap = campaign_buyer_overlap(spark, data_dir)
    assert_row(
        overlap, first_id=CAMPAIGN, shared_buyers=1, jaccard=1 / 3, won_by_first=1
    )


def test_user_mix_for_both_lookback_windows(spark, ordering):
    start_offset = (DEFAULT_SETTINGS.history_start - PROMO_DAY).days
    last_order_offsets = [-1, -30, -31, -120, -121, start_offset, start_offset - 1, 1]
    data_dir = ordering(
        {user: [offset] for user, offset in enumerate(last_order_offsets, 1)}
    )
    assert approx_values_by_key(
        impact_user_mix(spark, data_dir).drop("campaign_id"), "lookback"
    ) == {
        "120d": [8, 4, 2, 2, 50, 25, 25],
        "since_2023": [8, 2, 4, 2, 25, 50, 25],
    }


def test_long_lookback_includes_promo_orders_created_on_any_day(spark, ordering, given):
    order_offsets = [[15], [16], [30], [31], [45], [46], [60] * 4, [0, 61], [-121]]
    ordering(dict(enumerate(order_offsets, 1)))
    data_dir = given(order_lines=[line(20)], app_orders=[order(20, 20, on=-1)])
    assert approx_values_by_key(
        retention_by_segment_since(spark, data_dir).drop("campaign_id"), "segment"
    ) == {
        "NEW": [8, 1, 3, 5, 7, 12.5, 37.5, 62.5, 87.5, 1.3],
        "REACTIVATED": [1, *[0] * 9],
        "EXISTING": [1, *[0] * 9],
    }
    retention = approx_values_by_key(
        new_user_return_30d(spark, data_dir), "campaign_id"
    )
    assert retention == {CAMPAIGN: [8, 1, 1, 3, 37.5]}


@pytest.mark.parametrize("age, is_mature", [(44, False), (45, True)])
def test_discount_cost_is_attributed_to_retained_new_buyers(
    spark, ordering, given, age, is_mature
):
    ordering({1: [30], 2: [31], 3: [-121, 1], 4: [-30, 1], 5: [0]})
    data_dir = given(order_lines=[line(disc_makers=30)])
    summary = retention_summary(
        spark, data_dir, replace(DEFAULT_SETTINGS, as_of=day(age))
    )
    assert approx_values_by_key(summary, "campaign_id") == {
        CAMPAIGN: [5, 4, 20, 2, 50 - 20, 15, age, True, True, is_mature, False]
    }


def test_program_buyer_retention_and_repeat_purchase_metrics(spark, ordering, given):
    ordering({1: [30], 2: [31], 3: [-31], 4: [-30]})
    data_dir = given(
        order_lines=[line(50, 60), line(51, 40, disc_makers=1), line(52, 61)],
        app_orders=[order(50, 1, 60), order(51, 1, 40), order(52, 2, 61)],
    )
    assert approx_values_by_key(program_user_metrics(spark, data_dir)) == {
        (): [2, 1, 1, 50, 25, 25, 1, 50, 30, 25, 50]
    }


def test_immature_campaign_is_excluded_from_30_day_and_pooled_benchmarks(
    spark, ordering, given
):
    ordering(
        {1: [30], 2: [31]}, others={3: [0, 30], 4: [0], 5: [0], 6: [0, 31], 7: [20, 21]}
    )
    data_dir = given(
        campaign_skus=[sku_row(name="Twin"), sku_row(name="Young", on=20)],
        order_lines=[line(8, on=20)],
        app_orders=[order(8, 8, on=20)],
    )
    benchmark = organic_return_benchmark(
        spark, data_dir, replace(DEFAULT_SETTINGS, as_of=day(30))
    )
    expected_mature = [30, True, 2, 1, 4, 1, 50, 25, 25, 4, 25, 25]
    assert approx_values_by_key(benchmark, "campaign_id") == {
        CAMPAIGN: expected_mature,
        f"Twin_{PROMO_DAY}": expected_mature,
        f"Young_{day(20)}": [10, False, 1, 0, 1, 1, None, None, None, 4, 25, None],
    }


@pytest.mark.parametrize(
    "age, ratios", [(59, [False, None, None]), (60, [True, 15, 3.75])]
)
def test_lifetime_value_uses_channel_orders_within_60_days(spark, given, age, ratios):
    offset_by_order = {11: 1, 12: 60, 13: 61, 14: 0}
    data_dir = given(
        campaign_skus=[sku_row()],
        order_lines=[line(1, disc_makers=3), line(2, disc_makers=5), line(15, 5)]
        + [
            line(order_id, on=200, product_id=9, disc_makers=1)
            for order_id in [*offset_by_order, 11]
        ],
        app_orders=[
            order(1, 1),
            order(2, 2),
            order(15, 2, 5, store_type="market"),
            order(16, 2, 5),
        ]
        + [order(order_id, 1, offset) for order_id, offset in offset_by_order.items()]
        * 2,
    )
    lifetime_value = buyer_lifetime_value(
        spark, data_dir, replace(DEFAULT_SETTINGS, as_of=day(age))
    )
    assert approx_values_by_key(lifetime_value, "campaign_id") == {
        CAMPAIGN: ["NEW", 2, 8, 1, 30, 3, *ratios]
    }


def test_affinity_compares_top_ten_products_with_baseline(spark, given):
    companion_lines = [line(order_id, product_id=20) for order_id in (1, 1, 2)]
    companion_lines += [line(1, product_id=product) for product in range(21, 32)]
    prior_sales = [(-29, 20), (-28, 20), (-8, 50), (-8, 50), (-8, 50), (-7, 21)]
    lines = [
        *map(line, range(1, 5)),
        *companion_lines,
        *(line(None, *sale) for sale in prior_sales),
    ]
    affinity = companion_product_affinity(
        spark, given(campaign_skus=[sku_row()], order_lines=lines)
    )
    remaining_ranks = {rank: [19 + rank, 1, 25, 0, None] for rank in range(2, 11)}
    assert (
        approx_values_by_key(affinity.drop("campaign_id"), "rank_no")
        == {1: [20, 2, 50, 25, 2]} | remaining_ranks
    )
