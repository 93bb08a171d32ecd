"""Tests for demand baselines and verdicts on handcrafted data, mostly at threshold boundaries."""

from dataclasses import replace

import pytest

from dayzero.demand.aftermath import post_demand, post_demand_curve, post_demand_users
from dayzero.demand.cannibalization import (
    cannibalization,
    cannibalization_curve,
    category_substitution,
)
from dayzero.demand.placebo import verdict_placebo_test
from dayzero.demand.shift import demand_shift, demand_shift_periods
from dayzero.program.scorecards import demand_quadrant, executive_campaigns_7d
from dayzero.program.standings import campaign_ranking
from dayzero.settings import DEFAULT_SETTINGS
from tests.compare import assert_row, column_by_key, rows_by_key, approx_values_by_key
from tests.tables import day, line, order, sku_row


@pytest.fixture
def selling(given):
    """Return a factory that writes one campaign's product sales from amounts keyed by day offset."""

    def write_tables(amounts: dict[int, int | str], measure: str = "gmv") -> str:
        lines = [
            line(on=offset, **{measure: amount}) for offset, amount in amounts.items()
        ]
        return given(campaign_skus=[sku_row()], order_lines=lines)

    return write_tables


def test_baseline_averages_observed_days_only(spark, selling):
    data_dir = selling({-29: 999, -28: 10, -8: 30, -7: 999, 0: 100, 6: 10, 7: 999})
    assert_row(
        cannibalization(spark, data_dir),
        baseline_gmv=20,
        multiplier=5,
        incremental_gmv=80,
        post_vs_baseline_pct=-50,
    )


@pytest.mark.parametrize("after, is_cannibalized", [("0.095", False), ("0.0949", True)])
def test_cannibalization_requires_dip_above_five_percent(
    spark, selling, after, is_cannibalized
):
    data_dir = selling({-10: "0.1", -9: "0.1", -8: "0.1", 1: after})
    assert_row(cannibalization(spark, data_dir), is_cannibalized=is_cannibalized)


@pytest.mark.parametrize(
    "promo_units, verdict",
    [(24, "GENERATION"), (23, "NEUTRAL"), (17, "NEUTRAL"), (16, "DESTRUCTION")],
)
def test_neutral_band_bounds_are_inclusive(spark, selling, promo_units, verdict):
    data_dir = selling({-30: 20, 0: promo_units, 30: 20}, "units")
    assert_row(demand_shift(spark, data_dir), expected_units=60, verdict=verdict)


def test_negative_expected_units_round_half_toward_positive_infinity(spark, selling):
    data_dir = selling({-2: -1, -1: 0, 1: 0, 2: 0}, "units")
    assert_row(demand_shift(spark, data_dir), expected_units=-2)


def test_sales_without_history_are_generation_only_in_30_day_window(spark, selling):
    data_dir = selling({0: 5}, "units")
    assert_row(
        demand_shift(spark, data_dir), pre_days=30, post_days=30, verdict="GENERATION"
    )
    assert_row(executive_campaigns_7d(spark, data_dir), net_units=5, verdict="NEUTRAL")


def test_days_to_normalize_counts_observed_days(spark, selling):
    data_dir = selling({-14: 10, -1: 999, 2: "12.0001", 9: 12, 10: 1})
    assert_row(post_demand(spark, data_dir), baseline_gmv=10, days_to_normalize=2)


def test_uplift_equal_to_post_promo_dip_is_not_net_positive(spark, selling):
    data_dir = selling({-4: "0.1", -3: "0.1", -2: "0.2", 0: "0.2", 1: "0.1", 2: "0.1"})
    assert_row(
        executive_campaigns_7d(spark, data_dir),
        net_incremental=0,
        is_net_positive=False,
    )


@pytest.mark.parametrize(
    "peak, after, quadrant",
    [(30, 10, "LOW_IMPACT"), (31, 9, "PURE_GENERATION"), (31, "8.9999", "MIXED")],
)
def test_quadrant_boundaries(spark, selling, peak, after, quadrant):
    assert_row(
        demand_quadrant(spark, selling({-9: 10, 0: peak, 20: after})), quadrant=quadrant
    )


def test_substitution_baseline_excludes_days_with_only_promoted_sales(spark, given):
    sales = [(-9, 1), (-10, 2), (-11, None), (0, 1), (1, 2), (1, 2)]
    lines = [
        line(on=offset, product_id=product, category="Soda")
        for offset, product in sales
    ]
    result = category_substitution(
        spark, given(campaign_skus=[sku_row()], order_lines=lines)
    )
    assert_row(result, baseline_gmv=10, promo_day_change_pct=-100, post_change_pct=100)


def test_ties_break_by_sheet_order_except_in_bottom_ranking(spark, given):
    data_dir = given(
        campaign_skus=[
            sku_row(name="Z"),
            sku_row(name="A"),
            sku_row(2, "Undiscounted"),
        ],
        order_lines=[line(disc_makers=1), line(product_id=2)],
    )
    rankings = rows_by_key(campaign_ranking(spark, data_dir), "ranking", "rank_no")
    top_ranked = {
        name: row["campaign_id"][0]
        for (name, rank), row in rankings.items()
        if rank == 1
    }
    assert len(rankings) == 10
    assert top_ranked.pop("BOTTOM_NET") == "A"
    assert set(top_ranked.values()) == {"Z"}


def test_cannibalization_curve_spans_28_days_before_to_6_days_after(spark, selling):
    data_dir = selling({-29: 999, -28: 10, -8: 30, -7: 5, 0: 100, 6: 10, 7: 999})
    curve = column_by_key(
        cannibalization_curve(spark, data_dir), "gmv_pct", by="day_index"
    )
    assert curve == {-28: 50, -8: 150, -7: 25, 0: 500, 6: 50}


def test_periods_span_30_days_and_are_omitted_without_sales(spark, selling):
    data_dir = selling({-31: 999, -30: 10, -1: 5, 1: 7, 30: -8, 31: 999})
    periods = approx_values_by_key(
        demand_shift_periods(spark, data_dir).drop("campaign_id"), "period"
    )
    assert periods == {"PRE": [2, 15, 2, 1, 7.5], "POST": [2, -1, 2, 1, -0.5]}


def test_daily_users_come_from_orders_within_14_days_of_promo(spark, given):
    # Each tuple is (sale day offset, user ID, order day offset).
    sales = [
        (-15, 1, -15),
        (-14, 1, -14),
        (-14, 2, -14),
        (-14, 3, 14),
        (-2, 3, -15),
        (-1, 1, -1),
    ]
    sales += [(0, 1, 0), (0, 1, 0), (1, None, 1), (14, 2, 14), (14, 3, 15), (15, 1, 14)]
    data_dir = given(
        campaign_skus=[sku_row()],
        order_lines=[line(order_id, sale[0]) for order_id, sale in enumerate(sales, 1)],
        app_orders=[
            order(order_id, *sale[1:]) for order_id, sale in enumerate(sales, 1)
        ],
    )
    avg_users = post_demand_users(spark, data_dir)
    assert_row(avg_users, baseline_users=1.5, promo_users=1, post_avg_users=0.5)
    assert approx_values_by_key(
        post_demand_curve(spark, data_dir).drop("campaign_id"), "day_index"
    ) == {
        -14: [30, 3, 3, 3, 150, 200],
        -2: [10, 1, 1, 0, 50, 0],
        -1: [10, 1, 1, 1, 50, 100 / 1.5],
        0: [20, 2, 2, 1, 100, 100 / 1.5],
        1: [10, 1, 1, 0, 50, 0],
        14: [20, 2, 2, 1, 100, 100 / 1.5],
    }


def test_placebo_excludes_days_near_campaigns_sharing_a_product(spark, given):
    """Sales are two units per day, plus ten on the promo day and twenty on day -100."""
    sku_rows = [
        sku_row(1),
        sku_row(2),
        sku_row(2, "Shares", -2),
        sku_row(3, "Apart", -69),
        sku_row(1, "Planned", 31),
    ]
    lines = [line(on=offset, units=2) for offset in range(-100, 31)]
    data_dir = given(
        campaign_skus=sku_rows,
        order_lines=[*lines, line(units=10), line(on=-100, units=20)],
    )
    settings = replace(DEFAULT_SETTINGS, sales_start=day(-100), as_of=day(30))
    assert approx_values_by_key(
        verdict_placebo_test(spark, data_dir, settings), "campaign_id"
    ) == {
        f"Cola_{day(0)}": [1_000 / 122, "GENERATION", 38, 0, 1, 0, 38, 0],
        f"Shares_{day(-2)}": [0, "NEUTRAL", 38, 0, 0, 38, 38, 1],
        f"Apart_{day(-69)}": [0, "NEUTRAL", 39, 0, 0, 39, 39, 1],
    }
    short_history_result = verdict_placebo_test(
        spark, data_dir, replace(settings, sales_start=day(-20))
    )
    assert set(column_by_key(short_history_result, "tail_share").values()) == {None}
