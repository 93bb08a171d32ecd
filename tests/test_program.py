"""Tests for program scorecards and rollups against hand-calculated values."""

from dataclasses import replace

import pytest

from dayzero.program.rollups import (
    monthly_rollup,
    monthly_rollup_7d,
    program_discount_breakdown,
    program_kpis,
    program_waterfall,
)
from dayzero.program.scorecards import executive_campaigns
from dayzero.program.standings import program_outlook
from dayzero.program.verdict import program_verdict_text
from dayzero.settings import DEFAULT_SETTINGS
from tests.compare import (
    assert_row,
    column_by_key,
    get_single_row,
    approx_values_by_key,
)
from tests.tables import (
    day,
    entry,
    line,
    sku_row,
    stock_snapshot_row,
    warehouse_version_row,
)


@pytest.fixture
def program(given) -> str:
    """Create three campaigns: one with unit uplift, one on March 31 without, and one with no sales."""
    gain_sales_by_offset = {
        -31: (99, 999),
        -30: (10, 100),
        -8: (10, 40),
        30: (5, 20),
        31: (99, 999),
    }
    return given(
        campaign_skus=[
            sku_row(1, "Gain"),
            sku_row(2, "Flat", on=21),
            sku_row(3, "Idle", on=22),
        ],
        order_lines=[
            *(
                line(on=offset, units=units, gmv=gmv)
                for offset, (units, gmv) in gain_sales_by_offset.items()
            ),
            line(1, units=30, gmv=200, disc_makers=30, disc_platform=10),
            line(2, 21, 2, units=10, gmv=30, disc_platform=20, disc_shrinkage=-10),
            *(line(None, offset, 2, units=10) for offset in (11, 22)),
        ],
        funding_ledger=[entry(1, 30), entry(1, 10, list_allies="house fund")],
        warehouse_versions=[warehouse_version_row()],
        inventory_snapshots=[stock_snapshot_row(-1, 60)],
    )


def test_scorecard_classifies_by_units_and_costs_post_promo_dip_over_one_week(
    spark, program
):
    assert approx_values_by_key(
        executive_campaigns(spark, program).drop("campaign_id"), "promo_date"
    ) == {
        day(0): [
            200,
            40,
            5,
            40,
            160,
            5,
            80,
            15,
            37.5,
            -50,
            "GENERATION",
            20,
            140,
            True,
        ],
        day(21): [30, 10, 3, 10, 20, 3, 20, 0, 0, 0, "NEUTRAL", 10, 0, False],
        day(22): [*[0] * 10, "NEUTRAL", 0, 0, False],
    }


def test_program_averages_include_zero_sales_campaigns_except_for_stock_metrics(
    spark, program
):
    totals = [3, 230, 50, 100, 15, 140]
    ratios = [4.6, 14_000 / 230, 1, 100 / 3, 8 / 3]
    assert approx_values_by_key(program_kpis(spark, program)) == {
        (): [*totals, *ratios, 1, 2, 0, 50, 100, 100, 10, 30, "FAILS"]
    }


@pytest.mark.parametrize(
    "gaining, verdict", [(70, "WORKS"), (69, "MIXED"), (40, "MIXED"), (39, "FAILS")]
)
def test_program_verdict_thresholds_are_70_and_40_percent(
    spark, given, gaining, verdict
):
    skus = [sku_row(product_id, str(product_id)) for product_id in range(100)]
    data = given(
        campaign_skus=skus, order_lines=[line(product_id=p) for p in range(gaining)]
    )
    assert_row(
        program_kpis(spark, data).select("program_verdict"), program_verdict=verdict
    )


def test_monthly_rollup_attributes_entire_campaign_to_promo_month(spark, program):
    assert approx_values_by_key(monthly_rollup(spark, program), "promo_month") == {
        "2026-03": [2, 230, 50, 100, 4.6, 50],
        "2026-04": [1, 0, 0, 0, 0, 0],
    }


@pytest.mark.parametrize(
    "today, march",
    [
        (27, [1, 1, 0, False, 200, 40, -120, 5, 0]),
        (28, [2, 0, 0, True, 230, 50, -100, 4.6, 50]),
    ],
)
def test_monthly_rollup_7d_aggregates_only_campaigns_with_complete_window(
    spark, program, given, today, march
):
    given(campaign_skus=[sku_row(1, "Planned", on=33), sku_row(1, "Distant", on=60)])
    monthly_df = monthly_rollup_7d(
        spark, program, replace(DEFAULT_SETTINGS, as_of=day(today))
    )
    assert approx_values_by_key(monthly_df, "promo_month") == {
        "2026-03": march,
        "2026-04": [0, 1, 1, False, *[None] * 5],
        "2026-05": [0, 0, 1, False, *[None] * 5],
    }


def test_negative_discount_buckets_reduce_total_but_are_not_listed(spark, program):
    buckets = approx_values_by_key(program_discount_breakdown(spark, program), "bucket")
    assert buckets == {"makers": [30, 60, 1], "platform": [30, 60, 2]}


def test_waterfall_net_is_computed_independently_of_other_steps(spark, program):
    steps = column_by_key(program_waterfall(spark, program), "amount", by="step")
    assert steps == {"GMV": 230, "DISCOUNT": -50, "POST_DIP": -140, "NET": 100}


def test_trend_compares_first_and_last_ten_campaigns_in_sheet_order(spark, given):
    # Campaign n has an ROI of n. Campaigns 10 and 11 tie on date, and their names sort in reverse.
    offsets = {n: 10 if n == 11 else n for n in range(1, 13)}
    data = given(
        campaign_skus=[
            *(sku_row(n, str(99 - n), offset) for n, offset in offsets.items()),
            sku_row(20, "Free", 22),
        ],
        order_lines=[
            line(None, offset, n, gmv=n, disc_makers=1) for n, offset in offsets.items()
        ]
        + [line(None, 22, 20)],
    )
    assert approx_values_by_key(program_outlook(spark, data)) == {
        (): [5.5, 7.5, 2, 2, 132, 18, 132, True]
    }


def test_verdict_text_includes_pros_cons_risk_and_three_recommendations(spark, program):
    verdict = get_single_row(program_verdict_text(spark, program))
    sections = dict(text.split(": ", 1) for text in verdict["text"].splitlines())
    recommendations = [f"Recommendation {number}" for number in (1, 2, 3)]
    assert list(sections) == ["Verdict", "For", "Against", "Risk", *recommendations]
    assert (
        "4.6 of sales" in sections["For"]
        and "Later dips cost $140." in sections["Against"]
    )
    assert "stock up" in sections["Risk"] and verdict["author"] == "TEMPLATE"
