"""Tests for promo-day totals, funding and basket metrics using handwritten rows."""

from dataclasses import replace

import pytest

from dayzero import Study, Tables
from dayzero.audits.attribution import funding_attribution_gap
from dayzero.audits.order_links import order_link_audit
from dayzero.audits.reconciliation import funding_reconciliation
from dayzero.basket.companions import companion_basket, top_companion_categories
from dayzero.basket.cross_sell import cross_basket
from dayzero.functions.expressions import cast_decimals_to_double
from dayzero.impact.base import promo_base, use_promo_base
from dayzero.impact.funding import budget_burn, discount_breakdown, funding_split
from dayzero.impact.kpis import impact_core, impact_kpis
from dayzero.impact.timing import promo_timing
from dayzero.plans.export import export_full
from dayzero.settings import DEFAULT_SETTINGS
from dayzero.sources.schemas import BUCKETS
from dayzero.sources.stored_table import StoredTable
from tests.compare import (
    assert_row,
    assert_same_rows,
    column_by_key,
    approx_values_by_key,
)
from tests.tables import (
    CAMPAIGN,
    PROMO_DAY,
    entry,
    line,
    timestamp_at,
    order,
    sku_row,
    stock_snapshot_row,
    warehouse_version_row,
)


def test_sales_with_unknown_buyer_are_excluded_only_from_buyer_count(spark, given):
    lines = [line(order_id, disc_makers=2) for order_id in (1, 1, 2, 3, 4)]
    data = given(
        campaign_skus=[sku_row(), sku_row()],
        order_lines=lines + [line(count_to_gmv=False), line(country="mx"), line(on=1)],
        app_orders=[order(1, 7), order(1, 7), order(2, None), order(3, 8, on=-1)]
        + [order(4, 9, country="PE")],
    )
    assert_row(
        impact_core(spark, data), gmv=50, discount=10, orders=4, buyers=1, cac=10, roi=5
    )


def test_materialized_promo_base_matches_fact_table_results(spark, hostile_dir, out):
    promo_base(spark, hostile_dir, out)
    study = Study(
        Tables(spark, campaign_skus=Tables(spark, hostile_dir)["campaign_skus"])
    )
    use_promo_base(study, StoredTable.latest(spark, f"{out}/promo_sales"))
    for analysis in (impact_core, discount_breakdown):
        assert_same_rows(
            cast_decimals_to_double(analysis.of(study)), analysis(spark, hostile_dir)
        )


def test_country_is_configurable(spark, given):
    data = given(
        campaign_skus=[sku_row()], order_lines=[line(), line(country="PE", gmv=3)]
    )
    assert_row(impact_core(spark, data, replace(DEFAULT_SETTINGS, country="PE")), gmv=3)


def test_ledger_entry_counts_once_and_only_on_utc_promo_day(spark, given):
    data = given(
        campaign_skus=[sku_row()],
        order_lines=[line(1), line(1)],
        funding_ledger=[
            entry(1, 1, timestamp_at(0, 0), list_allies="Maker, HOUSE Fund"),
            entry(1, 20, timestamp_at(0, 23, minute=59), list_allies=""),
            entry(1, -5),
            entry(1, 300, list_allies=None),
            entry(1, 4_000, timestamp_at(1, 0)),
            entry(1, 4_000, reference_id=2),
        ],
    )
    split_df = funding_split(spark, data)
    assert_row(
        split_df, growth_spend=1, maker_spend=15, unassigned_spend=300, entries=4
    )


def test_growth_fund_is_matched_as_literal_text(spark, given):
    ledger = [
        entry(1, 1, list_allies="FONDO (AÑO 1.0)"),
        entry(1, 20, list_allies="fondo año 1x0"),
    ]
    data = given(
        campaign_skus=[sku_row()], order_lines=[line(1)], funding_ledger=ledger
    )
    split_df = funding_split(
        spark, data, replace(DEFAULT_SETTINGS, growth_fund="Fondo (año 1.0)")
    )
    assert_row(split_df, growth_spend=1, maker_spend=20)


def test_platform_and_shrinkage_discounts_are_attributed_to_growth(spark, given):
    amounts = {bucket: 2**i for i, bucket in enumerate(BUCKETS)}
    data = given(campaign_skus=[sku_row()], order_lines=[line(**amounts), line()])
    breakdown_df = discount_breakdown(spark, data)
    assert_row(breakdown_df, growth_discount=17, maker_discount=110, discount=127)


def test_unmatched_pairs_are_published_as_exceptions(spark, given, out):
    data = given(
        order_lines=[line(order_id, disc_makers=2) for order_id in (1, 1, 2, 3)]
        + [line(5)],
        funding_ledger=[
            entry(1, 4, timestamp_at(9)),
            entry(2, "2.0001"),
            entry(4, None),
        ],
    )
    pair_counts = column_by_key(
        funding_reconciliation(spark, data, out), "pairs", by="outcome"
    )
    assert pair_counts == {"MATCHED": 1, "DIFFERENT": 1, "NO_ENTRY": 1, "NO_SALE": 1}
    exceptions = column_by_key(
        StoredTable.latest(spark, f"{out}/exceptions"), "outcome", by="order_id"
    )
    assert exceptions == {2: "DIFFERENT", 3: "NO_ENTRY", 4: "NO_SALE"}


def test_multiple_promoted_lines_do_not_double_count_basket(spark, given):
    lines = [line(1, product_id=product) for product in (1, 1, 2, 3, None)] + [line(2)]
    data = given(
        campaign_skus=[sku_row(1), sku_row(2)],
        order_lines=lines + [line(2, 1, product_id=3)],
    )
    basket_df = companion_basket(spark, data)
    assert_row(
        basket_df, orders=2, basket_gmv=60, companion_gmv=10, orders_with_companion=1
    )


def test_categories_that_tie_after_rounding_rank_by_name(spark, given):
    companions = [
        line(1, product_id=2, category=name, gmv="10.4") for name in "BCDEFGHI"
    ]
    lines = [line(1), line(1, product_id=2, category="A", gmv="9.5"), *companions]
    ranked_df = top_companion_categories(
        spark, given(campaign_skus=[sku_row()], order_lines=lines)
    )
    assert column_by_key(ranked_df, "category", by="rank_no") == dict(
        enumerate("ABCDEFGH", start=1)
    )


def test_habitual_category_requires_order_and_line_in_60_day_lookback(spark, given):
    amounts = {
        "edge": 1,
        "old order": 20,
        "old line": 300,
        "never": 4_000,
        None: 50_000,
    }
    history_lines = [
        line(2, -60, 5, category="edge", count_to_gmv=False),
        line(3, -60, 5, category="old order"),
        line(2, -61, 5, category="old line"),
    ]
    data = given(
        campaign_skus=[sku_row(), sku_row(9, "Earlier", -10)],
        order_lines=[line(1), *history_lines]
        + [
            line(1, 0, 5, category=category, gmv=gmv)
            for category, gmv in amounts.items()
        ],
        app_orders=[
            order(1, 7),
            order(2, 7, -60, store_type="market"),
            order(3, 7, -61),
        ],
    )
    result_df = cross_basket(spark, data).filter("buyers > 0")
    assert_row(
        result_df,
        habitual_gmv=1,
        new_category_gmv=4_320,
        categories=4,
        new_categories=3,
    )


@pytest.fixture
def busy_day(given) -> str:
    """Four promo orders, one each from a new, existing, reactivated and unknown buyer."""
    prior_orders = {
        11: (1, -121),
        12: (2, -120),
        13: (3, -31),
        14: (3, -32),
        15: (3, -33),
    }
    return given(
        campaign_skus=[
            sku_row(budget_growth="$2.9", budget_maker="$24"),
            sku_row(budget_growth="$1"),
        ],
        order_lines=[
            line(1, gmv=30, disc_makers=6),
            line(2, gmv=20, units=2, disc_platform=4),
            line(3, gmv=20),
            line(4, disc_makers=6),
            line(1, product_id=9, gmv=20, category="Snacks"),
            line(2, product_id=None, gmv=4),
            line(on=-8, gmv=16),
            line(21, on=14, gmv=24),
            *(line(order_id, offset) for order_id, (_, offset) in prior_orders.items()),
        ],
        app_orders=[
            order(1, 1),
            order(2, 2),
            order(3, 3),
            order(None, 2, -30),
            order(21, 1, 14),
        ]
        + [
            order(order_id, *user_and_offset)
            for order_id, user_and_offset in prior_orders.items()
        ],
        funding_ledger=[entry(1, 6), entry(2, 4, list_allies="House Fund")],
        warehouse_versions=[warehouse_version_row()],
        inventory_snapshots=[stock_snapshot_row(-1, 5), stock_snapshot_row(0, 0)],
    )


def test_impact_kpis_computes_all_metrics(spark, busy_day):
    assert_row(
        impact_kpis(spark, busy_day),
        **{"gmv": 80, "units": 5, "discount": 16, "orders": 4, "buyers": 3},
        **{"new_buyers": 1, "reactivated_buyers": 1, "existing_buyers": 1},
        **{"new_to_product": 1, "occasional": 1, "frequent": 1},
        **{"growth_spend": 4, "maker_spend": 6, "companion_gmv": 20, "basket_gmv": 104},
        **{"cac": 16 / 3, "roi": 5, "basket_roi": 6.5, "roi_gain_pct": 30},
        **{"orders_with_companion": 1, "basket_uplift_pct": 25, "companion_pct": 25},
    )


def test_budget_burn_uses_max_truncated_budget_and_allows_overspend(spark, busy_day):
    burn = approx_values_by_key(budget_burn(spark, busy_day), "campaign_id")
    assert burn == {CAMPAIGN: [2, 24, 4, 6, 16, 200, 25, 25, 37.5]}


def test_full_export_returns_campaign_overview(spark, busy_day):
    assert approx_values_by_key(export_full(spark, busy_day), "campaign_id") == {
        CAMPAIGN: [
            PROMO_DAY,
            80,
            16,
            3,
            4,
            6,
            5,
            120 - 3 * 16,
            "GENERATION",
            50,
            1,
            1,
            20,
            1,
            1,
        ]
    }


def test_timing_covers_full_promo_day_and_counts_campaigns_without_sales(spark, given):
    data = given(
        campaign_skus=[
            sku_row(),
            sku_row(name="Twin"),
            sku_row(5, "Idle", on=7),
            sku_row(2, "Next", on=1),
        ],
        order_lines=[
            line(1),
            line(1, gmv=5),
            line(2, gmv=20),
            line(3),
            line(4, 1, 2, gmv=30),
        ],
        app_orders=[
            order(1, 7, created_at=timestamp_at(0, 0)),
            order(2, None, created_at=timestamp_at(0, 23, minute=59, second=59)),
            order(3, 7, created_at=timestamp_at(-1, 23, minute=59, second=59)),
            order(4, 7, on=1),
        ],
    )
    assert approx_values_by_key(
        promo_timing(spark, data), "iso_weekday", "order_hour"
    ) == {
        (2, 0): [30, 2, 3, 10, 30],
        (2, 23): [40, 2, 3, 40 / 3, 40],
        (3, 12): [30, 1, 1, 30, 30],
    }


def test_link_audit_classifies_orders_by_first_failed_check(spark, given):
    sync_times = [None, timestamp_at(1, 23, minute=59), timestamp_at(2, 0)]
    data = given(
        order_lines=[
            *map(line, range(1, 5)),
            *(line(5, synced_at=ts) for ts in sync_times),
        ],
        app_orders=[
            order(1, 7, country="CO"),
            order(2, None, -1),
            order(3, None, store_type="x"),
        ]
        + [order(4, 7, store_type=None), order(5, 7), order(5, 7)],
    )
    audit = approx_values_by_key(order_link_audit(spark, data), "sale_date")
    assert audit == {PROMO_DAY: [5, 1, 1, 1, 1, 1, 7, 1]}


def test_attribution_gap_is_reported_only_when_funding_split_differs(spark, given):
    growth_fields = {"list_allies": "house fund"}
    data = given(
        campaign_skus=[
            sku_row(1, "Doubled"),
            sku_row(2, "Shifted"),
            sku_row(3, "Unbooked"),
        ],
        order_lines=[
            line(1, disc_platform=10),
            line(2, 0, 2, disc_platform=10, disc_makers=30),
        ]
        + [line(3, 0, 3, disc_makers=5)],
        funding_ledger=[entry(1, 10, **growth_fields), entry(1, 10, **growth_fields)]
        + [entry(2, 15, reference_id=2, **growth_fields), entry(2, 5, reference_id=2)]
        + [entry(2, 4, reference_id=2, list_allies=None)],
    )
    assert approx_values_by_key(
        funding_attribution_gap(spark, data), "campaign_id"
    ) == {
        f"Doubled_{PROMO_DAY}": [10, 20, 100, 100, 0, 0, 0, -10, 200],
        f"Shifted_{PROMO_DAY}": [40, 20, 75, 25, 50, 10, 4, 16, 60],
        f"Unbooked_{PROMO_DAY}": [5, 0, None, 0, None, None, 0, 5, 0],
    }
