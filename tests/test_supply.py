"""Tests for product, stock, lost sales and days of inventory (DOI) metrics on handcrafted data."""

from datetime import datetime

import pytest

from dayzero.products.performance import (
    campaign_product_summary,
    product_discount_depth,
    product_performance,
)
from dayzero.products.sell_through import product_sell_through, product_stock
from dayzero.supply.cover import days_of_inventory, program_doi
from dayzero.supply.last_known import stock_as_of, stockout_evidence
from dayzero.supply.lost_sales import program_lost_gmv, stock_opportunity, stockout_mix
from dayzero.supply.readiness import planned_stock_readiness
from dayzero.supply.stock import (
    city_stock,
    live_stock,
    sell_through_coverage,
    stock_detail,
    stockout_summary,
)
from tests.compare import assert_row, column_by_key, approx_values_by_key
from tests.tables import (
    CAMPAIGN,
    PROMO_DAY,
    line,
    timestamp_at,
    sku_row,
    stock_snapshot_row,
    warehouse_version_row,
)

ALIASES = [{"city_alias": "alba", "city": "Alba"}]


def test_warehouse_versions_do_not_duplicate_stock_and_missing_snapshot_is_stockout(
    spark, given
):
    data = given(
        campaign_skus=[sku_row()],
        warehouse_versions=[
            warehouse_version_row(),
            warehouse_version_row(),
            warehouse_version_row(synced=-3),
        ],
        inventory_snapshots=[
            stock_snapshot_row(-1, 5),
            stock_snapshot_row(-1, 5),
            stock_snapshot_row(0, 2),
            stock_snapshot_row(0, None),
        ]
        + [stock_snapshot_row(-1, 70, warehouse_id=99)],
    )
    detail_df = stock_detail(spark, data)
    assert_row(
        detail_df, opening_stock=10, closing_stock=2, has_next_day_snapshot=False
    )
    assert_row(stockout_summary(spark, data), sold_out_pairs=0, products_out_next_day=1)


@pytest.mark.parametrize(
    "opening, share, band",
    [(5, 80, "MEDIUM"), (10, 40, "SURPLUS"), (2, 200, "RISK"), (-1, 100, "RISK")],
)
def test_sell_through_bands(spark, given, opening, share, band):
    data = given(
        campaign_skus=[sku_row()],
        warehouse_versions=[warehouse_version_row()],
        inventory_snapshots=[stock_snapshot_row(-1, opening)],
        order_lines=[line(units=4)],
    )
    assert_row(product_sell_through(spark, data), sell_through_pct=share, band=band)


def test_stockout_mix_counts_multi_day_order_once_per_warehouse(spark, given):
    data = given(
        campaign_skus=[sku_row()],
        warehouse_versions=[warehouse_version_row(1), warehouse_version_row(2)],
        inventory_snapshots=[
            stock_snapshot_row(-1, 3),
            stock_snapshot_row(-1, -9),
            stock_snapshot_row(0, 1, warehouse_id=2),
        ],
        order_lines=[
            line(1, -180),
            line(1, -1),
            line(2, -181),
            line(1, -1, warehouse_id=2),
        ]
        + [line(3, -5, warehouse_id=None)],
    )
    mix_df = stockout_mix(spark, data)
    assert_row(
        mix_df,
        warehouses=2,
        total_weight=3,
        mix_affected_pct=33.33,
        mix_covered_pct=33.33,
    )


def test_only_program_lost_gmv_counts_unknown_warehouses_as_capacity(spark, given):
    order_history = [
        line(on=-3, product_id=5, warehouse_id=warehouse_id)
        for warehouse_id in (1, 1, 2, 99, None)
    ]
    data = given(
        campaign_skus=[sku_row()],
        warehouse_versions=[warehouse_version_row(1), warehouse_version_row(2)],
        inventory_snapshots=[
            stock_snapshot_row(-1, 3),
            stock_snapshot_row(-1, 3, warehouse_id=99),
        ],
        order_lines=[line(gmv=100), *order_history],
    )
    assert_row(
        stock_opportunity(spark, data),
        unstocked_capacity=1,
        conversion_pct=50,
        lost_gmv=50,
    )
    assert_row(program_lost_gmv(spark, data), campaigns_counted=1, lost_gmv=150)


def test_doi_uses_rounded_avg_daily_units_and_is_null_for_null_stock(spark, given):
    units_by_offset = {-14: 1, -9: 0, -5: 0, -2: 0, -3: None, -1: 99}
    data = given(
        campaign_skus=[sku_row()],
        warehouse_versions=[warehouse_version_row()],
        inventory_snapshots=[stock_snapshot_row(-1, 5), stock_snapshot_row(7, None)],
        order_lines=[
            line(on=offset, units=sold) for offset, sold in units_by_offset.items()
        ],
    )
    assert_row(
        days_of_inventory(spark, data), avg_daily_units=0.3, doi_pre=16.7, doi_post=None
    )


def test_live_stock_excludes_lot_expiring_at_start_of_today(spark, given):
    lots = [
        {"stock": 9, "reserved": None},
        {"stock": None, "reserved": 2, "expiration_at": datetime(2026, 6, 30, 0, 0, 1)},
        {"stock": 50, "expiration_at": datetime(2026, 6, 30)},
        {"stock": 50, "deleted": True},
    ]
    rows = [
        lot | {"lot_id": lot_id, "product_id": 1} for lot_id, lot in enumerate(lots)
    ]
    data = given(campaign_skus=[sku_row()], stock_lots=rows)
    assert_row(live_stock(spark, data), lots=2, live_units=7)


def test_readiness_weights_out_of_stock_positions_by_units_sold(spark, given):
    sales_and_stock = {1: (14, 7), 2: (42, 0), 3: (0, 1), 99: (500, 500)}
    data = given(
        campaign_skus=[sku_row(), sku_row(on=115)],
        warehouse_versions=[
            warehouse_version_row(1),
            warehouse_version_row(2),
            warehouse_version_row(3),
        ],
        order_lines=[
            line(on=111, warehouse_id=warehouse_id, units=sold)
            for warehouse_id, (sold, _) in sales_and_stock.items()
        ],
        stock_lots=[
            {
                "lot_id": warehouse_id,
                "warehouse_id": warehouse_id,
                "product_id": 1,
                "stock": stock,
            }
            for warehouse_id, (_, stock) in sales_and_stock.items()
        ],
    )
    readiness_df = planned_stock_readiness(spark, data)
    assert_row(
        readiness_df,
        days_ahead=3,
        empty_selling_shelves=1,
        covered_pct=25,
        cover_days=4,
    )


def test_readiness_excludes_other_cities_and_lots_expiring_before_campaign_end(
    spark, given
):
    lots = [
        (1, 1, None),
        (1, 2, timestamp_at(116, 0)),
        (1, 10, timestamp_at(115, 23)),
        (1, 20, timestamp_at(114)),
    ]
    data = given(
        campaign_skus=[sku_row(on=115, city="Alba")],
        city_aliases=ALIASES,
        warehouse_versions=[
            warehouse_version_row(1),
            warehouse_version_row(2, "Brisa"),
        ],
        order_lines=[line(on=111, units=7), line(on=111, warehouse_id=2, units=500)],
        stock_lots=[
            {
                "lot_id": stock,
                "warehouse_id": warehouse_id,
                "product_id": 1,
                "stock": stock,
                "expiration_at": expiration_at,
            }
            for warehouse_id, stock, expiration_at in [*lots, (2, 100, None)]
        ],
    )
    assert_row(
        planned_stock_readiness(spark, data),
        recent_units=7,
        live_units=3,
        cover_days=12,
    )


def test_prices_and_discount_depths_round_half_away_from_zero(spark, given):
    data = given(
        campaign_skus=[sku_row(1), sku_row(2), sku_row(3)],
        order_lines=[
            line(1, gmv=16, disc_makers="1.5", product_name="cola"),
            line(2, gmv="4.01", warehouse_id=None, product_name="Cola ", brand=" B"),
            line(2, gmv=0, units=0, disc_makers="-0.5"),
            line(3, product_id=2, gmv="-10.01", units=0, disc_makers=5),
        ],
    )
    assert approx_values_by_key(
        product_performance(spark, data).drop("campaign_id"), "product_id"
    ) == {
        1: ["cola", " B", "", 20.01, 2, 1, 2, 1, 10.01, 100 / 20.01],
        2: ["", "", "", -10.01, 0, 5, 1, 1, 0, 0],
    }
    discount_depths = approx_values_by_key(
        product_discount_depth(spark, data).drop("campaign_id"), "product_id"
    )
    assert discount_depths == {1: [1, 16, 6.3, 2, 1], 2: [5, -10.01, -50, 1, 1]}
    summary = approx_values_by_key(campaign_product_summary(spark, data), "campaign_id")
    assert summary == {CAMPAIGN: [2, 10, 2, 10]}


def test_warehouse_counts_as_stocked_if_any_position_has_stock(spark, given):
    data = given(
        campaign_skus=[sku_row(1, city="alba"), sku_row(2)],
        city_aliases=ALIASES,
        warehouse_versions=[
            warehouse_version_row(1),
            warehouse_version_row(2),
            warehouse_version_row(3, "Brisa"),
        ],
        inventory_snapshots=[
            stock_snapshot_row(-1, 5),
            stock_snapshot_row(-1, -7),
            stock_snapshot_row(0, 1),
            stock_snapshot_row(-1, 9, 2),
        ]
        + [
            stock_snapshot_row(-2, 99, 2),
            stock_snapshot_row(-1, 50, 3),
            stock_snapshot_row(1, 8, product_id=2),
        ],
    )
    assert approx_values_by_key(product_stock(spark, data), "product_id") == {
        1: [CAMPAIGN, 7, 1, 2]
    }


def test_sell_through_coverage_bands_start_above_25_and_50_pct(spark, given):
    expected_bands = {25: "LOW", 26: "MODERATE", 50: "MODERATE", 51: "HIGH"}
    snapshots = [(-1, 60, 1), (-1, 40, 2), (1, 5, 1)]
    data = given(
        campaign_skus=[sku_row(sold, str(sold)) for sold in expected_bands],
        order_lines=[line(product_id=sold, units=sold) for sold in expected_bands],
        warehouse_versions=[warehouse_version_row(1), warehouse_version_row(2)],
        inventory_snapshots=[
            stock_snapshot_row(*snapshot, sold)
            for sold in expected_bands
            for snapshot in snapshots
        ],
    )
    assert approx_values_by_key(sell_through_coverage(spark, data), "campaign_id") == {
        f"{sold}_{PROMO_DAY}": [sold, 100, sold, band, 2, 1, 50, 50]
        for sold, band in expected_bands.items()
    }


def test_city_stock_returns_top_ten_and_breaks_ties_by_name(spark, given):
    warehouse_ids = range(1, 13)
    data = given(
        campaign_skus=[sku_row()],
        warehouse_versions=[
            warehouse_version_row(n, f"C{n:02d}" if n < 12 else None)
            for n in warehouse_ids
        ],
        inventory_snapshots=[
            *(stock_snapshot_row(-1, n // 2 * 10, n) for n in warehouse_ids),
            stock_snapshot_row(0, 15, 12),
        ],
    )
    cities = city_stock(spark, data).drop("campaign_id").toArrow()
    expected_ranking = ["", *(f"C{n:02d}" for n in (10, 11, 8, 9, 6, 7, 4, 5, 2))]
    assert column_by_key(cities, "city", by="rank_no") == dict(
        enumerate(expected_ranking, 1)
    )
    assert approx_values_by_key(cities, "rank_no")[1] == ["", 1, 60, 15, 0, -75]


def test_program_doi_skips_unknown_values_and_flags_risk_below_14_days(spark, given):
    # Product ID -> (daily units sold, stock before the campaign, stock one week after).
    products = {1: (2, 40, 28), 2: (10, 100, 139), 3: (1, 5, 0), 4: (1, 5, None)}
    data = given(
        campaign_skus=[sku_row(product_id, str(product_id)) for product_id in products],
        order_lines=[
            line(None, -2, product_id, units=row[0])
            for product_id, row in products.items()
        ],
        warehouse_versions=[warehouse_version_row()],
        inventory_snapshots=[
            stock_snapshot_row(offset, units, 1, product_id)
            for product_id, (_, *stock_levels) in products.items()
            for offset, units in zip((-1, 7), stock_levels)
        ],
    )
    assert approx_values_by_key(program_doi(spark, data)) == {
        (): [2, 15, 13.95, -1.05, 1]
    }


def test_stock_as_of_treats_missing_snapshot_as_gap_not_stockout(spark, given):
    snapshots_by_warehouse = {
        1: [(-1, 5), (0, 3), (0, -3), (1, 2)],
        2: [(-1, 5), (0, None), (1, 0)],
        3: [(-900, 1), (-400, 7), (2, 0)],
        4: [(-3, 9), (-2, 0), (0, 4)],
        5: [(1, 6)],
        6: [(-1, None), (2, 8)],
    }
    data = given(
        campaign_skus=[sku_row()],
        warehouse_versions=[
            warehouse_version_row(warehouse_id)
            for warehouse_id in snapshots_by_warehouse
        ],
        inventory_snapshots=[
            stock_snapshot_row(*row, warehouse_id)
            for warehouse_id, rows in snapshots_by_warehouse.items()
            for row in rows
        ],
    )
    stock_df = stock_as_of(spark, data).drop("campaign_id", "product_id")
    assert approx_values_by_key(stock_df, "warehouse_id") == {
        1: [5, 0, 2, 0, 0, 0, "SOLD_OUT", "IN_STOCK"],
        2: [5, 5, 0, 0, 1, 0, "GAP", "SOLD_OUT"],
        3: [7, 7, 7, 399, 400, 401, "GAP", "GAP"],
        4: [0, 4, 4, 1, 0, 1, "UNSTOCKED", "UNSTOCKED"],
        5: [None, None, 6, None, None, 0, "UNSTOCKED", "UNSTOCKED"],
    }
    assert_row(stockout_summary(spark, data), stocked_pairs=2, sold_out_pairs=2)
    assert approx_values_by_key(stockout_evidence(spark, data), "campaign_id") == {
        CAMPAIGN: [3, 1, 2, 1, 399, 100 / 3, 100]
    }
