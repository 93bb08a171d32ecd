"""Tests that tables shared by page sections hold only the required data and preserve results."""

from dayzero import Study
from dayzero.basket.companions import companion_basket
from dayzero.basket.cross_sell import cross_basket
from dayzero.customers.habits import product_buyer_class, repeat_purchase
from dayzero.customers.lifetime import buyer_lifetime_value
from dayzero.definitions import load_sql_definitions
from dayzero.demand.aftermath import post_demand_curve
from dayzero.functions.dates import Span
from dayzero.functions.expressions import cast_decimals_to_double
from dayzero.impact.base import buyer_orders, buyers, materialize_orders_for_buyers
from dayzero.plans.dashboard import DASHBOARD
from dayzero.supply.cover import days_of_inventory
from dayzero.supply.lost_sales import stockout_mix
from tests.compare import assert_same_rows, run_sql
from tests.tables import (
    day,
    line,
    order,
    sku_row,
    stock_snapshot_row,
    warehouse_version_row,
)


def test_buyer_orders_are_limited_to_own_campaign_windows(spark, given, out):
    promo_offsets = {7: 0, 8: -301}
    daily_orders = [
        order(None, user_id, offset)
        for user_id in promo_offsets
        for offset in range(-430, 70)
    ]
    data = given(
        campaign_skus=[sku_row(on=offset) for offset in promo_offsets.values()],
        order_lines=[
            line(user_id, offset) for user_id, offset in promo_offsets.items()
        ],
        app_orders=daily_orders
        + [
            order(user_id, user_id, offset) for user_id, offset in promo_offsets.items()
        ],
    )
    study = Study.open(spark, data)
    study.keep(buyer_orders, out)
    post_promo_df = materialize_orders_for_buyers(study, buyers(study), Span(1, 60))
    for orders_df, start, end in [
        (buyer_orders(study), -120, 60),
        (post_promo_df, 1, 60),
    ]:
        rows = orders_df.collect()
        for user_id, promo_offset in promo_offsets.items():
            order_days = {row.order_day for row in rows if row.user_id == user_id}
            assert order_days == {
                day(promo_offset + offset) for offset in range(start, end + 1)
            }


def test_sections_from_shared_tables_match_sql_definitions(spark, given, out):
    boundary_offsets = (-121, -120, -61, -60, -1, 0, 1, 60, 61)
    basket = [
        {"category": "Drinks"},
        {"category": "Drinks", "disc_makers": 2},
        {"category": "Drinks", "disc_makers": -2, "gmv": None},
        {"product_id": None, "category": "Other"},
    ]
    lines = [
        line(500 + offset, offset, **overrides)
        for offset in boundary_offsets
        for overrides in basket
    ]
    lines += [
        line(500 + n, n, 2, category=f"Aisle {offset}")
        for offset in boundary_offsets
        for n in (offset, 0)
    ]
    data = given(
        campaign_skus=[sku_row(), sku_row(2, "Chips", on=1)],
        order_lines=[*lines, *lines, line(9), line(9, product_id=None)],
        app_orders=[order(500 + offset, 7, offset) for offset in boundary_offsets] * 2,
        inventory_snapshots=[
            stock_snapshot_row(-1, 5),
            stock_snapshot_row(-1, -9),
            stock_snapshot_row(0, 0),
            stock_snapshot_row(7, None),
        ],
        warehouse_versions=[warehouse_version_row()],
    )
    study = Study.open(spark, data)
    DASHBOARD.prepare(study, out)
    for job in (
        companion_basket,
        cross_basket,
        product_buyer_class,
        repeat_purchase,
        buyer_lifetime_value,
        post_demand_curve,
        stockout_mix,
        days_of_inventory,
    ):
        expected = run_sql(load_sql_definitions()[job.__name__], data)
        assert_same_rows(cast_decimals_to_double(job.of(study)), expected)
