"""Tests for bitmap-based distinct order counts against Python sets and source order lines."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest

from dayzero import Study
from dayzero.definitions import load_sql_definitions
from dayzero.functions.dates import Span
from dayzero.settings import DEFAULT_SETTINGS
from dayzero.stores.order_bitmaps import OrderBitmaps
from dayzero.supply.lost_sales import (
    program_lost_gmv,
    stock_opportunity,
    stockout_mix,
    stockout_mix_from_bitmaps,
)
from tests.compare import assert_row, assert_same_rows, column_by_key, run_sql
from tests.plans import get_file_mtimes, corrupt_files
from tests.tables import day, line, sku_row, stock_snapshot_row, warehouse_version_row

# Positive and negative IDs at bitmap bucket boundaries, plus the int64 limits.
EDGE_IDS = [
    0,
    1,
    -1,
    32_767,
    32_768,
    32_769,
    -32_767,
    -32_768,
    65_536,
    2**63 - 1,
    -(2**63),
]


def test_bitmap_counts_match_set_counts_across_ids_and_date_ranges(spark, given, out):
    rng, span = random.Random(6), Span(-9, -2)
    sales = [
        (
            rng.choice([*EDGE_IDS, *range(100, 130)]),
            rng.randrange(30),
            rng.choice([1, 2, None]),
        )
        for _ in range(400)
    ]
    lines = [
        line(on=offset, warehouse_id=warehouse) | {"order_id": order_id}
        for order_id, offset, warehouse in sales
    ]
    data = given(
        campaign_skus=[sku_row(on=offset) for offset in range(45)], order_lines=lines
    )
    study = Study.open(spark, data)
    bitmaps = OrderBitmaps(spark, out)
    bitmaps.update(study)

    expected = defaultdict(set)
    for order_id, offset, warehouse in sales:
        for promo_offset in range(offset - span.last, offset - span.first + 1):
            expected[day(promo_offset), warehouse].add(order_id)
    counts = bitmaps.orders_per_promo_date(study.campaigns, span).collect()
    assert {(row[0], row[1]): row[2] for row in counts} == {
        k: len(v) for k, v in expected.items()
    }
    range_counts = column_by_key(
        bitmaps.orders_between(day(11), day(18)), "orders", by="warehouse_id"
    )
    assert range_counts == {
        warehouse: len(expected[day(20), warehouse]) for warehouse in (1, 2, None)
    }


def test_weights_use_bitmaps_without_scanning_order_lines(spark, given, out):
    lines = [
        line(1, -1),
        line(1, -2),
        line(2, -180),
        line(3, -181),
        line(1, -1, warehouse_id=2),
    ]
    data = given(
        campaign_skus=[sku_row()], order_lines=[*lines, line(4, -1, count_to_gmv=False)]
    )
    given(
        inventory_snapshots=[stock_snapshot_row(-1, 5)],
        warehouse_versions=[warehouse_version_row()],
    )
    assert_row(stockout_mix_from_bitmaps(spark, data, out), total_weight=3)
    corrupt_files(data, "order_lines.parquet/*.parquet")
    result_df = stockout_mix(spark, data, replace(DEFAULT_SETTINGS, order_bitmaps=out))
    assert_row(result_df, total_weight=3, mix_affected_pct=66.67)


def test_update_rebuilds_only_days_with_changed_sales(spark, given, out):
    def update_bitmaps(**tables) -> list:
        return OrderBitmaps(spark, out).update(Study.open(spark, given(**tables)))

    assert update_bitmaps(order_lines=[line(1, -90), line(2, -1)]) == [
        day(-90),
        day(-1),
    ]
    mtimes_before = get_file_mtimes(out)
    assert (
        update_bitmaps(order_lines=[line(3, -1, count_to_gmv=False)]) == []
        and get_file_mtimes(out) == mtimes_before
    )
    assert update_bitmaps(order_lines=[line(4, -90)]) == [day(-90)]
    assert_row(OrderBitmaps(spark, out).orders_between(day(-90), day(0)), orders=3)


def test_capacity_analyses_using_bitmaps_match_sql_definitions(spark, hostile_dir, out):
    settings = replace(DEFAULT_SETTINGS, order_bitmaps=out)
    with pytest.raises(LookupError):
        stockout_mix(spark, hostile_dir, settings)
    OrderBitmaps(spark, out).update(Study.open(spark, hostile_dir))
    for job in (stock_opportunity, program_lost_gmv):
        expected = run_sql(load_sql_definitions()[job.__name__], hostile_dir)
        assert_same_rows(job(spark, hostile_dir, settings), expected)
