"""Compare approximate aggregations with exact results."""

import math

import pytest

from dayzero.definitions import load_sql_definitions
from dayzero.estimates.audience import approx_warehouse_audience
from dayzero.estimates.baskets import QUANTILES, approx_basket_quantiles
from dayzero.estimates.reach import approx_program_reach, reach
from dayzero.sources.stored_table import StoredTable
from tests.compare import assert_row, assert_same_rows, rows_by_key, run_sql
from tests.plans import LARGE_TABLE_CONF, find_first_shuffles, get_physical_plan
from tests.tables import line, order, sku_row, warehouse_version_row

DEFINITIONS = load_sql_definitions()


@pytest.fixture(params=["largest", "hostile"])
def data(request, samples, hostile_dir) -> str:
    """Return the path to a sample large enough to make sketches inexact, or to adversarial data."""
    return str(samples / "sf0.1") if request.param == "largest" else hostile_dir


def assert_close(estimated: dict, exact: dict, approx_columns: set[str]) -> None:
    assert estimated.keys() == exact.keys()
    for key, exact_row in exact.items():
        for column, value in exact_row.items():
            expected = (
                pytest.approx(value, rel=0.05, abs=1)
                if column in approx_columns
                else value
            )
            assert estimated[key][column] == expected, (key, column)


def test_reach_is_within_five_percent(spark, data):
    exact = rows_by_key(
        run_sql(DEFINITIONS["exact_program_reach"], data), "level", "label"
    )
    assert_close(
        rows_by_key(approx_program_reach(spark, data), "level", "label"),
        exact,
        {"reach"},
    )


def test_stored_sketches_estimate_reach_for_campaign_subset(spark, given, out):
    data_dir = given(
        campaign_skus=[sku_row(on=offset) for offset in (0, 1, 2)],
        order_lines=[line(1), line(2, 1), line(3, 1), line(4, 2)],
        app_orders=[order(1, 7), order(2, 7, 1), order(3, 8, 1), order(4, 9, 2)],
    )
    approx_program_reach(spark, data_dir, out)
    sketches = StoredTable.latest(spark, f"{out}/buyer_sketches")
    assert_row(
        reach(sketches.filter("promo_date < DATE'2026-03-12'")), campaigns=2, reach=2
    )


def test_audience_is_within_five_percent(spark, data):
    key_columns = ("campaign_id", "warehouse_id")
    exact = rows_by_key(
        run_sql(DEFINITIONS["exact_warehouse_audience"], data), *key_columns
    )
    estimated = rows_by_key(approx_warehouse_audience(spark, data), *key_columns)
    assert_close(estimated, exact, {"orders_180d", "users_180d"})


def test_audience_filters_out_orders_without_sales_before_shuffle(
    spark, given, configure
):
    configure(LARGE_TABLE_CONF)
    data_dir = given(
        campaign_skus=[sku_row(on=5)],
        warehouse_versions=[warehouse_version_row()],
        order_lines=[line(1), line(2), line(3)],
        app_orders=[order(1, 7, -900), order(1, 7, -900), order(2, None), order(4, 8)],
    )
    audience = approx_warehouse_audience(spark, data_dir)
    (shuffle_plan,) = find_first_shuffles(get_physical_plan(audience), "app_orders")
    assert "LeftSemi" in shuffle_plan
    assert_row(audience, orders_180d=3, users_180d=1)


def test_audience_windows_are_correct_at_every_block_offset(spark, given):
    sale_days = [-400, *range(-365, -170), *range(-150, 0, 7)]
    data_dir = given(
        campaign_skus=[sku_row(on=-offset) for offset in range(185)],
        warehouse_versions=[warehouse_version_row()],
        order_lines=[line(on=offset) for offset in sale_days],
    )
    exact = run_sql(DEFINITIONS["exact_warehouse_audience"], data_dir)
    assert_same_rows(approx_warehouse_audience(spark, data_dir), exact)


def test_quantile_rank_error_is_within_one_percent(spark, data):
    key_columns = ("campaign_id", "period")
    exact = rows_by_key(
        run_sql(DEFINITIONS["sorted_basket_values"], data), *key_columns
    )
    estimated = rows_by_key(approx_basket_quantiles(spark, data), *key_columns)
    assert estimated.keys() == exact.keys()
    for group, row in estimated.items():
        values = exact[group]["amounts"]
        assert row["baskets"] == len(values)
        for column, q in QUANTILES.items():
            min_rank = max(math.floor((q - 0.01) * len(values)), 1)
            max_rank = min(math.ceil((q + 0.01) * len(values)), len(values))
            assert (
                values[min_rank - 1] - 1e-9
                <= row[column]
                <= values[max_rank - 1] + 1e-9
            )
