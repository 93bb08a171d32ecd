"""Tests for the physical plan properties that jobs need to run at scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from dayzero import Study, Tables
from dayzero.demand.cannibalization import cannibalization
from dayzero.impact.base import promo_sales_with_buyer
from dayzero.impact.funding import funding_split
from dayzero.impact.kpis import impact_core
from dayzero.jobs import available_jobs
from dayzero.operators import skew
from dayzero.plans.adhoc import adhoc_campaign_sections
from dayzero.plans.dashboard import export_campaign_pages
from dayzero.plans.executive import build_report_rows
from dayzero.settings import DEFAULT_SETTINGS
from tests.compare import assert_row, column_by_key
from tests.plans import (
    LARGE_TABLE_CONF,
    find_first_shuffles,
    get_physical_plan,
    find_first_scan,
)
from tests.tables import day, line, order, sku_row

ANALYSES = {name: job for name, job in available_jobs().items() if hasattr(job, "of")}


@pytest.fixture(autouse=True)
def without_estimated_broadcasts(configure):
    configure(LARGE_TABLE_CONF)


@pytest.fixture
def all_plans(spark, monkeypatch):
    """Return a function that collects the plans of a result and its materialized intermediates."""
    plans = []

    def with_plan_capture(action, get_df):
        def wrapper(instance, *args):
            plans.append(get_physical_plan(get_df(instance)))
            return action(instance, *args)

        return wrapper

    df_cls = type(spark.range(0))
    writer_cls = DataFrameWriter
    monkeypatch.setattr(
        df_cls, "checkpoint", with_plan_capture(df_cls.checkpoint, lambda df: df)
    )
    monkeypatch.setattr(
        writer_cls,
        "parquet",
        with_plan_capture(writer_cls.parquet, lambda writer: writer._df),
    )
    return lambda result_df: "\n".join([*plans, get_physical_plan(result_df)])


@pytest.mark.parametrize("name", ANALYSES)
def test_analyses_avoid_cross_joins_global_windows_and_python_udfs(
    spark, samples, all_plans, name
):
    plan = all_plans(ANALYSES[name](spark, str(samples / "sf0.001")))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert not re.search(r"windowspecdefinition\((specified|[^,]* (ASC|DESC) )", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, given):
    data = given(campaign_skus=[sku_row()])
    lines_scan = find_first_scan(cannibalization(spark, data), "order_lines")
    assert "GreaterThanOrEqual(created_date,2026-02-10)" in lines_scan
    assert "LessThanOrEqual(created_date,2026-03-16)" in lines_scan
    assert "EqualTo(country,MX)" in lines_scan
    assert not re.search("product_name|order_id|disc_makers", lines_scan)
    assert "GreaterThanOrEqual(created_at," in find_first_scan(
        impact_core(spark, data), "app_orders"
    )
    assert "LessThanOrEqual(discount_at," in find_first_scan(
        funding_split(spark, data), "funding_ledger"
    )


def test_date_partitioned_table_uses_partition_pruning(spark, given, tmp_path):
    tables = Tables(
        spark, given(campaign_skus=[sku_row()], order_lines=[line(), line(on=9)])
    )
    data_dir = tmp_path / "partitioned"
    tables["order_lines"].write.partitionBy("created_date").parquet(
        f"{data_dir}/order_lines.parquet"
    )
    tables["campaign_skus"].write.parquet(f"{data_dir}/campaign_skus.parquet")
    result_df = cannibalization(spark, str(data_dir))
    assert re.search(
        r"PartitionFilters: \[[^]]*<= 2026-03-16",
        find_first_scan(result_df, "order_lines"),
    )
    assert_row(result_df, promo_gmv=10)


def test_lines_of_many_skewed_orders_are_spread_across_partitions(
    spark, given, configure, monkeypatch
):
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    hot_keys = range(1, 131)
    lines = [
        line(order_id, gmv=amount) for order_id in hot_keys for amount in range(60)
    ]
    orders = [order(order_id, order_id) for order_id in hot_keys] * 2
    data = given(
        campaign_skus=[sku_row()], app_orders=orders, order_lines=[*lines, line(999)]
    )
    partition_counts = (
        promo_sales_with_buyer(Study.open(spark, data))
        .selectExpr("user_id", "spark_partition_id() AS task")
        .groupBy("user_id", "task")
        .count()
        .groupBy("user_id")
    )
    total_counts = column_by_key(
        partition_counts.sum("count"), "sum(count)", by="user_id"
    )
    assert total_counts == dict.fromkeys(hot_keys, 60) | {None: 1}
    assert (
        max(
            column_by_key(
                partition_counts.max("count"), "max(count)", by="user_id"
            ).values()
        )
        <= 20
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_timeline",
        "companion_product_affinity",
        "product_buyer_class_all_time",
        "seasonal_baseline_fit",
        "planned_stock_readiness",
        "stock_detail",
        "live_stock",
    ],
)
def test_large_campaign_list_does_not_shuffle_raw_facts_by_product_alone(
    spark, given, all_plans, name
):
    skus = [
        sku_row(product_id, on=offset) for product_id in range(4) for offset in (0, 200)
    ]
    data = given(campaign_skus=skus, order_lines=[line(1), line(1, product_id=9)])
    plan = all_plans(
        ANALYSES[name](spark, data, replace(DEFAULT_SETTINGS, max_lookup_rows=3))
    )
    shuffles = find_first_shuffles(
        plan, "(?:order_lines|stock_lots|inventory_snapshots)"
    )
    assert shuffles
    for subplan in shuffles:
        product_shuffle = re.match(
            r"Exchange hashpartitioning\(product_id#\w+, \d+\)", subplan
        )
        assert not product_shuffle or "Aggregate" in subplan


@pytest.mark.parametrize(
    "name, table, sign",
    [
        ("cross_basket", "order_lines", "2026-01-09"),
        ("cross_basket", "app_orders", "2026-01-09"),
        ("new_user_return_30d", "app_orders", "user_id"),
        ("retention_by_segment", "app_orders", "store_type"),
    ],
)
def test_history_is_filtered_by_broadcast_semi_join_before_shuffle(
    spark, given, all_plans, name, table, sign
):
    plan = all_plans(ANALYSES[name](spark, given(campaign_skus=[sku_row()])))
    history_shuffles = [
        subplan for subplan in find_first_shuffles(plan, table) if sign in subplan
    ]
    assert history_shuffles and all(
        re.search("BroadcastHashJoin.*LeftSemi", subplan)
        for subplan in history_shuffles
    )


def test_executive_report_scans_order_lines_three_times(spark, given, all_plans):
    plan = all_plans(
        build_report_rows(Study.open(spark, given(campaign_skus=[sku_row()])))
    )
    assert len(re.findall(r"FileScan.*order_lines\.parquet", plan)) == 3


def test_adhoc_sections_share_order_scans(spark, given, all_plans):
    request = {"request_id": 1, "product_ids": [1], "date_text": str(day(0))}
    data = given(
        analysis_requests=[request], order_lines=[line(1)], app_orders=[order(1, 7)]
    )
    plan = all_plans(adhoc_campaign_sections(spark, data))
    assert len(re.findall(r"FileScan.*app_orders\.parquet", plan)) == 4


def test_pages_compute_warehouse_order_counts_once(spark, given, all_plans):
    data = given(
        campaign_skus=[sku_row()],
        order_lines=[line(on=offset) for offset in (-40, -1, 0)],
    )
    plan = all_plans(export_campaign_pages(spark, data))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(warehouse_id#\w+, order_id", plan))
        == 1
    )


def test_pages_share_snapshot_and_order_line_scans(spark, given, all_plans):
    data = given(
        campaign_skus=[sku_row()], order_lines=[line(1)], app_orders=[order(1, 7)]
    )
    plan = all_plans(export_campaign_pages(spark, data))
    assert len(re.findall(r"FileScan.*inventory_snapshots\.parquet", plan)) == 1
    # Deduplicate the matches because the hot-key scan appears in the plan once per use.
    assert len(set(re.findall(r"order_lines\.parquet.*(PushedFilters.*)", plan))) == 9
