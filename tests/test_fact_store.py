"""Tests for fact store parity with raw tables, incremental loads and shuffle-free bucketed joins."""

import json
import re
from dataclasses import replace
from pathlib import Path

import pytest

from dayzero import Study, Tables, cli
from dayzero.audits.order_links import order_link_audit
from dayzero.definitions import load_sql_definitions
from dayzero.demand.aftermath import post_demand_curve
from dayzero.estimates.audience import approx_warehouse_audience
from dayzero.impact.kpis import impact_core
from dayzero.jobs import available_jobs
from dayzero.operators import skew
from dayzero.settings import DEFAULT_SETTINGS
from dayzero.sources.folders import Folder
from dayzero.sources.workspace import run_scope
from dayzero.stores import facts
from dayzero.stores.facts import FactStore
from dayzero.stores.loading import fact_store_load
from tests.compare import assert_row, assert_same_rows, run_sql, approx_values_by_key
from tests.plans import (
    LARGE_TABLE_CONF,
    get_file_mtimes,
    find_first_shuffles,
    get_physical_plan,
    find_first_scan,
)
from tests.tables import day, line, timestamp_at, order, sku_row, warehouse_version_row

DEFINITIONS = load_sql_definitions()
ORDER_ID_SHUFFLE_PATTERN = r"Exchange hashpartitioning\([^)]*order_id"


@pytest.fixture
def load(spark, out):
    return lambda data_dir, **options: FactStore(spark, out).load(
        Tables(spark, data_dir), **options
    )


@pytest.fixture
def on_store(out):
    return replace(DEFAULT_SETTINGS, fact_store=out)


@pytest.fixture(scope="module")
def hostile_store(spark, hostile_dir, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("facts") / "it's here")
    FactStore(spark, path).load(Tables(spark, hostile_dir))
    return path


def test_store_preserves_market_rows_and_deduplicates_orders(
    spark, hostile_dir, hostile_store
):
    raw_tables = Tables(spark, hostile_dir)
    store = FactStore(spark, hostile_store)
    assert_same_rows(store.lines(), raw_tables["order_lines"].filter("country = 'MX'"))
    orders = raw_tables["app_orders"].filter("country = 'MX'")
    assert orders.count() > orders.distinct().count()
    assert_same_rows(store.orders().drop("created_date"), orders.distinct())


@pytest.mark.parametrize(
    "name", ["export_full", "order_link_audit", "buyer_segments_since"]
)
def test_jobs_reading_from_store_match_sql_definitions(
    spark, hostile_dir, hostile_store, name
):
    settings = replace(DEFAULT_SETTINGS, fact_store=hostile_store)
    result = available_jobs()[name](spark, hostile_dir, settings=settings)
    assert_same_rows(result, run_sql(DEFINITIONS[name], hostile_dir))


def test_daily_totals_match_expected_values(spark, given):
    lines = [
        line(1, disc_makers=2),
        line(1, disc_makers=2),
        line(2, gmv=5),
        line(3, gmv=None),
    ]
    lines += [line(4, count_to_gmv=False), line(5, gmv=1), line(1, country="PE")]
    orders = [
        order(1, 7, on=-1),
        order(1, 7, on=-1),
        order(2, 8, store_type="mall"),
        order(4, 9),
    ]
    data_dir = given(order_lines=lines, app_orders=orders)
    assert approx_values_by_key(fact_store_load(spark, data_dir), "fact_date") == {
        day(-1): [0, 0, 0, 0, 0, 0, 0, 0, 1, 1],
        day(0): [6, 5, 26, 5, 4, 25, 20, 2, 2, 1],
    }


def test_lines_join_orders_without_shuffle(spark, given, load, on_store, configure):
    configure(LARGE_TABLE_CONF)
    data_dir = given(
        campaign_skus=[sku_row(on=5)], order_lines=[line(1)], app_orders=[order(1, 7)]
    )
    load(data_dir)
    study = Study.open(spark, data_dir, on_store)
    joined = study.sales().join(study.orders(), "order_id")
    assert "Exchange" not in get_physical_plan(
        joined
    ) and "SortMergeJoin" in get_physical_plan(joined)
    assert_row(joined, user_id=7)
    for job in (
        approx_warehouse_audience,
        order_link_audit,
        impact_core,
        post_demand_curve,
    ):
        assert re.search(
            ORDER_ID_SHUFFLE_PATTERN, get_physical_plan(job(spark, data_dir))
        )
        assert not re.search(
            ORDER_ID_SHUFFLE_PATTERN, get_physical_plan(job(spark, data_dir, on_store))
        )


def test_buckets_exceeding_row_limit_are_repartitioned(
    spark, given, configure, monkeypatch, out
):
    configure(LARGE_TABLE_CONF)
    monkeypatch.setattr(facts, "ROWS_PER_BUCKET", 50, raising=False)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20, raising=False)
    lines = [line(n, n % 3, count_to_gmv=n % 5 > 0) for n in range(1, 241)]
    orders = [order(n, n % 50 or None, n % 2) for n in range(141, 261)] * 2
    data_dir = given(order_lines=lines, app_orders=orders)
    result = fact_store_load(spark, data_dir, out)
    plan = get_physical_plan(result)
    assert "Bucketed: true" not in plan
    assert set(
        re.findall(r"hashpartitioning\([^)]*(?:order|user)_id#\w+, (\d+)", plan)
    ) == {"12"}
    assert_same_rows(result, run_sql(DEFINITIONS["fact_store_load"], data_dir))

    audit = order_link_audit(spark, data_dir, replace(DEFAULT_SETTINGS, fact_store=out))
    assert "Bucketed: true" not in get_physical_plan(audit)
    assert_same_rows(audit, run_sql(DEFINITIONS["order_link_audit"], data_dir))


def test_reads_prune_date_partitions(spark, given, load, on_store, configure, out):
    configure(LARGE_TABLE_CONF)
    rows = {"order_lines": [line(n, n) for n in (1, 2, 3)]}
    data_dir = given(
        campaign_skus=[sku_row(on=2)],
        app_orders=[order(n, 7, n) for n in (1, 2, 3)],
        **rows,
    )
    load(data_dir)
    store = FactStore(spark, out)
    for rows in (store.lines(day(2), day(9)), store.orders(day(2))):
        partition_dates = {Path(file).parent.name[-10:] for file in rows.inputFiles()}
        assert partition_dates == {str(day(2)), str(day(3))}
    result = impact_core(spark, data_dir, on_store)
    for table in ("dayzero_order_lines", "dayzero_orders"):
        assert re.search(
            rf"PartitionFilters: \[[^]]*<= {day(2)}", find_first_scan(result, table)
        )
    assert_row(result, gmv=10, buyers=1)


def test_skewed_order_is_split_across_files_and_joins_correctly(
    spark, given, on_store, configure, monkeypatch, out
):
    configure(
        LARGE_TABLE_CONF | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    )
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    for _ in range(4):
        given(order_lines=[line(1, gmv=amount) for amount in range(300)] + [line(2)])
    data_dir = given(
        campaign_skus=[sku_row(on=5)], app_orders=[order(1, 7), order(2, 8)]
    )
    given(warehouse_versions=[warehouse_version_row()])
    expected = run_sql(DEFINITIONS["fact_store_load"], data_dir)
    assert_same_rows(fact_store_load(spark, data_dir, out), expected)

    lines_by_file = (
        FactStore(spark, out)
        .lines()
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
    )
    assert max(row["count"] for row in lines_by_file.count().collect()) <= 600
    audience = approx_warehouse_audience(spark, data_dir, on_store)
    shuffles = find_first_shuffles(get_physical_plan(audience), "dayzero_order")
    assert not any(
        re.match(ORDER_ID_SHUFFLE_PATTERN, shuffle_plan) for shuffle_plan in shuffles
    )
    assert_row(audience, orders_180d=2, users_180d=2)
    assert_row(order_link_audit(spark, data_dir, on_store), linked=2, lines=1_204)


def test_incremental_load_writes_only_changed_partitions(spark, given, load, out):
    data_dir = given(
        order_lines=[line(n, n) for n in (1, 2, 3)], app_orders=[order(1, 7, 1)]
    )
    assert load(data_dir).line_days == [day(1), day(2), day(3)]
    mtimes_before = get_file_mtimes(out)
    assert load(data_dir) == facts.LoadResult([], [], facts.MIN_BUCKETS)
    assert get_file_mtimes(out) == mtimes_before

    raw_tables = Tables(
        spark, given(order_lines=[line(1, 1)], app_orders=[order(5, 8, -700)])
    )
    corrected_tables = raw_tables.replacing(
        order_lines=raw_tables["order_lines"].filter("order_id != 3")
    )
    store = FactStore(spark, out)
    assert store.load(corrected_tables) == facts.LoadResult(
        [day(1), day(3)], [day(-700)], 2
    )
    assert get_file_mtimes(out).items() > mtimes_before.items()
    assert_same_rows(
        store.attach(raw_tables)["order_lines"], corrected_tables["order_lines"]
    )
    assert (store.orders().count(), store.superseded()) == (2, [])


def test_load_skips_partitions_before_since_date(spark, given, load, out):
    load(given(order_lines=[line(on=1), line(on=5)]))
    assert load(
        given(order_lines=[line(on=1), line(on=5)]), since=day(2)
    ).line_days == [day(5)]
    assert FactStore(spark, out).lines().count() == 3


def test_bucket_count_is_sized_by_largest_partition_and_can_be_overridden(
    spark, given, load, monkeypatch, out
):
    monkeypatch.setattr(facts, "ROWS_PER_FILE", 10)
    data_dir = given(order_lines=[line(n) for n in range(1, 60)] + [line(1, on=1)])
    given(app_orders=[order(n, n) for n in range(1, 60)])
    assert load(data_dir).buckets == 8
    assert load(given(order_lines=[line(1, on=2)] * 200)).buckets == 8
    assert len(load(data_dir, buckets=3, since=day(2)).line_days) == 3
    store = FactStore(spark, out)
    study = Study(store.attach(Tables(spark)))
    assert study.sales().hint("merge").join(study.orders(), "order_id").count() == 260
    assert {path[-8:] for path in store.superseded()} == {"00000001", "00000002"}


def test_failed_load_leaves_tables_unchanged(spark, given, load, monkeypatch, out):
    load(given(order_lines=[line(1)], app_orders=[order(1, 7)]))
    data_dir = given(order_lines=[line(2)], app_orders=[order(2, 7)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "rename", lambda *_: 1 // 0)
        load(data_dir)
    assert (
        FactStore(spark, out).lines().count(),
        FactStore(spark, out).orders().count(),
    ) == (1, 1)
    load(data_dir)
    assert (
        FactStore(spark, out).lines().count(),
        FactStore(spark, out).orders().count(),
    ) == (2, 2)


def test_uninitialized_store_and_market_mismatch_are_rejected(
    spark, given, on_store, out
):
    data_dir = given(campaign_skus=[sku_row()])
    with pytest.raises(LookupError):
        impact_core(spark, data_dir, on_store)
    assert fact_store_load(spark, data_dir, out).count() == 0
    assert_row(impact_core(spark, data_dir, on_store), gmv=0)
    with pytest.raises(ValueError, match="MX"):
        impact_core(spark, data_dir, replace(on_store, country="PE"))


def test_cli_loads_and_reads_store_without_leaking_catalog_entries(
    spark, given, out, capsys
):
    data_dir = given(
        campaign_skus=[sku_row()],
        order_lines=[line(gmv=4321, synced_at=timestamp_at(0))],
    )
    initial_table_count = spark.sql("SHOW TABLES").count()
    assert cli.main(["load", "--data", data_dir, "--out", out]) == 0
    assert json.loads(capsys.readouterr().out)["line_days"] == [str(day(0))]
    given(order_lines=[line()])
    options = ["--data", data_dir, "--fact-store", out, "--as-of", "2026-06-30"]
    assert cli.main(["run", "impact_core", *options]) == 0
    assert "4321.0" in capsys.readouterr().out
    assert cli.main(["measure", "--products", "1", "--day", str(day(0)), *options]) == 0
    assert json.loads(capsys.readouterr().out)["gmv"] == 4321
    with run_scope():
        assert FactStore(spark, out).attach(Tables(spark))["order_lines"].count() == 1
    assert spark.sql("SHOW TABLES").count() == initial_table_count
