"""Tests that the activity index loads incrementally by day and matches a full scan of orders."""

from dataclasses import replace

import pytest

from dayzero import Study, Tables
from dayzero.customers.segments import buyer_segments_since
from dayzero.customers.user_base import segments_as_of, user_activity_index, user_base
from dayzero.definitions import load_sql_definitions
from dayzero.impact.base import buyers
from dayzero.jobs import available_jobs
from dayzero.settings import DEFAULT_SETTINGS
from dayzero.stores.activity import ActivityIndex
from dayzero.stores.facts import FactStore
from tests.compare import assert_row, assert_same_rows, run_sql, approx_values_by_key
from tests.plans import get_file_mtimes, corrupt_files
from tests.tables import day, line, order, sku_row

DEFINITIONS = load_sql_definitions()
SHORT_HISTORY_SETTINGS = replace(DEFAULT_SETTINGS, history_start=day(0), as_of=day(70))


@pytest.fixture(scope="module")
def hostile_index(spark, hostile_dir, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("activity"))
    ActivityIndex(spark, path).catch_up(
        Study.open(spark, hostile_dir), DEFAULT_SETTINGS.as_of
    )
    return path


def test_index_lookup_matches_full_history_segments(spark, hostile_dir, hostile_index):
    buyers_df = buyers(Study.open(spark, hostile_dir))
    result = segments_as_of(
        ActivityIndex(spark, hostile_index), buyers_df, "promo_date"
    )
    expected = run_sql(DEFINITIONS["buyer_segments_since"], hostile_dir)
    assert_same_rows(result.drop("promo_date"), expected)


@pytest.mark.parametrize(
    "name", ["buyer_segments_since", "impact_user_mix", "retention_summary"]
)
def test_analyses_fall_back_to_orders_for_unindexed_days(
    spark, hostile_dir, hostile_index, name
):
    settings = replace(DEFAULT_SETTINGS, activity_index=hostile_index)
    result = available_jobs()[name](spark, hostile_dir, settings)
    assert_same_rows(result, run_sql(DEFINITIONS[name], hostile_dir))


def test_users_lapse_after_thirty_days_and_reactivate(spark, given):
    orders = [order(None, 1, n) for n in (0, 0, 30, 61)] + [
        order(None, 2, n) for n in (-1, 30)
    ]
    orders += [
        order(None, None, 5),
        order(None, 3, 5, store_type="mall"),
        order(None, 4, 71),
    ]
    data_dir = given(app_orders=orders)
    counts_by_date = approx_values_by_key(
        user_activity_index(spark, data_dir, settings=SHORT_HISTORY_SETTINGS),
        "as_of_date",
    )
    assert len(counts_by_date) == 71
    assert [counts_by_date[day(n)] for n in (0, 1, 30, 31, 60, 61, 62)] == [
        [0, 0, 1, 0, 0],
        [1, 0, 0, 0, 0],
        [1, 0, 1, 1, 0],
        [2, 0, 0, 0, 0],
        [2, 0, 0, 0, 0],
        [0, 2, 0, 0, 1],
        [1, 1, 0, 0, 0],
    ]


def test_adding_and_querying_a_day_skips_other_order_partitions(
    spark, given, tmp_path, out
):
    data_dir = given(
        app_orders=[order(1, 7, 0), order(2, 7, 1), order(3, 7, 2), order(4, 8, 2)]
    )
    given(campaign_skus=[sku_row(on=2)], order_lines=[line(3, 2)])
    settings = replace(SHORT_HISTORY_SETTINGS, fact_store=str(tmp_path / "facts"))
    FactStore(spark, settings.fact_store).load(Tables(spark, data_dir))
    study = Study.open(spark, data_dir, settings)
    index = ActivityIndex(spark, out, SHORT_HISTORY_SETTINGS)
    index.catch_up(study, day(1))
    mtimes_before = get_file_mtimes(out)
    for offset in (0, 1):
        corrupt_files(settings.fact_store, f"*={day(offset)}/*.parquet")

    for _ in range(2):
        index.add_day(study, day(2))
    assert get_file_mtimes(out).items() > mtimes_before.items()
    assert ActivityIndex(spark, out, SHORT_HISTORY_SETTINGS).active_days().count() == 4
    result = buyer_segments_since(
        spark, data_dir, replace(settings, activity_index=out)
    )
    assert_row(
        result, first_order_date=day(0), last_before_date=day(1), segment="EXISTING"
    )


def test_incremental_run_includes_late_orders_and_matches_full_rebuild(
    spark, given, out
):
    data_dir = given(
        app_orders=[order(None, 1, 3), order(None, 2, 9), order(None, 3, 12)]
    )
    user_activity_index(
        spark, data_dir, out, replace(SHORT_HISTORY_SETTINGS, as_of=day(10))
    )
    given(app_orders=[order(None, 4, 8), order(None, 1, 10)])
    rebuilt = user_activity_index(spark, data_dir, settings=SHORT_HISTORY_SETTINGS)
    assert_same_rows(
        user_activity_index(spark, data_dir, out, SHORT_HISTORY_SETTINGS), rebuilt
    )


def test_lookup_preserves_rows_and_uses_per_row_as_of_date(spark, given, out):
    index = ActivityIndex(spark, out, SHORT_HISTORY_SETTINGS)
    index.catch_up(Study.open(spark, given(app_orders=[order(None, 1, 5)])), day(40))
    lookup_rows = [
        (1, day(4)),
        (1, day(5)),
        (1, day(35)),
        (1, day(36)),
        (1, day(36)),
        (None, day(9)),
    ]
    result = segments_as_of(
        index, spark.createDataFrame(lookup_rows, "user_id BIGINT, as_of_date DATE")
    )
    assert sorted(tuple(row)[1:] for row in result.collect()) == [
        (day(4), None, None, "NEW"),
        (day(5), day(5), None, "NEW"),
        (day(9), None, None, "NEW"),
        (day(35), day(5), day(5), "EXISTING"),
        *[(day(36), day(5), day(5), "REACTIVATED")] * 2,
    ]


def test_rejects_dates_after_index_gap_and_mismatched_channel(spark, given, out):
    study = Study.open(spark, given(), SHORT_HISTORY_SETTINGS)
    index = ActivityIndex(spark, out, SHORT_HISTORY_SETTINGS)
    index.add_days(study, [day(0), day(1), day(3)])
    assert user_base(index, day(1)).count() == 2
    with pytest.raises(LookupError, match=str(day(1))):
        user_base(index, day(3))
    with pytest.raises(ValueError, match="express"):
        ActivityIndex(spark, out, replace(SHORT_HISTORY_SETTINGS, channel="mall"))
