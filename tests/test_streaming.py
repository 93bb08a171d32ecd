"""Streams give the batch result whatever the batches, the arrival order and the restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dayzero.definitions import load_sql_definitions
from dayzero.settings import DEFAULT_SETTINGS
from dayzero.sources.stored_table import MAX_CHANGE_SETS, StoredTable
from dayzero.streaming.budgets import stream_budget_burn
from dayzero.streaming.runner import STATE_SETTINGS, Pace, run_stream, upsert_days
from dayzero.streaming.sales import stream_daily_timeline, stream_promo_day_hourly
from dayzero.streaming.stock import stream_soldout_alerts, stream_warehouse_upsert
from dayzero.streaming.users import stream_user_history
from tests.compare import assert_row, assert_same_rows, run_sql
from tests.hostile import AdversarialDataset
from tests.plans import get_file_mtimes, corrupt_files
from tests.tables import (
    day,
    entry,
    line,
    timestamp_at,
    order,
    sku_row,
    stock_snapshot_row,
    warehouse_version_row,
)

DEFINITIONS = load_sql_definitions()
ONE_FILE_PER_BATCH = Pace(bytes_per_batch=1)
SOURCE_TABLES_BY_STREAM = {
    stream_daily_timeline: ["order_lines"],
    stream_promo_day_hourly: ["order_lines", "app_orders"],
    stream_budget_burn: ["funding_ledger"],
    stream_soldout_alerts: ["inventory_snapshots"],
    stream_user_history: ["app_orders"],
    stream_warehouse_upsert: ["warehouse_versions"],
}


@pytest.mark.parametrize("job", SOURCE_TABLES_BY_STREAM, ids=lambda job: job.__name__)
def test_scattered_deliveries_and_a_crash_change_nothing(
    spark, given, out, monkeypatch, job
):
    tables = AdversarialDataset(seed=2).tables()
    feeds = {name: tables.pop(name) for name in SOURCE_TABLES_BY_STREAM[job]}
    thirds = [
        {name: rows[start::3] for name, rows in feeds.items()} for start in range(3)
    ]
    data = given(**tables, **thirds[0])
    job(spark, data, out)

    given(**thirds[1])
    given(**thirds[2])
    upsert = StoredTable.upsert

    def upsert_and_crash(*arguments):
        upsert(*arguments)
        raise OSError("stopped between the write and the commit")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "upsert", upsert_and_crash)
        job(spark, data, out, pace=ONE_FILE_PER_BATCH)

    result = job(spark, data, out, pace=ONE_FILE_PER_BATCH)
    assert_same_rows(result, run_sql(DEFINITIONS[job.__name__], data))
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_an_alert_is_raised_updated_and_withdrawn(spark, given, out):
    def alerts_after(*snapshots):
        return stream_soldout_alerts(
            spark, given(inventory_snapshots=list(snapshots)), out
        )

    given(campaign_skus=[sku_row()], warehouse_versions=[warehouse_version_row()])
    assert (
        alerts_after(stock_snapshot_row(-1, 5), stock_snapshot_row(0, None)).count()
        == 0
    )
    assert_row(
        alerts_after(stock_snapshot_row(0, 0), stock_snapshot_row(8, 9)),
        closing_stock=0,
        restocked_date=None,
    )
    assert_row(
        alerts_after(stock_snapshot_row(7, 9), stock_snapshot_row(3, 1)),
        restocked_date=day(3),
    )
    assert alerts_after(stock_snapshot_row(0, 2)).count() == 0


def test_a_late_entry_moves_the_moment_of_exhaustion_but_a_reversal_does_not(
    spark, given, out
):
    def makers_after(*entries):
        data = given(funding_ledger=list(entries))
        return stream_budget_burn(spark, data, out).filter("funder = 'MAKER'")

    given(campaign_skus=[sku_row(budget_maker="$100")], order_lines=[line(1)])
    booked = [
        entry(1, 60, timestamp_at(0, 2)),
        entry(1, 40, timestamp_at(0, 3)),
        entry(1, -50, timestamp_at(0, 4)),
    ]
    assert_row(makers_after(*booked), spend=50, exhausted_second=3 * 3600)
    assert_row(
        makers_after(entry(1, 40, timestamp_at(0, 1))),
        burn_pct=90,
        exhausted_second=2 * 3600,
    )


def test_an_entry_that_arrives_before_its_line_is_counted_later(spark, given, out):
    data = given(campaign_skus=[sku_row()], funding_ledger=[entry(1, 60)])
    assert_row(stream_budget_burn(spark, data, out).filter("funder = 'MAKER'"), spend=0)
    given(order_lines=[line(1), line(2)])
    assert_row(
        stream_budget_burn(spark, data, out).filter("funder = 'MAKER'"), spend=60
    )
    given(funding_ledger=[entry(2, 5)])
    assert_row(
        stream_budget_burn(spark, data, out).filter("funder = 'MAKER'"), spend=65
    )


@pytest.mark.parametrize("job", [stream_budget_burn, stream_promo_day_hourly])
def test_a_restart_opens_nothing_that_is_stored_for_an_untouched_day(
    spark, given, out, job
):
    def trade(order_id: int, on: int) -> dict:
        booked = [
            entry(order_id, 7, timestamp_at(on)),
            entry(order_id + 1, 2, timestamp_at(on)),
        ]
        placed = [order(order_id, order_id, on)]
        return {
            "order_lines": [line(order_id, on)],
            "app_orders": placed,
            "funding_ledger": booked,
        }

    given(campaign_skus=[sku_row(budget_maker="9"), sku_row(on=-9)], **trade(1, -9))
    job(spark, given(**trade(5, 0)), out)
    corrupt_files(out, f"*={day(-9)}/*.parquet")
    data = given(**trade(6, 0))
    assert_same_rows(job(spark, data, out), run_sql(DEFINITIONS[job.__name__], data))


def test_a_changed_sheet_is_applied_to_the_stored_entries(spark, given, out):
    data = given(
        campaign_skus=[sku_row()], order_lines=[line(1)], funding_ledger=[entry(1, 60)]
    )
    stream_budget_burn(spark, data, out)
    files = get_file_mtimes(out)
    stream_budget_burn(spark, data, out)
    assert not any(
        file.suffix == ".parquet" for file in get_file_mtimes(out).keys() - files.keys()
    )
    for row in (sku_row(budget_maker="$50"), sku_row(name="Added")):
        result = stream_budget_burn(spark, given(campaign_skus=[row]), out)
        assert_same_rows(result, run_sql(DEFINITIONS["stream_budget_burn"], data))


def test_many_batches_never_rewrite_an_untouched_promo_day(spark, given, out):
    data = given(order_lines=[line(number, on=-9) for number in range(1, 20_001)])
    for number in range(1, MAX_CHANGE_SETS + 3):
        given(order_lines=[line(number)])
    lines = ONE_FILE_PER_BATCH.study(
        spark, data, DEFAULT_SETTINGS, "order_lines"
    ).sales()
    updates = lines.selectExpr("day AS promo_date", "order_id")
    details = StoredTable(spark, f"{out}/details", updates.schema, updates.columns)
    run_stream(
        updates, lambda batch, _: upsert_days(details, batch), out, ONE_FILE_PER_BATCH
    )

    assert (
        details.superseded() and details.read().count() == 20_000 + MAX_CHANGE_SETS + 2
    )
    ever_written = spark.read.parquet(f"{out}/details/*")
    assert ever_written.filter(ever_written.promo_date == day(-9)).count() == 20_000


def test_a_batch_that_changes_nothing_writes_nothing(spark, given, out):
    stream_warehouse_upsert(
        spark, given(warehouse_versions=[warehouse_version_row(1)]), out
    )
    files = sorted(Path(out, "current").rglob("*"))
    data = given(warehouse_versions=[warehouse_version_row(2, is_cedi=True)])
    assert stream_warehouse_upsert(spark, data, out).count() == 1
    assert sorted(Path(out, "current").rglob("*")) == files


def test_lines_that_arrive_while_a_campaign_is_planned_are_there_on_its_day(
    spark, given, out
):
    data = given(campaign_skus=[sku_row()], order_lines=[line(on=-5)])
    assert (
        stream_daily_timeline(
            spark, data, out, replace(DEFAULT_SETTINGS, as_of=day(-1))
        ).count()
        == 0
    )
    timeline = stream_daily_timeline(
        spark, data, out, replace(DEFAULT_SETTINGS, as_of=day(0))
    )
    assert_row(timeline, day_index=-5, gmv=10)


def test_an_open_ended_history_carries_on_and_lets_users_lapse(spark, given, out):
    data = given(app_orders=[order(1, 7)])
    for today, segment in {0: "EXISTING", 31: "REACTIVATED", 121: "NEW"}.items():
        settings = replace(DEFAULT_SETTINGS, as_of=day(today))
        history = stream_user_history(spark, data, out, settings, open_ended=True)
        assert_row(history, orders=1, segment=segment)


def test_a_running_stream_picks_up_new_files_until_it_is_stopped(spark, given, out):
    table = StoredTable(
        spark, f"{out}/current", "warehouse_id BIGINT", key=["warehouse_id"]
    )

    def reaches(warehouses: int) -> bool:
        deadline = time.monotonic() + 120
        while table.read().count() < warehouses and time.monotonic() < deadline:
            time.sleep(0.2)
        return table.read().count() == warehouses

    data = given(warehouse_versions=[warehouse_version_row(1)])
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            stream_warehouse_upsert, spark, data, out, pace=Pace(every="1 second")
        )
        try:
            assert reaches(1)
            given(warehouse_versions=[warehouse_version_row(2)])
            assert reaches(2)
        finally:
            for stream in spark.streams.active:
                stream.processAllAvailable()
                stream.stop()
        assert job.result().count() == 2
