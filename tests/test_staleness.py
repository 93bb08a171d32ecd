"""Tests for late-arriving order lines: stale campaign detection and recomputation on export."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, when, xxhash64

from dayzero import Study, cli
from dayzero.definitions import load_sql_definitions
from dayzero.impact.kpis import promo_day_totals
from dayzero.plans.export import FULL, MAIN_SECTIONS
from dayzero.plans.refresh import Export, Layout
from dayzero.settings import DEFAULT_SETTINGS
from dayzero.sources.line_mark import LineMark
from tests.compare import assert_row, assert_same_rows, column_by_key, run_sql
from tests.plans import get_file_mtimes
from tests.tables import CAMPAIGN, day, line, timestamp_at, order, sku_row

TOTALS_LAYOUT = Layout({"totals": promo_day_totals})


def line_synced_at_cutoff(*place: int | None, **overrides) -> dict:
    return line(*place, **overrides, synced_at=timestamp_at(70))


def line_synced_after_cutoff(*place: int | None, **overrides) -> dict:
    return line(*place, **overrides, synced_at=timestamp_at(70, microsecond=1))


@pytest.fixture
def export(spark, out):
    settings = replace(DEFAULT_SETTINGS, as_of=day(400))
    return lambda data: Export(Study.open(spark, data, settings), TOTALS_LAYOUT, out)


def test_each_late_line_type_is_counted_within_its_date_window(given, export, out):
    data = given(
        campaign_skus=[sku_row(), sku_row(50, "Calm", on=300)],
        order_lines=[line_synced_at_cutoff(1), line_synced_at_cutoff(2)],
    )
    given(app_orders=[order(1, 7), order(1, 7), order(2, 8, on=-1), order(3, 9)])
    given(
        app_orders=[
            order(11, 7, -60, store_type="mall"),
            order(12, 7, -61),
            order(13, 8, -5),
        ]
    )
    given(app_orders=[order(14, 9, -1)])
    export(data).run()
    assert not any(column_by_key(export(data).staleness(), "is_stale").values())

    product_lines = [
        line_synced_after_cutoff(None, offset) for offset in (-121, -120, 60, 61)
    ] + [line_synced_after_cutoff(3, gmv=7), line_synced_after_cutoff(3, gmv=None)]
    product_lines += [
        line_synced_after_cutoff(4, count_to_gmv=False),
        line_synced_after_cutoff(5, country="PE"),
    ]
    basket_lines = [
        line_synced_after_cutoff(1, 0, 9),
        line_synced_after_cutoff(2, 0, None),
        line_synced_after_cutoff(3, 0, 9),
        line_synced_after_cutoff(1, 1, 9),
        line_synced_after_cutoff(6, 0, 9),
    ]
    history_attrs = {"category": "Tea", "count_to_gmv": False}
    history_lines = [
        line_synced_after_cutoff(order_id, offset, 9, **history_attrs)
        for order_id, offset in [(11, -60), (11, -61), (12, -60), (13, -5)]
    ]
    history_lines += [line_synced_after_cutoff(14, -1, 9, **history_attrs)] * 2 + [
        line_synced_after_cutoff(11, -60, 9),
        line_synced_at_cutoff(11, -60, 9, **history_attrs),
    ]
    given(order_lines=product_lines + basket_lines + history_lines)
    mtimes_before = get_file_mtimes(out)
    staleness_df = export(data).staleness()
    assert_row(
        staleness_df.filter(staleness_df.campaign_id == CAMPAIGN),
        refresh_action="FROZEN",
        product_lines=4,
        basket_lines=3,
        history_lines=3,
        is_stale=True,
        late_gmv=7,
    )
    assert_row(
        staleness_df.filter(staleness_df.campaign_id != CAMPAIGN),
        is_stale=False,
        late_gmv=0,
    )
    assert get_file_mtimes(out) == mtimes_before


def test_all_lines_are_new_without_watermark(given, export):
    data = given(
        campaign_skus=[sku_row()], order_lines=[line_synced_at_cutoff(), line()]
    )
    assert_row(
        export(data).staleness(), refresh_action="NEW", product_lines=2, late_gmv=20
    )


def test_campaign_stays_stale_until_recomputed(given, export, out, capsys):
    data = given(
        campaign_skus=[sku_row(1), sku_row(2, "Other")],
        order_lines=[line_synced_at_cutoff(), line_synced_at_cutoff(None, 0, 2)],
    )
    export(data).run()
    given(order_lines=[line_synced_after_cutoff()], campaign_skus=[sku_row(1, "Added")])
    assert export(data).run().actions == {"FROZEN": 2, "UPDATE": 0, "NEW": 1}

    assert (
        cli.main(["stale", "--data", data, "--out", out, "--as-of", str(day(400))]) == 0
    )
    (stale_campaign,) = map(json.loads, capsys.readouterr().out.splitlines())
    assert (stale_campaign["campaign_id"], stale_campaign["late_gmv"]) == (CAMPAIGN, 10)

    refresh_export = export(data)
    assert refresh_export.run(thaw=True).actions == {"FROZEN": 2, "UPDATE": 1, "NEW": 0}
    assert column_by_key(refresh_export.section("totals"), "gmv")[CAMPAIGN] == 20
    watermarks = {mark.synced_through for mark in refresh_export.store.marks().values()}
    assert watermarks == {line_synced_after_cutoff()["synced_at"]}
    assert export(data).run(thaw=True).processed == 0
    given(order_lines=[line(product_id=2, synced_at=timestamp_at(71))])
    assert export(data).run(thaw=True).processed == 1


def test_lines_with_null_synced_at_are_new_when_row_count_changes(given, export):
    data = given(
        campaign_skus=[sku_row()],
        order_lines=[line(), line(on=3), line_synced_at_cutoff()],
    )
    export(data).run()
    assert_row(export(data).staleness(), is_stale=False)
    assert_row(
        export(given(order_lines=[line(on=3)])).staleness(), product_lines=2, late_gmv=0
    )


@pytest.mark.parametrize(
    "mark", [LineMark(), LineMark(timestamp_at(3, microsecond=5), {day(1): 2})]
)
def test_watermark_round_trips_through_json(mark):
    assert LineMark.from_json(mark.to_json()) == mark


def test_refreshing_stale_campaigns_matches_full_recomputation(spark, samples, out):
    """Omit a few lines from the first export, then add them as late-arriving data."""
    data = str(samples / "sf0.01")
    tables = Study.open(spark, data).tables
    lines_df = tables["order_lines"]
    is_late = xxhash64("order_id", "product_id") % 900 == 0
    synced_at = when(is_late, expr("TIMESTAMP_NTZ'2026-08-01'")).otherwise(
        col("synced_at")
    )
    layout = Layout(
        {job.__name__: job.of for job in MAIN_SECTIONS}, prepare=FULL.prepare
    )
    Export(
        Study(tables.replacing(order_lines=lines_df.filter(~is_late))), layout, out
    ).run()

    updated_tables = tables.replacing(
        order_lines=lines_df.withColumn("synced_at", synced_at)
    )
    export = Export(Study(updated_tables), layout, out)
    frozen_count = export.plan().filter("refresh_action = 'FROZEN'").count()
    assert 0 < export.run(thaw=True).actions["FROZEN"] < frozen_count
    for name in layout.sections:
        assert_same_rows(
            export.section(name), run_sql(load_sql_definitions()[name], data)
        )
