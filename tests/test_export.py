"""Tests for result store publishing, incremental refresh and failure recovery."""

import json
from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path

import pytest

from dayzero import Study
from dayzero.definitions import load_sql_definitions
from dayzero.demand.timeline import daily_timeline
from dayzero.impact.kpis import promo_day_totals
from dayzero.plans.dashboard import DASHBOARD, publish_dashboard
from dayzero.plans.export import HEADLINES
from dayzero.plans.pages import PANELS
from dayzero.plans.refresh import Export, ExportFailed, Layout, LayoutMismatch
from dayzero.plans.store import ResultStore
from dayzero.program.verdict import program_verdict_text
from dayzero.settings import DEFAULT_SETTINGS
from dayzero.sources.sheet_csv import UnusableSheet
from tests.compare import (
    assert_row,
    assert_same_rows,
    column_by_key,
    rows_by_key,
    get_single_row,
    run_sql,
)
from tests.hostile import AdversarialDataset
from tests.plans import get_file_mtimes
from tests.tables import day, deliver, line, sku_row

DEFINITIONS = load_sql_definitions()
SMALL_LAYOUT = Layout(
    sections={"totals": promo_day_totals, "timeline": daily_timeline.of},
    tables={
        "program": lambda export: export.section("totals").selectExpr("sum(gmv) AS gmv")
    },
)


@pytest.fixture(scope="module")
def full(spark, hostile_dir, tmp_path_factory) -> Export:
    """Run a full export in two batches, so each half of the campaigns is computed in isolation."""
    store_dir = str(tmp_path_factory.mktemp("store"))
    export = Export(Study.open(spark, hostile_dir), DASHBOARD, store_dir)
    export.run(wave_starts=[day(-40)])
    return export


@pytest.fixture(scope="module")
def past_dir(spark, tmp_path_factory) -> str:
    """Write the adversarial dataset without future campaigns, which the result store excludes."""
    tables = AdversarialDataset(seed=1).tables()
    as_of = DEFAULT_SETTINGS.as_of
    past_skus = [
        row for row in tables["campaign_skus"] if (row["promo_date"] or as_of) <= as_of
    ]
    return deliver(
        tmp_path_factory.mktemp("past"), **tables | {"campaign_skus": past_skus}
    )


@pytest.fixture
def export_on(spark, out):
    def build_export(
        data_dir: str,
        as_of_offset: int,
        layout: Layout = SMALL_LAYOUT,
        **table_overrides,
    ) -> Export:
        study = Study.open(
            spark, data_dir, replace(DEFAULT_SETTINGS, as_of=day(as_of_offset))
        )
        return Export(
            Study(study.tables.replacing(**table_overrides), study.settings),
            layout,
            out,
        )

    return build_export


def index_by_campaign_name(result, column: str) -> dict:
    return {
        campaign_id.split("_")[0]: value
        for campaign_id, value in column_by_key(result, column).items()
    }


@pytest.mark.parametrize(
    "name", [name for name in DASHBOARD.sections if name in DEFINITIONS]
)
def test_stored_sections_match_sql_definitions(spark, full, past_dir, name):
    stored = ResultStore(spark, full.store.path).section(name)
    assert_same_rows(stored, run_sql(DEFINITIONS[name], past_dir))


@pytest.mark.parametrize(
    "name", sorted({*DASHBOARD.tables} - {"program_verdict", "page_index"})
)
def test_stored_totals_match_raw_table_totals(full, past_dir, name):
    assert_same_rows(full.store.table(name), run_sql(DEFINITIONS[name], past_dir))


def test_dashboard_is_published_as_single_json_object(full, hostile_dir):
    path = publish_dashboard(full, datetime(2026, 7, 1, 6, tzinfo=timezone.utc))
    dashboard = json.loads(Path(path).read_text(encoding="utf-8"))
    impact = rows_by_key(
        run_sql(DEFINITIONS["impact_kpis"], hostile_dir), "campaign_id"
    )

    assert (dashboard["generated_at"], dashboard["as_of"]) == (
        "2026-07-01T06:00:00+00:00",
        "2026-06-30",
    )
    sorted_ids = sorted(
        impact, key=lambda campaign_id: (campaign_id[-10:], campaign_id)
    )
    for campaigns in (
        dashboard["campaigns"],
        dashboard["campaign_data"],
        dashboard["executive"]["campaigns"],
    ):
        assert [campaign["campaign_id"] for campaign in campaigns] == sorted_ids
    for campaign in dashboard["campaign_data"]:
        assert list(campaign) == ["campaign_id", "promo_date", *PANELS]
        metrics = {"campaign_id": campaign["campaign_id"]} | campaign["impact"]
        assert metrics == pytest.approx(impact[campaign["campaign_id"]])
        days = [row["day_index"] for row in campaign["cannibalization"]["days"]]
        assert days == sorted(days)
    for name in ("program_kpis", "program_user_metrics"):
        totals = get_single_row(run_sql(DEFINITIONS[name], hostile_dir))
        assert dashboard["executive"][name] == pytest.approx(totals)


def test_stored_verdict_matches_raw_table_verdict(spark, full, past_dir):
    expected = program_verdict_text(spark, past_dir).drop("prompt")
    assert_same_rows(full.store.table("program_verdict"), expected)


def test_page_index_maps_each_campaign_to_its_own_file(full):
    files = column_by_key(full.store.table("page_index"), "page_file")
    assert len(files) == full.store.campaigns.count()
    for campaign_id, file in files.items():
        assert (
            json.loads(Path(full.store.path, file).read_bytes())["campaign_id"]
            == campaign_id
        )


def test_refresh_does_not_rewrite_frozen_campaign_pages(given, export_on, out):
    paged_layout = replace(
        SMALL_LAYOUT, pages=lambda get_section: get_section("totals")
    )
    sku_rows = [
        sku_row(1, "Old", 0),
        sku_row(1, "Young", 50),
        sku_row(1, "Gone" * 90, 0),
    ]
    data_dir = given(campaign_skus=sku_rows, order_lines=[line(on=0), line(on=50)])
    initial_export = export_on(data_dir, 60, paged_layout)
    initial_export.run()
    old_files = index_by_campaign_name(initial_export.store.pages(), "page_file")
    mtimes_before = get_file_mtimes(out)

    given(order_lines=[line(on=0), line(on=50)])
    filtered_skus = initial_export.study.tables["campaign_skus"].filter(
        "length(campaign_name) < 9"
    )
    export = export_on(data_dir, 100, paged_layout, campaign_skus=filtered_skus)
    export.run()
    files = index_by_campaign_name(export.store.pages(), "page_file")
    published_gmv = {
        name: json.loads(Path(out, file).read_bytes())["gmv"]
        for name, file in files.items()
    }
    assert (
        published_gmv == {"Old": 10, "Young": 20} and files["Old"] == old_files["Old"]
    )
    assert get_file_mtimes(out).items() > mtimes_before.items()
    new_files = [
        file
        for file in get_file_mtimes(out).keys() - mtimes_before.keys()
        if file.match("page=*/part-*")
    ]
    assert new_files == [Path(out, files["Young"])]


def test_smaller_layout_is_rejected_without_modifying_store(full):
    files = sorted(Path(full.store.path).rglob("*"))
    with pytest.raises(LayoutMismatch, match="impact_kpis"):
        Export(full.study, HEADLINES, full.store.path).run()
    assert sorted(Path(full.store.path).rglob("*")) == files


def test_invalid_sheet_lines_are_counted_and_fully_invalid_sheet_is_rejected(
    given, export_on, out
):
    data_dir = given(order_lines=[line()])
    sheet_path = Path(data_dir, "campaign_skus.csv")
    invalid_line = "Can,1,Cola,10/03/2026,Ejecutado\n"
    sheet_path.write_text(f"header\nCan,1,Cola,2026-03-10,Ejecutado\n{invalid_line}")
    report = export_on(data_dir, 100).run()
    assert (report.processed, report.rejected_sheet_lines) == (1, {"BAD_DATE": 1})

    files = sorted(Path(out).rglob("*"))
    sheet_path.write_text(f"header\n{invalid_line}")
    with pytest.raises(UnusableSheet, match="BAD_DATE"):
        export_on(data_dir, 100).run()
    assert sorted(Path(out).rglob("*")) == files


def test_old_campaigns_are_frozen_and_recent_ones_include_late_arriving_rows(
    given, export_on
):
    promo_offsets = {"Old": 0, "Edge": 1, "Fresh": 50}
    lines = [line(on=offset) for offset in promo_offsets.values()]
    data_dir = given(
        campaign_skus=[sku_row(1, *campaign) for campaign in promo_offsets.items()],
        order_lines=lines,
    )
    assert export_on(data_dir, 10).run().actions == {"FROZEN": 0, "UPDATE": 0, "NEW": 2}

    given(order_lines=lines)
    computed_days = []
    spy_layout = replace(
        SMALL_LAYOUT,
        prepare=lambda study, _: computed_days.extend(study.campaigns.promo_days),
    )
    export = export_on(data_dir, 91, spy_layout)
    report = export.run()
    assert (report.actions, report.processed) == (
        {"FROZEN": 1, "UPDATE": 1, "NEW": 1},
        2,
    )
    assert computed_days == [day(1), day(50)]
    assert index_by_campaign_name(export.section("totals"), "gmv") == {
        "Old": 10,
        "Edge": 20,
        "Fresh": 20,
    }
    as_of = index_by_campaign_name(export.store.campaigns, "computed_as_of")
    assert as_of == {"Old": day(10), "Edge": day(91), "Fresh": day(91)}
    assert_row(export.store.table("program"), gmv=50)

    rerun_export = export_on(data_dir, 91)
    rerun_export.run()
    assert_same_rows(rerun_export.section("timeline"), export.section("timeline"))

    forced_export = export_on(data_dir, 91)
    assert forced_export.run(force=True).actions == {"FROZEN": 0, "UPDATE": 3, "NEW": 0}
    assert_row(forced_export.store.table("program"), gmv=60)
    assert [
        int(Path(run_path).name) for run_path in forced_export.store.superseded()
    ] == [1, 2, 3]


def test_campaign_removed_from_sheet_is_removed_from_store(given, export_on):
    data_dir = given(
        campaign_skus=[sku_row(name="Kept"), sku_row(name="Gone")], order_lines=[line()]
    )
    initial_export = export_on(data_dir, 100)
    initial_export.run()
    filtered_skus = initial_export.study.tables["campaign_skus"].filter(
        "campaign_name = 'Kept'"
    )
    export = export_on(data_dir, 100, campaign_skus=filtered_skus)
    assert export.run().processed == 0
    assert index_by_campaign_name(export.section("totals"), "gmv") == {"Kept": 10}
    assert_row(export.store.table("program"), gmv=10)


def test_recomputing_campaign_removes_stale_rows(given, export_on):
    data_dir = given(campaign_skus=[sku_row()], order_lines=[line()])
    initial_export = export_on(data_dir, 5)
    initial_export.run()
    export = export_on(
        data_dir, 6, order_lines=initial_export.study.tables["order_lines"].limit(0)
    )
    export.run()
    assert export.section("timeline").count() == 0


def test_frozen_campaign_with_missing_section_is_recomputed(given, export_on):
    data_dir = given(campaign_skus=[sku_row()], order_lines=[line()])
    export_on(data_dir, 100, Layout({"totals": promo_day_totals})).run()
    assert export_on(data_dir, 100).run().actions["NEW"] == 1


def test_restart_keeps_completed_batches_and_retries_failed_ones(
    spark, given, export_on, out
):
    def compute_totals_or_fail(study: Study):
        if study.campaigns.promo_days != [day(0)]:
            raise OSError("storage went away")
        return promo_day_totals(study)

    sku_rows = [sku_row(1, "First", 0), sku_row(2, "Second", 5)]
    data_dir = given(
        campaign_skus=sku_rows, order_lines=[line(), line(on=5, product_id=2)]
    )
    failing_layout = replace(
        SMALL_LAYOUT,
        sections=SMALL_LAYOUT.sections | {"totals": compute_totals_or_fail},
    )
    with pytest.raises(ExportFailed):
        export_on(data_dir, 200, failing_layout).run(wave_starts=[day(5)])
    report = json.loads(Path(out, "runs/00000001/report.json").read_text())
    assert (report["processed"], report["failed"]) == (
        1,
        {"totals": "storage went away"},
    )
    assert index_by_campaign_name(
        ResultStore(spark, out).section("timeline"), "gmv"
    ) == {"First": 10}

    export = export_on(data_dir, 200)
    assert export.run().actions == {"FROZEN": 1, "UPDATE": 0, "NEW": 1}
    assert index_by_campaign_name(export.store.campaigns, "attempt") == {
        "First": 1,
        "Second": 2,
    }
    assert index_by_campaign_name(export.section("timeline"), "gmv") == {
        "First": 10,
        "Second": 10,
    }
