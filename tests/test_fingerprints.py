"""Tests for fingerprint-based detection and reprocessing of changes that arrival times miss."""

import json
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, expr

from dayzero import Study, Tables, cli
from dayzero.definitions import load_sql_definitions
from dayzero.functions.checksums import checksum
from dayzero.impact.funding import funding_split
from dayzero.plans import fingerprints
from dayzero.plans.export import FULL, MAIN_SECTIONS
from dayzero.plans.fingerprints import find_changed_inputs, input_fingerprints
from dayzero.plans.refresh import Export, ExportFailed, Layout
from dayzero.settings import DEFAULT_SETTINGS
from dayzero.sources.workspace import pinned
from dayzero.stores.facts import FactStore
from tests.compare import assert_same_rows, column_by_key, collect_rows, run_sql
from tests.plans import get_file_mtimes
from tests.tables import (
    CAMPAIGN,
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
LATE_AS_OF_SETTINGS = replace(DEFAULT_SETTINGS, as_of=day(400))
FUNDING_LAYOUT = Layout({"funding": funding_split.of})


@pytest.fixture
def data(given) -> str:
    """Two campaigns with one buyer each."""
    return given(
        campaign_skus=[sku_row(1), sku_row(2, "Calm")],
        order_lines=[line(1, disc_makers=3), line(2, 0, 2), line(3, -5), line(4, 5)],
        app_orders=[order(1, 7), order(2, 8)],
        warehouse_versions=[warehouse_version_row()],
    )


def changes(stored_df, study: Study) -> dict:
    rows = collect_rows(find_changed_inputs(stored_df, input_fingerprints(study)))
    return {
        (r["campaign_id"], r["input"]): (r["stored_rows"], r["current_rows"])
        for r in rows
    }


def test_fingerprint_row_counts_match_sql_definition(spark, data_dir):
    counts_df = input_fingerprints(Study.open(spark, data_dir)).drop("checksum")
    assert_same_rows(counts_df, run_sql(DEFINITIONS["input_row_counts"], data_dir))


def test_detects_inserted_rows_within_campaign_date_ranges(spark, given, data):
    stored_df = pinned(input_fingerprints(Study.open(spark, data)))
    given(
        campaign_skus=[sku_row(5), sku_row(2, "Calm", status="Ejecutado")],
        app_orders=[order(None, 7, offset) for offset in (-121, -120, 60, 61)]
        + [order(11, 7, -60), order(2, 8), order(None, 9)],
        order_lines=[line(11, offset, 9, category="Tea") for offset in (-61, -60)]
        + [line(1, 0, None)],
        funding_ledger=[entry(1, 5), entry(1, 5, timestamp_at(1)), entry(6, 5)],
        inventory_snapshots=[stock_snapshot_row(offset, 4) for offset in (-2, -1, 1, 2)]
        + [stock_snapshot_row(0, 4, 99)],
    )
    assert changes(stored_df, Study.open(spark, data)) == {
        (CAMPAIGN, "products"): (1, 2),
        (CAMPAIGN, "buyer_orders"): (1, 4),
        (CAMPAIGN, "history_lines"): (0, 1),
        (CAMPAIGN, "basket_lines"): (1, 2),
        (CAMPAIGN, "ledger"): (0, 1),
        (CAMPAIGN, "stock"): (0, 2),
    }


def test_detects_updated_and_deleted_lines(spark, data):
    tables = Tables(spark, data)
    stored_df = pinned(input_fingerprints(Study(tables)))
    swapped_cols = {
        "disc_makers": col("disc_partners"),
        "disc_partners": col("disc_makers"),
    }
    lines_df = tables["order_lines"].filter("order_id != 3").withColumns(swapped_cols)
    assert changes(stored_df, Study(tables.replacing(order_lines=lines_df))) == {
        (CAMPAIGN, "product_lines"): (3, 2),
        (CAMPAIGN, "basket_lines"): (1, 1),
    }


def test_resync_into_fact_store_does_not_change_fingerprints(spark, data, out):
    tables = Tables(spark, data)
    lines_df = tables["order_lines"].withColumn(
        "synced_at", expr("TIMESTAMP_NTZ'2027-01-01'")
    )
    FactStore(spark, out).load(tables.replacing(order_lines=lines_df))
    fact_store_study = Study.open(
        spark, data, replace(DEFAULT_SETTINGS, fact_store=out)
    )
    assert not changes(input_fingerprints(Study(tables)), fact_store_study)


def test_change_is_reported_until_recheck_processes_it(spark, given, data, out, capsys):
    def make_export() -> Export:
        return Export(Study.open(spark, data, LATE_AS_OF_SETTINGS), FUNDING_LAYOUT, out)

    command = ["changed", "--data", data, "--out", out, "--as-of", str(day(400))]
    make_export().run()
    assert cli.main(command) == 2
    assert make_export().run(recheck=True).actions == {
        "FROZEN": 0,
        "UPDATE": 0,
        "NEW": 2,
    }

    given(funding_ledger=[entry(1, 5)])
    assert make_export().run().processed == 0
    mtimes_before = get_file_mtimes(out)
    assert cli.main(command) == 0
    (change,) = map(json.loads, capsys.readouterr().out.splitlines())
    assert (change["campaign_id"], change["input"]) == (CAMPAIGN, "ledger")
    assert get_file_mtimes(out) == mtimes_before

    recheck_export = make_export()
    assert recheck_export.run(recheck=True).actions == {
        "FROZEN": 1,
        "UPDATE": 1,
        "NEW": 0,
    }
    assert (
        column_by_key(recheck_export.section("funding"), "maker_spend")[CAMPAIGN] == 5
    )
    assert make_export().run(thaw=True, recheck=True).processed == 0


def test_recheck_stores_fingerprints_without_recomputing(
    spark, given, data, out, monkeypatch
):
    Export(Study.open(spark, data, LATE_AS_OF_SETTINGS), FUNDING_LAYOUT, out).run(
        recheck=True
    )
    study = Study.open(
        spark,
        given(campaign_skus=[sku_row(n) for n in range(3, 30)]),
        LATE_AS_OF_SETTINGS,
    )
    buyer_inputs_spy = Mock(wraps=fingerprints._buyer_inputs)
    monkeypatch.setattr(fingerprints, "_buyer_inputs", buyer_inputs_spy)
    export = Export(study, FUNDING_LAYOUT, out)
    assert export.run(recheck=True).actions == {"FROZEN": 1, "UPDATE": 1, "NEW": 0}
    assert buyer_inputs_spy.call_count == 1

    products_df = study.campaigns.products
    checksums = (
        products_df.groupBy("campaign_id")
        .agg(checksum(sorted(products_df.columns)))
        .collect()
    )
    stored_df = export.section("input_fingerprints").filter("input = 'products'")
    assert column_by_key(stored_df, "checksum") == {
        campaign_id: int(total) % 2**63 for campaign_id, total in checksums
    }


def test_initial_recheck_resumes_after_partial_failure(spark, given, out):
    def fail_on_second_wave(wave: Study):
        if day(9) in wave.campaigns.promo_days:
            raise OSError("made up for the test")
        return funding_split.of(wave)

    study = Study.open(
        spark, given(campaign_skus=[sku_row(), sku_row(on=9)]), LATE_AS_OF_SETTINGS
    )
    Export(study, FUNDING_LAYOUT, out).run()
    failing_export = Export(study, Layout({"funding": fail_on_second_wave}), out)
    with pytest.raises(ExportFailed):
        failing_export.run(wave_starts=[day(9)], recheck=True)
    resumed_export = Export(study, FUNDING_LAYOUT, out)
    assert resumed_export.changes().isEmpty()
    assert resumed_export.run(recheck=True).actions == {
        "FROZEN": 1,
        "UPDATE": 0,
        "NEW": 1,
    }
    assert (
        Export(study, FUNDING_LAYOUT, out).run(force=True, recheck=True).processed == 2
    )


def test_recheck_matches_full_recomputation(spark, sample_dir, out):
    """The first export lacks some orders, ledger entries and snapshots, and has wrong amounts."""
    tables = Tables(spark, sample_dir)
    corrupted_tables = tables.replacing(
        app_orders=tables["app_orders"].filter("order_id % 1999 != 0"),
        funding_ledger=tables["funding_ledger"].filter("entry_id % 499 != 0"),
        inventory_snapshots=tables["inventory_snapshots"].filter("hash(*) % 2999 != 0"),
        order_lines=tables["order_lines"].withColumn(
            "gmv", expr("IF(order_id % 2003 = 0, -gmv, gmv)")
        ),
    )
    layout = Layout(
        {job.__name__: job.of for job in MAIN_SECTIONS}, prepare=FULL.prepare
    )
    Export(Study(corrupted_tables), layout, out).run(recheck=True)

    export = Export(Study(tables), layout, out)
    frozen_count = export.plan().filter("refresh_action = 'FROZEN'").count()
    assert 0 < export.run(recheck=True).actions["FROZEN"] < frozen_count
    for name in layout.sections:
        assert_same_rows(export.section(name), run_sql(DEFINITIONS[name], sample_dir))
