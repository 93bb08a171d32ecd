"""Check that job output matches the reference SQL definitions."""

from concurrent.futures import Future
from dataclasses import replace

import pytest

from dayzero.concurrency import run_concurrently
from dayzero.definitions import load_sql_definitions
from dayzero.jobs import available_jobs
from dayzero.settings import DEFAULT_SETTINGS
from tests.compare import assert_same_rows, run_sql
from tests.tables import sku_row

JOBS = available_jobs()
DEFINITIONS = load_sql_definitions()
SQL_DEFINED_JOBS = [name for name in JOBS if name in DEFINITIONS]


@pytest.fixture(scope="module", params=["sample_dir", "hostile_dir"])
def outcomes(request, spark) -> tuple[str, dict[str, Future]]:
    """Run the selected jobs concurrently and return the data directory and futures by job name."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = " ".join(item.name for item in request.session.items)
    job_names = [
        name
        for name in SQL_DEFINED_JOBS
        if f"{request.param}-{name}]" in selected_tests
    ]
    futures = run_concurrently(
        spark, lambda name: JOBS[name](spark, data_dir).toArrow(), job_names
    )
    return data_dir, dict(zip(job_names, futures))


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_job_matches_sql_definition(outcomes, name):
    data_dir, futures = outcomes
    assert_same_rows(futures[name].result(), run_sql(DEFINITIONS[name], data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "impact_kpis",
        "stockout_mix",
        "control_group_sample",
        "companion_product_affinity",
        "campaign_overlap_groups",
        "stream_promo_day_hourly",
    ],
)
def test_results_match_when_campaigns_exceed_broadcast_limit(spark, hostile_dir, name):
    result = JOBS[name](
        spark, hostile_dir, settings=replace(DEFAULT_SETTINGS, max_lookup_rows=3)
    )
    assert_same_rows(result, run_sql(DEFINITIONS[name], hostile_dir))


@pytest.mark.parametrize(
    "name",
    [
        "catalog_csv_ingest",
        "adhoc_campaign_analysis",
        "executive_report",
        "seasonal_baseline_fit",
    ],
)
def test_results_do_not_depend_on_ansi_mode(spark, hostile_dir, configure, name):
    ansi_result = JOBS[name](spark, hostile_dir).toArrow()
    configure({"spark.sql.ansi.enabled": "false"})
    assert_same_rows(JOBS[name](spark, hostile_dir), ansi_result)


@pytest.mark.parametrize("sheet", [[], [sku_row()]], ids=["no campaigns", "no facts"])
@pytest.mark.parametrize(
    "name",
    [
        "export_full",
        "executive_report",
        "program_kpis",
        "program_outlook",
        "program_waterfall",
    ],
)
def test_empty_input_returns_zeros_without_raising(spark, given, sheet, name):
    data_dir = given(campaign_skus=sheet)
    assert_same_rows(JOBS[name](spark, data_dir), run_sql(DEFINITIONS[name], data_dir))
