"""Tests for campaign pages in the dashboard export and in ad hoc request responses."""

import json
from pathlib import Path

import pytest

from dayzero import cli
from dayzero.plans.adhoc import adhoc_campaign_sections
from dayzero.plans.dashboard import export_dashboard_file
from dayzero.plans.pages import PANELS
from tests.compare import column_by_key, approx_values_by_key
from tests.tables import (
    CAMPAIGN,
    PROMO_DAY,
    day,
    deliver,
    line,
    order,
    sku_row,
    stock_snapshot_row,
    warehouse_version_row,
)

EARLIER_CAMPAIGN = f"Zest_{day(-20)}"
REQUESTS = [
    ([1, 2], f"{PROMO_DAY}"),
    ([2, None, 1, 1], f" {PROMO_DAY}."),
    ([], "x"),
    ([1], "x"),
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    product_attrs = {"product_name": "Can", "brand": "Fizz", "category": "Soda"}
    return deliver(
        tmp_path_factory.mktemp("pages"),
        campaign_skus=[sku_row(1), sku_row(2), sku_row(3, "Zest", on=-20)],
        order_lines=[
            line(1, gmv=30, units=4, disc_makers=6, **product_attrs),
            line(1, product_id=2),
        ]
        + [line(1, product_id=9, category="Snacks"), line(2, on=-3, units=2)]
        + [
            line(3, on=-3, product_id=9, warehouse_id=2),
            line(5, on=20, product_id=9, gmv=15),
        ],
        app_orders=[
            order(1, 7),
            order(2, 7, -3),
            order(3, 8, -3),
            order(4, 8, 3),
            order(5, 7, 20),
        ],
        warehouse_versions=[warehouse_version_row(1), warehouse_version_row(2)],
        inventory_snapshots=[
            stock_snapshot_row(-1, 8),
            stock_snapshot_row(0, 0),
            stock_snapshot_row(7, 4),
        ],
        analysis_requests=[
            {
                "request_id": request_id,
                "product_ids": product_ids,
                "date_text": date_text,
            }
            for request_id, (product_ids, date_text) in enumerate(REQUESTS)
        ],
    )


@pytest.fixture(scope="module")
def dashboard(spark, data, tmp_path_factory) -> dict:
    output_dir = tmp_path_factory.mktemp("dashboard")
    overview_df = export_dashboard_file(spark, data, str(output_dir))
    assert column_by_key(overview_df, "gmv") == {CAMPAIGN: 40, EARLIER_CAMPAIGN: 0}
    return json.loads((output_dir / "dashboard/00000001/dashboard.json").read_bytes())


def flatten_scalars(value: object, path: str = "") -> dict[str, list]:
    if isinstance(value, dict | list):
        children = value.items() if isinstance(value, dict) else enumerate(value)
        return {
            k: v
            for key, child in children
            for k, v in flatten_scalars(child, f"{path}/{key}").items()
        }
    if isinstance(value, float):
        return {path: [value, None]}
    text = value if isinstance(value, str) else json.dumps(value)
    return {} if value is None else {path: [None, text]}


def build_expected_response(page: dict) -> dict:
    return {"status": "OK"} | {panel: page[panel] for panel in PANELS}


def test_campaigns_are_sorted_by_date(dashboard):
    assert [campaign["campaign_id"] for campaign in dashboard["campaigns"]] == [
        EARLIER_CAMPAIGN,
        CAMPAIGN,
    ]


def test_page_includes_product_details_and_network_analyses(dashboard):
    page = dashboard["campaign_data"][1]
    can_product, other_product = page["product_analysis"]["products"]
    details = [
        can_product[name]
        for name in ("brand", "category", "orders", "avg_price", "discount_pct")
    ]
    assert (details, other_product["product_id"]) == (["Fizz", "Soda", 1, 7.5, 20], 2)
    assert page["retention"]["segments"][0]["cohort_size"] == 1
    assert page["post_demand"]["stockpiling"]["is_stockpiling"] is True
    assert page["stockout"]["mix"]["mix_affected_pct"] == 50
    assert page["stockout"]["opportunity"]["lost_gmv"] == 40


def test_executive_section_includes_days_of_inventory_and_lost_sales(dashboard):
    doi, lost_sales = (
        dashboard["executive"][name] for name in ("program_doi", "program_lost_gmv")
    )
    assert (doi["avg_doi_pre"], doi["avg_doi_post"], lost_sales["lost_gmv"]) == (
        4,
        2,
        40,
    )


def test_page_includes_buyer_lifetime_value_and_daily_users(dashboard):
    page = dashboard["campaign_data"][1]
    (ltv,) = page["retention"]["lifetime_value"]
    metrics = [ltv[name] for name in ("segment", "avg_ltv_60d", "ltv_to_discount")]
    assert metrics == ["EXISTING", 15, 2.5]
    daily_metrics = [
        (row["day_index"], row["users"], row["gmv_pct"])
        for row in page["post_demand"]["days"]
    ]
    assert daily_metrics == [(-3, 1, 100), (0, 1, 400)]


def test_executive_section_includes_verdict_text_and_author(dashboard):
    verdict = dashboard["executive"]["program_verdict"]
    assert verdict["author"] == "TEMPLATE"
    assert "2 campaigns sold $40 for $6 of discount." in verdict["text"]


def test_dashboard_is_published_with_no_campaigns(spark, given, out):
    assert export_dashboard_file(spark, given(), out).count() == 0
    published = json.loads(Path(out, "dashboard/00000001/dashboard.json").read_bytes())
    assert published["campaign_data"] == []


def test_adhoc_response_matches_equivalent_campaign_page(spark, data, dashboard, out):
    ok_response = build_expected_response(dashboard["campaign_data"][1])
    expected_responses = [
        ok_response,
        ok_response,
        {"status": "MISSING"},
        {"status": "INVALID"},
    ]
    assert approx_values_by_key(
        adhoc_campaign_sections(spark, data, out), "request_id", "path"
    ) == {
        (request_id, path): values
        for request_id, response in enumerate(expected_responses)
        for path, values in flatten_scalars(response).items()
    }
    files = Path(out, "answers").rglob("part-*.json")
    assert sum(len(file.read_bytes().splitlines()) for file in files) == len(REQUESTS)


def test_cli_response_matches_dashboard_page(data, dashboard, capsys):
    request_args = [
        "--products",
        "2",
        "1",
        "--day",
        str(PROMO_DAY),
        "--as-of",
        "2026-06-30",
    ]
    assert cli.main(["measure", "--page", "--data", data, *request_args]) == 0
    assert json.loads(capsys.readouterr().out) == build_expected_response(
        dashboard["campaign_data"][1]
    )
