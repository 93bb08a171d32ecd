"""Tests for campaign documents, the executive report, the program verdict and the CLI."""

import json
from pathlib import Path

import pytest

from dayzero import cli
from dayzero.plans.documents import campaign_document
from dayzero.plans.executive import executive_report
from dayzero.plans.refresh import Layout
from dayzero.program.verdict import program_verdict_text
from dayzero.sources.stored_table import StoredTable
from tests.compare import assert_row, get_single_row
from tests.tables import CAMPAIGN, PROMO_DAY, line, order, sku_row


@pytest.fixture
def data(given) -> str:
    return given(
        campaign_skus=[sku_row()],
        order_lines=[line(1, gmv=1_200, disc_makers=400)],
        app_orders=[order(1, 7)],
    )


def read_json_rows(table_path: str) -> list[dict]:
    files = max(Path(table_path).iterdir()).glob("part-*")
    return [
        json.loads(json_line)
        for file in files
        for json_line in file.read_bytes().splitlines()
    ]


def test_documents_round_trip_through_json_and_replace_previous_version(
    spark, given, out
):
    # Synthetic name covering every kind of character that JSON has to escape.
    product_name = 'Ñam "🌶"\\\n\t' * 200
    product_id = 2**63 - 1
    data = given(campaign_skus=[sku_row(product_id)])
    assert_row(
        campaign_document(spark, data, out), timeline=[], top_categories=[], products=[]
    )

    given(order_lines=[line(product_id=product_id, product_name=product_name)])
    products = [
        {"product_id": product_id, "product_name": product_name, "gmv": 10, "units": 1}
    ]
    assert get_single_row(campaign_document(spark, data, out))["products"] == products
    assert [
        document["products"] for document in read_json_rows(f"{out}/documents")
    ] == [products]


def test_executive_report_writes_sections_as_json(spark, data, out):
    assert_row(executive_report(spark, data, out), campaigns=1, roi=3, new_buyers=1)
    sections = {
        name: read_json_rows(f"{out}/{name}")
        for name in ("campaigns", "months", "buckets")
    }
    assert [row["campaign_id"] for row in sections["campaigns"]] == [CAMPAIGN]
    assert [(row["promo_month"], row["gmv"]) for row in sections["months"]] == [
        ("2026-03", 1_200)
    ]
    assert [
        (row["disc_makers"], row["disc_platform"]) for row in sections["buckets"]
    ] == [(400, 0)]


def test_verdict_falls_back_to_templates_without_model(spark, data):
    verdict = get_single_row(program_verdict_text(spark, data))
    assert (verdict["author"], verdict["program_verdict"]) == ("TEMPLATE", "WORKS")
    assert "sold $1,200 for $400 of discount" in verdict["text"]


def test_verdict_calls_model_once_with_metrics(spark, data):
    prompts = []

    def stub_model(prompt: str) -> str:
        prompts.append(prompt)
        # Return a canned response instead of calling a real model.
        return "It works."

    assert_row(
        program_verdict_text(spark, data, model=stub_model),
        author="MODEL",
        text="It works.",
    )
    assert len(prompts) == 1 and CAMPAIGN in prompts[0]


def test_cli_list_prints_available_jobs(capsys):
    assert cli.main(["list"]) == 0
    assert "cross_basket" in capsys.readouterr().out


def test_cli_run_writes_result_table(spark, data, out):
    command = [
        "run",
        "impact_core",
        "--data",
        data,
        "--as-of",
        "2026-06-30",
        "--out",
        out,
    ]
    assert cli.main(command) == 0
    assert_row(StoredTable.latest(spark, f"{out}/impact_core"), roi=3)


def test_cli_export_prints_report_and_publishes_dashboard(data, out, capsys):
    command = [
        "export",
        "--data",
        data,
        "--as-of",
        "2026-06-30",
        "--out",
        out,
        "--dashboard",
    ]
    assert cli.main(command) == 0
    report = json.loads(capsys.readouterr().out)
    assert report["processed"] == 1
    assert json.loads(Path(report["dashboard"]).read_bytes())["campaigns"][0][
        "product_ids"
    ] == [1]


def test_cli_export_reports_failed_section_and_exits_nonzero(
    data, out, capsys, monkeypatch
):
    layout = Layout({"broken": lambda study: study.sheet.select("missing")})
    monkeypatch.setattr(cli, "FULL", layout)
    assert (
        cli.main(["export", "--data", data, "--as-of", "2026-06-30", "--out", out]) == 1
    )
    assert list(json.loads(capsys.readouterr().out)["failed"]) == ["broken"]


@pytest.mark.parametrize(
    "day, code, gmv", [(str(PROMO_DAY), 0, 1_200), ("2026-02-30", 1, None)]
)
def test_cli_measure_handles_single_request(data, capsys, day, code, gmv):
    assert (
        cli.main(["measure", "--data", data, "--products", "1", "2", "--day", day])
        == code
    )
    assert json.loads(capsys.readouterr().out)["gmv"] == gmv
