"""Tests for the campaign sheet, city resolution, overlaps and uploads. All data is synthetic."""

from dayzero import Study, Tables
from dayzero.catalog.campaigns import campaign_catalog, campaign_status
from dayzero.catalog.geography import campaign_cities, campaign_warehouses
from dayzero.catalog.overlap import campaign_overlap_groups
from dayzero.catalog.uploads import (
    SHEET_KEY,
    STORED_SHEET_SCHEMA,
    upsert_uploads,
    catalog_csv_ingest,
    catalog_upsert,
    build_initial_sheet,
)
from dayzero.sources.stored_table import StoredTable
from tests.compare import (
    assert_row,
    assert_same_rows,
    column_by_key,
    rows_by_key,
    get_single_row,
    collect_rows,
)
from tests.tables import CAMPAIGN, day, line, sku_row, upload, warehouse_version_row

ALIASES = [{"city_alias": "alb", "city": "Alba"}, {"city_alias": "río", "city": "Río"}]


def test_catalog_uses_max_budget_and_status_uses_first_nonzero_budget(spark, given):
    data_dir = given(
        campaign_skus=[
            sku_row(7, " Cola", city=" ", budget_maker="$0", product_name="Zero"),
            sku_row(3, city="alb", budget_maker="$1,200.75", product_name=""),
            sku_row(7, city="río", budget_maker="$9,000", product_name=" Zero"),
            sku_row(None, budget_maker="$99,000"),
        ]
    )
    catalog = get_single_row(campaign_catalog(spark, data_dir))
    assert (catalog["product_ids"], catalog["product_names"]) == ([7, 3], ["Zero"])
    assert (catalog["city"], catalog["budget_maker"]) == ("alb", 9_000)
    assert get_single_row(campaign_status(spark, data_dir))["budget_maker"] == 1_200.75


def test_future_campaign_is_executed_only_if_all_rows_are_marked_executed(spark, given):
    data_dir = given(
        campaign_skus=[
            sku_row(status="Pendiente"),
            sku_row(on=200, status=" Ejecutado"),
            sku_row(1, on=201, status="Ejecutado"),
            sku_row(2, on=201, status=None),
        ]
    )
    statuses = column_by_key(
        campaign_status(spark, data_dir), "status", by="promo_date"
    )
    assert statuses == {
        day(0): "Ejecutado",
        day(200): "Ejecutado",
        day(201): "Pendiente",
    }
    assert campaign_catalog(spark, data_dir).count() == 1


def test_reads_campaign_sheet_from_csv(spark, tmp_path):
    lines = [
        "Product,Id,Campaign,City,Maker budget,Growth budget,Date,Status",
        "Té,9,Cola,2026-03-10,Ejecutado",
        "Broken,x,Cola,2026-03-10,Ejecutado",
        '"Agua, 1l",7,Cola,"alb, río","$1,200.75",$5,2026-03-10,Ejecutado',
    ]
    (tmp_path / "campaign_skus.csv").write_text(
        "\r\n".join(lines) + "\r\n", encoding="utf-8"
    )
    assert_row(
        campaign_catalog(spark, str(tmp_path)),
        product_ids=[9, 7],
        product_names=["Té", "Agua, 1l"],
        city="alb, río",
        budget_maker=1_200,
    )


def test_resolves_city_field_to_scope_and_cities(spark, given):
    cases = {
        None: ("NATIONAL", None),
        "ALB / nacional": ("NATIONAL", None),
        "RÍO · Solo Pro Users": ("CITIES", ["Río"]),
        "río solo pro users, x / ALB,río": ("CITIES", ["Río", "Alba"]),
        "rio": ("UNRESOLVED", None),
    }
    sheet = [sku_row(name=str(i), city=raw_city) for i, raw_city in enumerate(cases)]
    cities = campaign_cities(spark, given(campaign_skus=sheet, city_aliases=ALIASES))
    assert [row[1:] for row in sorted(cities.collect())] == list(cases.values())


def test_moved_or_closed_warehouse_matches_on_earlier_version(spark, given):
    data_dir = given(
        campaign_skus=[sku_row(city="alb"), sku_row(name="All")],
        city_aliases=ALIASES,
        warehouse_versions=[
            warehouse_version_row(1, "Alba", synced=-5),
            warehouse_version_row(1, "Río", synced=-2),
            warehouse_version_row(1, "Sur", synced=None),
            warehouse_version_row(1, "Sur", synced=0, warehouse_name="Depot INACTIVE"),
            warehouse_version_row(2, "Alba", is_cedi=True),
        ],
    )
    cities = column_by_key(campaign_warehouses(spark, data_dir), "city")
    assert cities == {CAMPAIGN: "Alba", f"All_{day(0)}": "Río"}


def test_groups_transitive_overlaps_without_double_counting_sales(spark, given):
    sheet = [
        sku_row(1, "A", -60),
        sku_row(1, "B", -30),
        sku_row(2, "B", -30),
        sku_row(2, "C", 0),
        sku_row(2, "D", 31),
    ]
    duplicate_line = line(on=-45)
    data_dir = given(
        campaign_skus=sheet,
        order_lines=[duplicate_line, duplicate_line, line(on=5, product_id=2)],
    )
    groups = sorted(campaign_overlap_groups(spark, data_dir).collect())
    assert [(row.group_id[0], *row[2:]) for row in groups] == [
        ("A", 3, 1, 30),
        ("A", 3, 2, 30),
        ("A", 3, 1, 30),
        ("D", 1, 0, 10),
    ]


def test_invalid_lines_are_quarantined_with_source_location(spark, given, out):
    invalid_lines = {
        'Agua,"1,Cola,2026-03-10,x': "FEW_FIELDS",
        "Agua,x1,,2026-03-10,x": "BAD_ID",
        "Agua,1, ,never,x": "NO_NAME",
        "Agua,1,Cola,2026-02-30,x": "BAD_DATE",
    }
    valid_lines = [
        '"Agua, 1l",7x,Cola,alb,"$1,200.5",-3,2026-03-10,Pendiente\r',
        "Té,8,Cola,2026-03-10,,?",
    ]
    uploads = [
        upload("Product,Id", line_no=1),
        upload("\r"),
        *map(upload, [*invalid_lines, *valid_lines]),
    ]
    assert catalog_csv_ingest(spark, given(catalog_uploads=uploads), out).count() == 6

    quarantine = StoredTable.latest(spark, f"{out}/quarantine")
    assert column_by_key(quarantine, "reject_reason", by="line_text") == invalid_lines
    assert {(row["file_name"], row["line_no"]) for row in collect_rows(quarantine)} == {
        ("plan.csv", 2)
    }
    accepted = rows_by_key(StoredTable.latest(spark, f"{out}/accepted"), "product_id")
    assert (accepted[7]["product_name"], accepted[7]["budget_maker"]) == (
        "Agua, 1l",
        1_200.5,
    )
    assert (
        accepted[8]["city"],
        accepted[8]["budget_maker"],
        accepted[8]["status"],
    ) == ("", 0, "")


def test_upsert_is_order_independent_and_idempotent(spark, hostile_dir, out):
    tables = Tables(spark, hostile_dir)
    sheet = StoredTable(spark, out, STORED_SHEET_SCHEMA, SHEET_KEY)
    sheet.replace(build_initial_sheet(tables["campaign_skus"]))
    for batch_id in (2, 0, 1, 2):
        upsert_uploads(
            sheet, tables["catalog_uploads"].filter(f"line_id % 3 = {batch_id}")
        )
    catalog_upsert(spark, hostile_dir, f"{out}-at-once")
    single_batch_sheet = StoredTable(
        spark, f"{out}-at-once/sheet", STORED_SHEET_SCHEMA, SHEET_KEY
    )
    assert_same_rows(sheet.read(), single_batch_sheet.read())


def test_merged_sheet_is_valid_analysis_input(spark, given, out):
    lines = [
        "Té,3,Cola,río,$900,$1,2026-03-10,Pendiente",
        "Agua,7,Cola,alb,$5,$1,2026-03-10,",
    ]
    data_dir = given(
        campaign_skus=[sku_row(7), sku_row(9)], catalog_uploads=list(map(upload, lines))
    )
    catalog_upsert(spark, data_dir, out)
    merged = StoredTable.latest(spark, f"{out}/sheet", SHEET_KEY)
    catalog = campaign_catalog.of(Study(Tables(spark, campaign_skus=merged)))
    assert_row(catalog, product_ids=[7, 9, 3], city="alb", budget_maker=900)
