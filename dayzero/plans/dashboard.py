"""Static dashboard exports: one JSON page per campaign, or a single file with all campaigns."""

import json
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, posexplode

from dayzero.concurrency import map_concurrently
from dayzero.customers.controls import stockpiling_test
from dayzero.customers.lifetime import buyer_lifetime_value
from dayzero.demand.aftermath import fortnight_orders, post_demand_curve
from dayzero.functions.expressions import Sql, named_columns
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.operators.joins import union_by_name
from dayzero.operators.nesting import collect_sorted, sortable_struct
from dayzero.plans.export import FULL, index_by_name, build_overview
from dayzero.plans.pages import pages
from dayzero.plans.refresh import Export, Layout
from dayzero.program.verdict import generate_verdict
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.sources.folders import Folder
from dayzero.sources.workspace import fresh_path
from dayzero.study import Study
from dayzero.supply.cover import PROGRAM_COVER_METRICS, days_of_inventory
from dayzero.supply.lost_sales import (
    PROGRAM_LOSS_METRICS,
    campaign_losses,
    persist_order_volumes,
    stock_opportunity,
    stockout_mix,
)
from dayzero.supply.snapshots import merged_snapshots


def _persist_shared_tables(study: Study, folder: str) -> None:
    """Persist the full export's shared tables, plus those that save dashboard sections a fact scan."""

    def persist_snapshots_and_full_tables() -> None:
        study.keep(merged_snapshots, folder)
        FULL.prepare(study, folder)

    independent_steps = [
        persist_snapshots_and_full_tables,
        lambda: persist_order_volumes(study, folder),
        lambda: study.keep(fortnight_orders, folder),
    ]
    map_concurrently(study.spark, lambda step: step(), independent_steps)


def _program_inventory_cover(export: Export) -> DataFrame:
    return export.section("days_of_inventory").agg(
        *named_columns(**PROGRAM_COVER_METRICS)
    )


def _program_lost_sales(export: Export) -> DataFrame:
    return export.section("campaign_losses").agg(*named_columns(**PROGRAM_LOSS_METRICS))


def _program_verdict(export: Export) -> DataFrame:
    return generate_verdict(export.section("executive_campaigns")).drop("prompt")


def _page_index(export: Export) -> DataFrame:
    return export.store.pages().select(*CAMPAIGN_KEYS, "page_file")


# Extends the full export with dashboard-only analyses and per-campaign pages.
DASHBOARD = Layout(
    sections={
        **FULL.sections,
        **index_by_name(
            stockpiling_test, stockout_mix, stock_opportunity, days_of_inventory
        ),
        **index_by_name(buyer_lifetime_value, post_demand_curve),
        "campaign_losses": campaign_losses,
    },
    tables={
        **FULL.tables,
        "program_doi": _program_inventory_cover,
        "program_lost_gmv": _program_lost_sales,
        "program_verdict": _program_verdict,
        "page_index": _page_index,
    },
    prepare=_persist_shared_tables,
    pages=pages,
)
# Tables in the executive block and their sort keys. Multi-row tables become sorted arrays.
EXECUTIVE_TABLES = {
    "program_kpis": None,
    "program_user_metrics": None,
    "program_doi": None,
    "program_lost_gmv": None,
    "program_verdict": None,
    "monthly_rollup": "promo_month",
    "program_discount_breakdown": "rank_no",
}


def publish_dashboard(export: Export, generated_at: datetime | None = None) -> str:
    """Write the stored results of a dashboard export as a single JSON object and return its path.

    The object has `generated_at`, `as_of`, `campaigns`, `campaign_data` and `executive`, with
    campaigns sorted by date. Stored pages are copied as is, and the write task only streams
    serialized lines to the file. Each call writes to a new numbered folder, so a file is never
    truncated while a client is loading it.
    """
    spark, store = export.study.spark, export.store
    generated_at = generated_at or datetime.now(timezone.utc)
    executive_parts = [
        part
        for name, sort_key in EXECUTIVE_TABLES.items()
        for part in (f', "{name}":', _table_to_json(store.table(name), sort_key))
    ]
    parts = [
        _build_json_header(generated_at, export.study.settings.as_of)
        + ', "campaigns": [',
        _to_campaign_json_lines(store.table("campaign_catalog")),
        '], "campaign_data": [',
        store.pages().select(*CAMPAIGN_KEYS, *named_columns(line="json")),
        '], "executive": {"campaigns": [',
        _to_campaign_json_lines(export.section("executive_campaigns")),
        "]",
        *executive_parts,
        "}}",
    ]
    dashboard_dir = Folder(spark, f"{store.path}/dashboard")
    version_dir = Folder(spark, dashboard_dir.child(dashboard_dir.next_serial()))
    _concat_json_parts(spark, parts).write.text(version_dir.path)
    (part_file,) = (name for name in version_dir.names() if name.startswith("part-"))
    return version_dir.rename(part_file, "dashboard.json")


def export_dashboard_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh the dashboard export and publish it as a single JSON file.

    Returns each campaign's key metrics, read from the same stored sections as the file.
    """
    study = Study.open(spark, data_dir, settings)
    export = Export(study, DASHBOARD, output_dir or fresh_path(spark, "results"))
    export.run()
    publish_dashboard(export)
    return build_overview(export)


def export_campaign_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export one JSON page per campaign so the dashboard can load campaigns on demand.

    A refresh writes pages only for the campaigns it computes. Files of frozen campaigns are left
    unchanged, so they can be cached indefinitely. The `page_index` table holds each page's path.
    Returns each campaign's `page_folder` and key metrics, read back from its file.
    """
    study = Study.open(spark, data_dir, settings)
    export = Export(study, DASHBOARD, output_dir or fresh_path(spark, "results"))
    export.run()
    page_schema = "impact STRUCT<gmv: DOUBLE, buyers: BIGINT>, demand_shift STRUCT<verdict: STRING>"
    folder_expr = "regexp_replace(page_file, '/[^/]+$', '')"
    return (
        export.store.pages()
        .select(
            "*",
            from_json("json", page_schema).alias("page"),
            *named_columns(page_folder=folder_expr),
        )
        .select(
            *CAMPAIGN_KEYS,
            "refresh_action",
            "page_folder",
            "page.impact.*",
            "page.demand_shift.*",
        )
    )


def _build_json_header(generated_at: datetime, as_of: date) -> str:
    metadata = {
        "generated_at": generated_at.isoformat(timespec="seconds"),
        "as_of": as_of.isoformat(),
    }
    return json.dumps(metadata).removesuffix("}")


def _as_json(expr: Sql) -> Sql:
    return f"to_json({expr}, map('ignoreNullFields', 'false'))"


def _to_campaign_json_lines(df: DataFrame) -> DataFrame:
    return df.select(*CAMPAIGN_KEYS, *named_columns(line=_as_json("struct(*)")))


def _table_to_json(df: DataFrame, sort_key: str | None) -> DataFrame:
    """Serialize a single-row table as an object, or a multi-row table as an array sorted by `sort_key`."""
    if sort_key is None:
        return df.select(*named_columns(line=_as_json("struct(*)")))
    items = df.select(*named_columns(item=sortable_struct(sort_key, df.columns)))
    return items.agg(*named_columns(line=_as_json(collect_sorted("item"))))


def _concat_json_parts(spark: SparkSession, parts: list[str | DataFrame]) -> DataFrame:
    """Combine literals and DataFrames into one sorted partition, comma-separating each DataFrame's lines."""
    literals = lit([part if isinstance(part, str) else None for part in parts])
    literals_df = spark.range(1, numPartitions=1).select(
        posexplode(literals).alias("part", "line")
    )
    table_dfs = [
        part.withColumn("part", lit(index))
        for index, part in enumerate(parts)
        if not isinstance(part, str)
    ]
    row_number = (
        "row_number() OVER (PARTITION BY part ORDER BY promo_date, campaign_id)"
    )
    return (
        union_by_name(literals_df.filter("line IS NOT NULL"), *table_dfs)
        .repartition(1)
        .select(
            "part",
            *CAMPAIGN_KEYS,
            *named_columns(line=f"concat(IF({row_number} > 1, ',', ''), line)"),
        )
        .sortWithinPartitions("part", "promo_date", "campaign_id")
        .select("line")
    )
