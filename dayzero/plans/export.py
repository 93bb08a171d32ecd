"""Export layouts and the entry point for the full export."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dayzero.basket.companions import materialize_baskets, top_companion_categories
from dayzero.basket.cross_sell import cross_basket
from dayzero.catalog.campaigns import campaign_catalog
from dayzero.concurrency import map_concurrently
from dayzero.customers.habits import (
    materialize_purchases,
    prior_purchases,
    repeat_purchase,
)
from dayzero.customers.retention import (
    buyer_returns,
    retention_by_segment,
    retention_summary,
)
from dayzero.demand.aftermath import post_demand
from dayzero.demand.cannibalization import cannibalization
from dayzero.demand.shift import demand_shift
from dayzero.demand.timeline import daily_timeline, observed_days
from dayzero.functions.expressions import money_total, named_columns, total
from dayzero.impact.base import (
    buyer_orders,
    buyers,
    promo_orders,
    promo_sales_with_buyer,
    use_promo_base,
)
from dayzero.impact.funding import discount_breakdown
from dayzero.impact.kpis import buyer_profiles, impact_core, impact_kpis
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.operators.joins import join_campaign_sections, union_by_name
from dayzero.plans.refresh import Export, Layout
from dayzero.products.performance import product_performance
from dayzero.products.sell_through import product_sell_through
from dayzero.program import rollups
from dayzero.program.scorecards import executive_campaigns
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.sources.workspace import fresh_path, written
from dayzero.study import Analysis, Query, Study
from dayzero.supply.stock import (
    city_stock,
    live_stock,
    sell_through_coverage,
    stock_pairs,
    stockout_summary,
)


def index_by_name(*queries: Query) -> dict[str, Analysis]:
    return {query.__name__: query.of for query in queries}


def _keep_shared_tables(study: Study, folder: str) -> None:
    """Persist intermediate tables that several sections would otherwise recompute from the facts."""

    def persist_tables(*tables: Analysis) -> None:
        map_concurrently(study.spark, lambda table: study.keep(table, folder), tables)

    def run_in_parallel(*steps: Callable[[], None]) -> None:
        map_concurrently(study.spark, lambda step: step(), steps)

    def persist_promo_day_tables() -> None:
        use_promo_base(
            study, written(promo_sales_with_buyer(study), f"{folder}/promo_base")
        )
        run_in_parallel(persist_order_tables, persist_buyer_tables)

    def persist_order_tables() -> None:
        # Use a subfolder: an export with fingerprints already has a table of this name in `folder`.
        study.keep(promo_orders, f"{folder}/baskets")
        materialize_baskets(study, folder)

    def persist_buyer_tables() -> None:
        persist_tables(buyers)
        persist_tables(buyer_orders)
        run_in_parallel(
            lambda: persist_tables(buyer_returns),
            lambda: materialize_purchases(study, folder),
        )

    run_in_parallel(
        persist_promo_day_tables, lambda: persist_tables(observed_days, stock_pairs)
    )
    profiles = buyer_returns(study).join(
        prior_purchases(study), [*CAMPAIGN_KEYS, "user_id"]
    )
    study.provide(buyer_profiles, profiles)


def _program_kpis(export: Export) -> DataFrame:
    section_names = ("executive_campaigns", "sell_through_coverage", "impact_kpis")
    return rollups.roll_up_kpis(*map(export.section, section_names))


def _program_months(export: Export) -> DataFrame:
    return rollups.roll_up_months(export.section("executive_campaigns"))


def _program_buckets(export: Export) -> DataFrame:
    return rollups.roll_up_buckets(export.section("discount_breakdown"))


def _program_users(export: Export) -> DataFrame:
    return rollups.roll_up_users(
        export.section("retention_by_segment"),
        export.section("repeat_purchase"),
        export.study.settings.return_benchmark_pct,
    )


def _program_totals(export: Export) -> DataFrame:
    metrics = rollups.VOLUME_METRICS | {
        "roi": rollups.ROI,
        "net_gmv": money_total("net_gmv"),
    }
    campaigns = join_campaign_sections(
        export.section("impact_core"), export.section("demand_shift")
    )
    return campaigns.agg(*named_columns(**metrics, **rollups.VERDICT_COUNTS))


# The nine main sections of a campaign, each with the columns that it adds to the overview.
MAIN_SECTIONS = {
    impact_kpis: ("gmv", "discount", "buyers", "growth_spend", "maker_spend"),
    cannibalization: ("multiplier",),
    demand_shift: ("net_gmv", "verdict"),
    post_demand: ("sustained_uplift_pct",),
    retention_by_segment: ("returned_30d",),
    repeat_purchase: ("repeat_buyers",),
    cross_basket: ("new_category_gmv",),
    product_sell_through: ("1 AS products_sold",),
    stockout_summary: ("sold_out_pairs",),
}

FULL = Layout(
    sections=index_by_name(
        *MAIN_SECTIONS,
        daily_timeline,
        retention_summary,
        top_companion_categories,
        product_performance,
        sell_through_coverage,
        city_stock,
        live_stock,
        discount_breakdown,
        executive_campaigns,
    ),
    tables={
        "campaign_catalog": lambda export: campaign_catalog.of(export.study),
        "program_kpis": _program_kpis,
        "monthly_rollup": _program_months,
        "program_discount_breakdown": _program_buckets,
        "program_user_metrics": _program_users,
    },
    prepare=_keep_shared_tables,
)

# A lightweight export that needs only order lines and orders.
HEADLINES = Layout(
    sections=index_by_name(impact_core, demand_shift, repeat_purchase),
    tables={"program_totals": _program_totals},
)


def build_overview(export: Export) -> DataFrame:
    """Return one row per stored campaign with the key metrics from each main section."""
    metrics_df = union_by_name(
        *(
            export.section(section.__name__).selectExpr("campaign_id", *columns)
            for section, columns in MAIN_SECTIONS.items()
        )
    )
    agg_exprs = {
        column: f"max({column})" if dtype == "string" else total(column)
        for column, dtype in metrics_df.drop("campaign_id").dtypes
    }
    return (
        union_by_name(export.store.campaigns.select(*CAMPAIGN_KEYS), metrics_df)
        .groupBy("campaign_id")
        .agg(*named_columns(promo_date="max(promo_date)", **agg_exprs))
    )


def export_full(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    as_of: date | None = None,
    force: bool = True,
) -> DataFrame:
    """Publish all campaign sections and program totals, and return the campaign overview.

    With `force`, all campaigns are recomputed from the raw tables. Without it (the daily incremental
    run), stored campaigns that are frozen are skipped. The overview is read back from the store.
    """
    study = Study.open(
        spark, data_dir, replace(settings, as_of=as_of or settings.as_of)
    )
    export = Export(study, FULL, output_dir or fresh_path(spark, "results"))
    export.run(force)
    return build_overview(export)
