"""Executive report: short-term program metrics, computed from the raw tables and written as JSON."""

from pyspark.sql import DataFrame, SparkSession

from dayzero.concurrency import map_concurrently
from dayzero.customers.retention import new_user_return_30d
from dayzero.customers.segments import SEGMENT_COUNTS
from dayzero.demand.timeline import observed_days, observed_days_in
from dayzero.functions.arithmetic import pct
from dayzero.functions.dates import RECENT_DAYS, Span
from dayzero.functions.expressions import (
    mean,
    named_columns,
    total,
    totals,
    cast_decimals_to_double,
)
from dayzero.impact.base import promo_sales
from dayzero.impact.funding import discount_breakdown
from dayzero.operators.joins import join_campaign_sections
from dayzero.products.performance import LABEL_COLUMNS
from dayzero.program import rollups
from dayzero.program.scorecards import WEEK_PERIODS, executive_campaigns_7d
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.sources.schemas import BUCKETS
from dayzero.sources.stored_table import StoredTable
from dayzero.sources.workspace import fresh_path, pinned
from dayzero.study import Study
from dayzero.supply.cover import PROGRAM_COVER_METRICS, days_of_inventory
from dayzero.supply.lost_sales import PROGRAM_LOSS_METRICS, campaign_losses

SUMMARY_METRICS = {
    **rollups.VOLUME_METRICS,
    **totals("net_incremental", "net_units", "net_gmv"),
    "roi": rollups.ROI,
    "net_positive_pct": rollups.NET_POSITIVE_PCT,
    "avg_multiplier": mean("multiplier"),
    **rollups.VERDICT_COUNTS,
    **{name: PROGRAM_LOSS_METRICS[name] for name in ("lost_gmv", "lost_gmv_pct")},
    **{
        name: PROGRAM_COVER_METRICS[name]
        for name in ("avg_doi_pre", "avg_doi_post", "campaigns_at_risk")
    },
    **totals(*SEGMENT_COUNTS, "new_returned"),
    "new_return_pct": pct(total("new_returned"), total("new_buyers")),
}


def build_report_rows(study: Study) -> DataFrame:
    """Return all report metrics for each campaign, including planned campaigns.

    Order lines are scanned three times: for promo-day sales, for daily sales of the promoted
    products around the promo days, and for warehouse order volumes.
    """
    study = study.with_planned
    report_span = Span.covering(*WEEK_PERIODS.values(), RECENT_DAYS)
    shared_tables = {
        promo_sales: promo_sales(study).drop(*LABEL_COLUMNS),
        observed_days: observed_days_in(study, report_span).drop("orders"),
    }
    for table, df in zip(
        shared_tables, map_concurrently(study.spark, pinned, shared_tables.values())
    ):
        study.provide(table, df)
    return join_campaign_sections(
        study.campaigns.calendar,
        executive_campaigns_7d.of(study),
        campaign_losses(study).drop("gmv"),
        days_of_inventory.of(study),
        new_user_return_30d.of(study),
        discount_breakdown.of(study).select("campaign_id", *BUCKETS),
    )


def executive_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Summarize seven-day value, inventory cover, lost sales and user acquisition in one row.

    Writes the JSON tables `campaigns`, `months`, `buckets` and `summary`. Only `campaigns` reads
    the fact tables; the others are aggregated from it, so they always reconcile with it.
    """
    output_dir = output_dir or fresh_path(spark, "report")

    def publish(name: str, df: DataFrame) -> DataFrame:
        return StoredTable.publish(df, f"{output_dir}/{name}", file_format="json")

    campaigns = publish(
        "campaigns", build_report_rows(Study.open(spark, data_dir, settings))
    )
    aggregates = {
        "summary": campaigns.agg(*named_columns(**SUMMARY_METRICS)),
        "months": rollups.roll_up_months(campaigns, net="net_incremental"),
        "buckets": campaigns.agg(*named_columns(**totals(*BUCKETS))),
    }
    summary, *_ = map_concurrently(
        spark,
        lambda name: publish(name, cast_decimals_to_double(aggregates[name])),
        aggregates,
    )
    return summary
