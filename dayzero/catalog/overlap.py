"""Detect campaigns that fall within each other's measurement windows."""

from pyspark.sql import DataFrame

from dayzero.functions.dates import Span
from dayzero.functions.expressions import named_columns, total
from dayzero.operators.campaign_set import CAMPAIGN_KEYS, CampaignSet
from dayzero.operators.components import connected_components
from dayzero.operators.joins import union_by_name
from dayzero.operators.masks import build_campaign_bits
from dayzero.sources.workspace import pinned
from dayzero.study import Study, query

OVERLAP_SPAN = Span(-30, 30)


@query
def campaign_overlap_groups(study: Study) -> DataFrame:
    """Group campaigns that contaminate each other's baselines and total their deduplicated sales.

    Two campaigns are linked if they share a product and are at most 30 days apart; each group is a
    connected component. Summing its members' 61-day sales would double-count shared days, so
    `group_gmv` counts each product and day once.
    """
    campaigns = study.campaigns
    components = connected_components(_build_run_edges(campaigns)).withColumnRenamed(
        "node", "campaign_id"
    )
    groups = pinned(
        _count_links(campaigns)
        .join(campaigns.lookup(components), "campaign_id", "left")
        .select(
            "campaign_id",
            "links",
            *named_columns(group_id="coalesce(root, campaign_id)"),
        )
    )
    daily_product_sales = (
        study.product_sales(OVERLAP_SPAN)
        .groupBy("campaign_id", "product_id", "day")
        .agg(*named_columns(gmv="sum(gmv)"))
        .join(campaigns.lookup(groups), "campaign_id")
        .select("group_id", "product_id", "day", "gmv")
        .distinct()
    )
    group_totals = (
        union_by_name(groups, daily_product_sales)
        .groupBy("group_id")
        .agg(*named_columns(group_size="count(campaign_id)", group_gmv=total("gmv")))
    )
    return groups.join(group_totals, "group_id").select(
        "campaign_id", "group_id", "group_size", "links", "group_gmv"
    )


def _build_run_edges(campaigns: CampaignSet) -> DataFrame:
    """Build one edge per campaign and product, preserving the full graph's connected components.

    Each product's campaigns are sessionized into runs, split at gaps of more than 30 days. Each
    campaign gets an edge to the smallest id in its run.
    """
    product_window = "OVER (PARTITION BY product_id ORDER BY promo_date, campaign_id)"
    gap_days = f"datediff(promo_date, lag(promo_date) {product_window})"
    min_campaign_id = "min(campaign_id) OVER (PARTITION BY product_id, run)"
    return (
        campaigns.products.select(
            "*", *named_columns(starts_run=f"{gap_days} > {OVERLAP_SPAN.last}")
        )
        .select("*", *named_columns(run=f"count_if(starts_run) {product_window}"))
        .select(*named_columns(node="campaign_id", neighbour=min_campaign_id))
    )


def _count_links(campaigns: CampaignSet) -> DataFrame:
    """Count each campaign's direct `links`, using bitmasks to avoid enumerating pairs."""
    overlap_masks = (
        campaigns.products.join(build_campaign_bits(campaigns), list(CAMPAIGN_KEYS))
        .select(
            "product_id",
            "word",
            "bit",
            *named_columns(promo_date=f"explode({OVERLAP_SPAN.days()})"),
        )
        .groupBy("product_id", "promo_date", "word")
        .agg(*named_columns(mask="bit_or(bit)"))
    )
    return (
        overlap_masks.join(
            campaigns.lookup(campaigns.products), ["product_id", "promo_date"]
        )
        .groupBy("campaign_id", "word")
        .agg(*named_columns(members="bit_count(bit_or(mask))"))
        .groupBy("campaign_id")
        .agg(*named_columns(links="sum(members) - 1"))
    )
