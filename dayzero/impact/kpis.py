"""Promo-day KPIs for each campaign."""

from pyspark.sql import DataFrame

from dayzero.basket.companions import basket_totals
from dayzero.customers.habits import BUYER_CLASS_COUNTS, prior_purchases
from dayzero.customers.segments import SEGMENT_COUNTS, with_segment
from dayzero.functions.arithmetic import change_pct, money_ratio, pct, ratio
from dayzero.functions.expressions import distinct_count, named_columns
from dayzero.impact.base import TOTALS, promo_order_totals, promo_orders
from dayzero.impact.funding import funding_split
from dayzero.operators.joins import join_campaign_sections
from dayzero.study import Study, query, shared

EFFICIENCY_METRICS = {
    "cac": ratio("discount", "buyers"),
    "roi": money_ratio("gmv", "discount"),
}


@shared
def buyer_profiles(study: Study) -> DataFrame:
    """Return `segment` and `prior_orders` of the promoted products per campaign and buyer."""
    return with_segment(study, prior_purchases(study))


def promo_day_totals(study: Study) -> DataFrame:
    """Aggregate promo-day amounts and order counts per campaign, using only the order lines."""
    return study.campaigns.summarise(promo_order_totals(study), **TOTALS)


@query
def impact_core(study: Study) -> DataFrame:
    """Return promo-day sales, discount, orders, buyers and efficiency metrics per campaign.

    `cac` is the discount per buyer and `roi` is sales per unit of discount. Sales without a known
    buyer are included in every aggregate except `buyers`.
    """
    return study.campaigns.summarise(
        promo_orders(study), **TOTALS, buyers=distinct_count("user_id")
    ).select("*", *named_columns(**EFFICIENCY_METRICS))


@query
def impact_kpis(study: Study) -> DataFrame:
    """Return one row of promo-day KPIs per campaign: totals, buyer mix, funding and basket uplift.

    `basket_roi` attributes the full value of the promo orders to the discount, not just the
    promoted products. `roi_gain_pct` is its percentage increase over `roi`.
    """
    buyer_mix = study.campaigns.summarise(
        buyer_profiles(study),
        buyers="count(user_id)",
        **SEGMENT_COUNTS,
        **BUYER_CLASS_COUNTS,
    )
    return join_campaign_sections(
        basket_totals(study), buyer_mix, funding_split.of(study)
    ).select(
        "campaign_id",
        *TOTALS,
        "buyers",
        *SEGMENT_COUNTS,
        "growth_spend",
        "maker_spend",
        "companion_gmv",
        "basket_gmv",
        "orders_with_companion",
        *BUYER_CLASS_COUNTS,
        *named_columns(
            **EFFICIENCY_METRICS,
            basket_roi=money_ratio("basket_gmv", "discount"),
            basket_uplift_pct=pct("companion_gmv", "gmv"),
            companion_pct=pct("orders_with_companion", "orders"),
            roi_gain_pct=(
                f"IF(discount > 0 AND basket_gmv > gmv, {change_pct('gmv', 'basket_gmv')}, 0)"
            ),
        ),
    )
