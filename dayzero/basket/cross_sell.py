"""Classify companion purchases as cross-sell or habitual."""

from pyspark.sql import DataFrame

from dayzero.basket.companions import companion_sales_with_buyer
from dayzero.functions.arithmetic import pct
from dayzero.functions.dates import Span
from dayzero.functions.expressions import distinct_count, named_columns, total
from dayzero.impact.base import buyers, materialize_orders_for_buyers, promo_orders
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.operators.joins import union_by_name
from dayzero.operators.masks import build_day_masks, build_promo_date_bits
from dayzero.operators.narrowing import bloom_filter_by_key
from dayzero.sources.workspace import pinned
from dayzero.study import Study, query

HABIT_DAYS = Span(-60, -1)


@query
def cross_basket(study: Study) -> DataFrame:
    """Split known buyers' companion sales into habitual and new categories.

    A category is habitual if the buyer ordered from it in the previous 60 days, in any store and
    including cancelled lines. Only sales in new categories can be attributed to the campaign.
    """
    if study.provided(promo_orders) is None:
        # Materialize once, since both companion sales and buyers derive from the promo orders.
        study.provide(promo_orders, pinned(promo_orders(study)))
    purchases = pinned(
        companion_sales_with_buyer(study)
        .filter("user_id IS NOT NULL AND category IS NOT NULL")
        .groupBy(*CAMPAIGN_KEYS, "user_id", "category")
        .agg(*named_columns(gmv="sum(gmv)"))
    )
    classified_purchases = (
        purchases.join(build_promo_date_bits(study.campaigns), "promo_date")
        .join(
            _build_habit_masks(study, purchases),
            ["user_id", "category", "word"],
            "left",
        )
        .select("*", *named_columns(is_habitual="coalesce(mask & bit, 0) != 0"))
    )
    return study.campaigns.summarise(
        union_by_name(
            classified_purchases,
            buyers(study).select("campaign_id", *named_columns(buyer_id="user_id")),
        ),
        buyers="count(buyer_id)",
        users_with_companion=distinct_count("user_id"),
        companion_gmv=total("gmv"),
        habitual_gmv=total("gmv", "is_habitual"),
        new_category_gmv=total("gmv", "NOT is_habitual"),
        categories=distinct_count("category"),
        new_categories=distinct_count("category", "NOT is_habitual"),
    ).select(
        "*",
        *named_columns(
            penetration_pct=pct("users_with_companion", "buyers"),
            habitual_pct=pct("habitual_gmv", "companion_gmv"),
            cross_sell_pct=pct("new_category_gmv", "companion_gmv"),
        ),
    )


def _build_habit_masks(study: Study, purchases: DataFrame) -> DataFrame:
    """Build a bitmask of the promo dates on which each user-category in `purchases` is habitual.

    Before the shuffle, orders are filtered to the relevant users and days, and lines to those
    orders. Lines in categories that the user did not buy as a companion are pruned right after the
    join. Nothing depends on the join's partitioning, so Spark can split skewed orders.
    """
    campaigns = study.campaigns
    orders = materialize_orders_for_buyers(study, purchases, HABIT_DAYS)
    lines = (
        bloom_filter_by_key(study.booked_lines(HABIT_DAYS), orders, "order_id")
        .filter("category IS NOT NULL")
        .select("order_id", "category", "day")
    )
    user_category_hash = named_columns(pair="xxhash64(user_id, category)")
    user_lines = lines.join(orders, "order_id").select("*", *user_category_hash)
    return (
        bloom_filter_by_key(user_lines, purchases.select(*user_category_hash), "pair")
        .join(build_day_masks(campaigns, HABIT_DAYS), "day")
        .join(
            build_day_masks(campaigns, HABIT_DAYS, "order_day"), ["order_day", "word"]
        )
        .groupBy("user_id", "category", "word")
        .agg(*named_columns(mask="bit_or(day_mask & order_day_mask)"))
    )
