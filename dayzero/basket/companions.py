"""Companion sales: the other identified products in a campaign's promo orders."""

from pyspark.sql import DataFrame

from dayzero.functions.arithmetic import pct
from dayzero.functions.dates import BASELINE_WEEKS, PROMO_DAY
from dayzero.functions.expressions import distinct_count, named_columns, total, totals
from dayzero.impact.base import (
    AMOUNTS,
    PROMO_ORDER_KEY,
    TOTALS,
    promo_order_totals,
    promo_orders,
)
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.operators.joins import union_by_name
from dayzero.operators.masks import count_distinct_per_promo_date
from dayzero.operators.narrowing import bloom_filter_by_key
from dayzero.operators.ranking import top_per_group
from dayzero.sources.workspace import fresh_path, written
from dayzero.study import Study, query, shared

TOP_CATEGORIES = 8
TOP_PRODUCTS = 10


@shared
def companion_sales(study: Study) -> DataFrame:
    """Return companion `gmv` by campaign, promo order, product and category.

    Products promoted by other campaigns also count as companions.
    """
    return _get_companion_sales(
        study, promo_order_totals(study).select(*CAMPAIGN_KEYS, "order_id")
    )


@shared
def companion_sales_with_buyer(study: Study) -> DataFrame:
    """Return `companion_sales` with the `user_id` from `promo_orders`."""
    return _get_companion_sales(
        study, promo_orders(study).select(*CAMPAIGN_KEYS, "order_id", "user_id")
    )


@shared
def basket_totals(study: Study) -> DataFrame:
    """Return the promo amounts and `companion_basket` metrics for each campaign.

    Each basket is aggregated once and the promoted part is subtracted, which avoids a self-join
    on order lines.
    """
    baskets = (
        study.sales(PROMO_DAY)
        .groupBy("order_id", *named_columns(promo_date="day"))
        .agg(
            *named_columns(
                basket_gmv=total("gmv"),
                identified_gmv=total("gmv", "product_id IS NOT NULL"),
                identified_lines="count(product_id)",
            )
        )
    )
    return study.campaigns.summarise(
        promo_order_totals(study).join(baskets, PROMO_ORDER_KEY),
        **TOTALS,
        basket_gmv=total("basket_gmv"),
        companion_gmv=total("identified_gmv - gmv"),
        orders_with_companion="count_if(identified_lines > lines)",
    )


def materialize_baskets(study: Study, output_dir: str) -> None:
    """Compute companion sales and basket totals in a single scan of the promo-day order lines.

    `promo_orders` should already be materialized, since it is used to filter out the lines of all
    other orders at scan time.
    """
    orders = promo_orders(study).filter("order_id IS NOT NULL")
    sales = bloom_filter_by_key(study.sales(PROMO_DAY), orders, "order_id")
    non_promoted_sales = _aggregate_non_promoted_sales(
        study, sales, orders.select(*CAMPAIGN_KEYS, "order_id", "user_id")
    )
    non_promoted_sales = written(non_promoted_sales, f"{output_dir}/other_items")
    for table in (companion_sales, companion_sales_with_buyer):
        study.provide(table, non_promoted_sales.filter("product_id IS NOT NULL"))
    non_promoted_totals = non_promoted_sales.groupBy("campaign_id", "order_id").agg(
        *named_columns(
            basket_gmv=total("gmv"),
            companion_gmv=total("gmv", "product_id IS NOT NULL"),
            companions="count(product_id)",
        )
    )
    campaign_totals = study.campaigns.summarise(
        union_by_name(
            orders.select("*", *named_columns(basket_gmv="gmv")),
            non_promoted_totals.drop("order_id"),
        ),
        **TOTALS,
        **totals("basket_gmv", "companion_gmv"),
        orders_with_companion="count_if(companions > 0)",
    )
    study.provide(basket_totals, campaign_totals)


@query
def companion_basket(study: Study) -> DataFrame:
    """Return total basket GMV and companion GMV for each campaign's promo orders.

    Lines with a null product id count only towards `basket_gmv`.
    """
    return basket_totals(study).drop(*AMOUNTS)


@query
def top_companion_categories(study: Study) -> DataFrame:
    """Return each campaign's top eight companion categories by GMV, rounded to whole units."""
    category_totals = (
        companion_sales(study)
        .filter("category IS NOT NULL")
        .groupBy("campaign_id", "category")
        .agg(*named_columns(orders=distinct_count("order_id"), gmv="round(sum(gmv))"))
    )
    return top_per_group(
        category_totals, "campaign_id", "gmv DESC, category", TOP_CATEGORIES
    ).select("campaign_id", "rank_no", "category", "orders", "gmv")


@query
def companion_product_affinity(study: Study) -> DataFrame:
    """Return each campaign's top ten companion products by order count, as bundle candidates.

    Staples appear in many baskets regardless of promotions, so `lift` divides a product's attach
    rate by its share of all orders in the baseline weeks. It is null if the product has no baseline
    sales.
    """
    campaigns = study.campaigns
    promo_order_counts = (
        promo_order_totals(study)
        .groupBy("campaign_id")
        .agg(*named_columns(promo_orders="count(*)"))
    )
    companion_order_counts = (
        companion_sales(study)
        .groupBy(*CAMPAIGN_KEYS, "product_id")
        .agg(*named_columns(orders=distinct_count("order_id")))
    )
    # Materialize the top products first so that per-product baselines are computed only for them.
    top_products = written(
        top_per_group(
            companion_order_counts,
            "campaign_id",
            "orders DESC, product_id",
            TOP_PRODUCTS,
        ),
        fresh_path(study.spark, "leaders"),
    )
    baseline_sales = study.sales(BASELINE_WEEKS)
    top_product_days = top_products.select(
        "product_id", *named_columns(day=f"explode({BASELINE_WEEKS.days()})")
    )
    top_product_days = campaigns.lookup(
        top_product_days, TOP_PRODUCTS * len(BASELINE_WEEKS)
    )
    top_product_sales = baseline_sales.join(
        top_product_days, ["product_id", "day"], "left_semi"
    )
    baseline_product_counts = count_distinct_per_promo_date(
        top_product_sales,
        campaigns,
        BASELINE_WEEKS,
        "order_id",
        by=["product_id"],
        name="usual_orders",
    )
    baseline_total_counts = count_distinct_per_promo_date(
        baseline_sales, campaigns, BASELINE_WEEKS, "order_id", name="all_orders"
    )
    return (
        top_products.join(promo_order_counts, "campaign_id")
        .join(baseline_product_counts, ["promo_date", "product_id"], "left")
        .join(campaigns.lookup(baseline_total_counts), "promo_date", "left")
        .select(
            "campaign_id",
            "rank_no",
            "product_id",
            "orders",
            *named_columns(
                attach_pct=pct("orders", "promo_orders"),
                usual_pct=pct("coalesce(usual_orders, 0)", "all_orders"),
            ),
        )
        .select("*", *named_columns(lift="try_divide(attach_pct, usual_pct)"))
    )


def _get_companion_sales(study: Study, orders: DataFrame) -> DataFrame:
    return _aggregate_non_promoted_sales(
        study, study.sales(PROMO_DAY).filter("product_id IS NOT NULL"), orders
    )


def _aggregate_non_promoted_sales(
    study: Study, sales: DataFrame, orders: DataFrame
) -> DataFrame:
    """Sum GMV in each campaign's orders by product and category, excluding its own products."""
    campaigns = study.campaigns
    group_keys = (
        "order_id",
        *named_columns(promo_date="day"),
        "product_id",
        "category",
    )
    item_totals = sales.groupBy(*group_keys).agg(*named_columns(gmv=total("gmv")))
    return item_totals.join(orders, PROMO_ORDER_KEY).join(
        campaigns.lookup(campaigns.products), ["campaign_id", "product_id"], "left_anti"
    )
