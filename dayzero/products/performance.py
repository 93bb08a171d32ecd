"""Promo-day sales and discounts of each promoted product."""

from pyspark.sql import DataFrame

from dayzero.functions.arithmetic import pct, rounded
from dayzero.functions.expressions import distinct_count, named_columns, total, totals
from dayzero.impact.base import AMOUNTS, promo_sales
from dayzero.study import Study, query

PRODUCT_KEYS = ["campaign_id", "product_id"]
LABEL_COLUMNS = ("product_name", "brand", "category")


@query
def product_performance(study: Study) -> DataFrame:
    """Compute promo-day metrics for each promoted product with sales.

    Product labels are spelled inconsistently across order lines, so the maximum value is used to
    keep the result deterministic.
    """
    sales_df = promo_sales(study)
    # Aggregate labels separately: they can be long, and distinct counts expand each input row.
    label_aggs = {label: f"coalesce(max({label}), '')" for label in LABEL_COLUMNS}
    labels_df = sales_df.groupBy(*PRODUCT_KEYS).agg(*named_columns(**label_aggs))
    metrics = AMOUNTS | {
        "orders": distinct_count("order_id"),
        "warehouses_sold": distinct_count("warehouse_id"),
    }
    return (
        sales_df.groupBy(*PRODUCT_KEYS)
        .agg(*named_columns(**metrics))
        .join(labels_df, PRODUCT_KEYS, "left")
        .select(
            *PRODUCT_KEYS,
            *LABEL_COLUMNS,
            *metrics,
            *named_columns(
                avg_price=f"coalesce({rounded('gmv', 'units', 2)}, 0)",
                discount_pct=pct("discount", "gmv"),
            ),
        )
    )


@query
def product_discount_depth(study: Study) -> DataFrame:
    """Compute each product's discount depth on its discounted order lines.

    A promotion limited to some cities or users leaves many lines at full price, so the overall
    discount rate understates the offer.
    """
    depth_pct = rounded("100 * sum(discount)", "sum(discounted_gmv)", 1)
    return (
        promo_sales(study)
        .groupBy(*PRODUCT_KEYS, "order_id")
        .agg(
            *named_columns(
                discount=total("discount"),
                discounted_gmv=total("gmv", "discount > 0"),
                has_discount="any(discount > 0)",
            )
        )
        .groupBy(*PRODUCT_KEYS)
        .agg(
            *named_columns(
                **totals("discount", "discounted_gmv"),
                depth_pct=f"coalesce({depth_pct}, 0)",
                orders="count(*)",
                orders_with_discount="count_if(has_discount)",
            )
        )
    )


@query
def campaign_product_summary(study: Study) -> DataFrame:
    """Compute the number of products sold and the GMV-weighted discount rate per campaign.

    The rate is undefined for products without positive GMV, so their discounts are excluded.
    """
    return study.campaigns.summarise(
        product_performance.of(study),
        products_sold="count(product_id)",
        **totals("gmv", "units"),
        weighted_discount_pct=pct(total("discount", "gmv > 0"), total("gmv")),
    )
