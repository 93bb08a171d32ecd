"""Lifetime value of campaign buyers relative to the discount they received."""

from pyspark.sql import DataFrame

from dayzero.customers.retention import buyer_returns
from dayzero.customers.segments import with_segment
from dayzero.functions.dates import Span, date_literal
from dayzero.functions.expressions import named_columns, value_if, total, totals
from dayzero.impact.base import materialize_orders_for_buyers, promo_orders
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.operators.joins import left_join_where
from dayzero.operators.narrowing import bloom_filter_by_key
from dayzero.sources.workspace import pinned
from dayzero.study import Study, query

VALUE_DAYS = Span(1, 60)


@query
def buyer_lifetime_value(study: Study) -> DataFrame:
    """Compute 60-day post-campaign channel spend for new, reactivated and existing buyers.

    All sales in their channel orders are included, regardless of product or booking date.
    Buyers who never return count as 0 in `avg_ltv_60d`. That mean and `ltv_to_discount` (subsequent
    sales per unit of promo discount) are null until the 60 days have passed.
    """
    discounts = (
        promo_orders(study)
        .filter("user_id IS NOT NULL")
        .groupBy(*CAMPAIGN_KEYS, "user_id")
        .agg(*named_columns(promo_discount=total("discount")))
    )
    if (retention := study.provided(buyer_returns)) is None:
        cohort = pinned(with_segment(study, discounts))
    else:
        cohort = pinned(discounts.join(retention, [*CAMPAIGN_KEYS, "user_id"]))
    post_sales = _get_channel_sales(study, cohort)
    as_of_date = date_literal(study.settings.as_of)
    return (
        left_join_where(cohort, post_sales, ["user_id"], VALUE_DAYS.holds("order_day"))
        .groupBy(*CAMPAIGN_KEYS, "user_id", "segment", "promo_discount")
        .agg(
            *named_columns(
                days="count(order_day)",
                gmv_60d=total("gmv"),
                discount_60d=total("discount"),
            )
        )
        .groupBy(*CAMPAIGN_KEYS, "segment")
        .agg(
            *named_columns(
                cohort_size="count(*)",
                promo_discount=total("promo_discount"),
                spenders="count_if(days > 0)",
                **totals("gmv_60d", "discount_60d"),
                mature_60d=f"date_add(promo_date, {VALUE_DAYS.last}) <= {as_of_date}",
            )
        )
        .select(
            "*",
            *named_columns(
                avg_ltv_60d=value_if("double(gmv_60d) / cohort_size", "mature_60d"),
                ltv_to_discount=value_if(
                    "double(gmv_60d) / double(promo_discount)",
                    "mature_60d AND promo_discount > 0",
                ),
            ),
        )
        .drop("promo_date")
    )


def _get_channel_sales(study: Study, cohort: DataFrame) -> DataFrame:
    """Aggregate sales from the cohort's channel orders by user and order day."""
    amount_aggs = named_columns(**totals("gmv", "discount"))
    orders = materialize_orders_for_buyers(study, cohort, VALUE_DAYS, "is_channel")
    return (
        bloom_filter_by_key(study.sales(), orders, "order_id")
        .groupBy("order_id")
        .agg(*amount_aggs)
        .join(orders, "order_id")
        .groupBy("user_id", "order_day")
        .agg(*amount_aggs)
    )
