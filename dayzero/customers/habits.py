"""Prior and repeat purchases of promoted products by campaign buyers.

Each analysis scans the products' order lines and the orders once, identifying buyers and
aggregating their other purchases in the same pass.
"""

from pyspark.sql import DataFrame

from dayzero.functions.arithmetic import pct
from dayzero.functions.dates import PROMO_DAY, Span
from dayzero.functions.expressions import Sql, named_columns, total, totals
from dayzero.impact.base import buyers, get_materialized_buyer_orders
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.operators.narrowing import bloom_filter_by_key
from dayzero.sources.workspace import materialize_to_temp, written
from dayzero.study import Study, query, shared

PRIOR_DAYS = Span(-120, -1)
REPEAT_DAYS = Span(1, 60)

# Buyer counts, bucketed by the number of prior orders containing a promoted product.
BUYER_CLASS_COUNTS = {
    "new_to_product": "count_if(prior_orders = 0)",
    "occasional": "count_if(prior_orders IN (1, 2))",
    "frequent": "count_if(prior_orders >= 3)",
}

# Two-stage aggregation: order lines by order, then orders by user.
PRIOR_PER_ORDER = {"sold_before": f"any({PRIOR_DAYS.holds()})"}
PRIOR_PER_USER = {
    "prior_orders": f"count_if(sold_before AND {PRIOR_DAYS.holds('order_day')})"
}

_FULL_PRICE = f"{REPEAT_DAYS.holds()} AND discount <= 0"
_DISCOUNTED = f"{REPEAT_DAYS.holds()} AND discount > 0"
_AFTER_START = "created_at > CAST(promo_date AS TIMESTAMP_NTZ)"
REPEAT_PER_ORDER = {
    "has_full_price": f"any({_FULL_PRICE})",
    "has_discounted": f"any({_DISCOUNTED})",
    "full_price_gmv": total("gmv", _FULL_PRICE),
    "discounted_gmv": total("gmv", _DISCOUNTED),
}
REPEAT_PER_USER = {
    "repeat_orders": f"count_if({_AFTER_START} AND (has_full_price OR has_discounted))",
    "repeat_gmv": total("full_price_gmv + discounted_gmv", _AFTER_START),
    "full_price_orders": f"count_if({_AFTER_START} AND has_full_price)",
    "discounted_orders": f"count_if({_AFTER_START} AND has_discounted)",
    "full_price_gmv": total("full_price_gmv", _AFTER_START),
    "discounted_gmv": total("discounted_gmv", _AFTER_START),
}


@shared
def prior_purchases(study: Study) -> DataFrame:
    """Count `prior_orders` containing promoted products, per campaign and buyer."""
    span = Span.covering(PRIOR_DAYS, PROMO_DAY)
    return _aggregate_by_buyer(
        study, study.product_sales(span), span, PRIOR_PER_ORDER, PRIOR_PER_USER
    )


@shared
def later_purchases(study: Study) -> DataFrame:
    """Aggregate full-price and discounted repeat orders and sales per campaign and buyer."""
    span = Span.covering(PROMO_DAY, REPEAT_DAYS)
    return _aggregate_by_buyer(
        study, study.product_sales(span), span, REPEAT_PER_ORDER, REPEAT_PER_USER
    )


def materialize_purchases(study: Study, output_dir: str) -> None:
    """Materialize prior and later purchases with a single join of order lines and orders.

    If `buyer_orders` is materialized, lines of other orders are filtered out at the scan. The rest
    are joined to orders before campaigns, so only rows for a user's own campaigns go downstream.
    """
    span = Span.covering(PRIOR_DAYS, REPEAT_DAYS)
    per_order = PRIOR_PER_ORDER | REPEAT_PER_ORDER
    per_user = PRIOR_PER_USER | REPEAT_PER_USER
    if (orders := get_materialized_buyer_orders(study, span)) is None:
        purchases = _aggregate_by_buyer(
            study, study.product_sales(span), span, per_order, per_user
        )
    else:
        buyer_key = named_columns(member="xxhash64(campaign_id, user_id)")
        items = study.campaigns.match(
            _get_orders_with_promoted_items(study, orders, span), span
        )
        buyer_items = bloom_filter_by_key(
            items.select("*", *buyer_key), buyers(study).select(*buyer_key), "member"
        )
        user_orders = _aggregate_by_order(
            buyer_items, per_order, "user_id", "order_day", "created_at"
        )
        purchases = _aggregate_by_user(user_orders, span, per_user)
    materialized_purchases = written(purchases, f"{output_dir}/purchases")
    study.provide(prior_purchases, materialized_purchases)
    study.provide(later_purchases, materialized_purchases)


@query
def product_buyer_class(study: Study) -> DataFrame:
    """Count new, occasional and frequent buyers of the promoted products, with a 120-day lookback.

    A campaign that sells mostly to frequent buyers subsidises sales it would have had anyway.
    """
    return study.campaigns.summarise(
        prior_purchases(study), buyers="count(user_id)", **BUYER_CLASS_COUNTS
    ).select(
        "*",
        *named_columns(
            **{f"{name}_pct": pct(name, "buyers") for name in BUYER_CLASS_COUNTS}
        ),
    )


@query
def product_buyer_class_all_time(study: Study) -> DataFrame:
    """Count new, occasional and frequent buyers of the promoted products over the full history.

    Cancelled lines are included because they show that the user already knew the product.
    """
    campaigns = study.campaigns
    buyer_order_counts = _aggregate_by_buyer(
        study,
        campaigns.match_any_day(study.booked_lines()),
        Span.until(PROMO_DAY.last),
        per_order={},
        per_user={"prior_orders": "count_if(order_day < promo_date)"},
    )
    return campaigns.summarise(
        buyer_order_counts, buyers="count(user_id)", **BUYER_CLASS_COUNTS
    )


@query
def repeat_purchase(study: Study) -> DataFrame:
    """Compute the 60-day repeat purchase rate and full-price share for the promoted products.

    Repurchasing at full price indicates a new habit. Discounts are evaluated per line, so an
    order can count as both full price and discounted. An order placed during the promo day whose
    lines were booked later also counts as a repeat.
    """
    return study.campaigns.summarise(
        later_purchases(study),
        buyers="count(user_id)",
        repeat_buyers="count_if(repeat_orders > 0)",
        **totals(*REPEAT_PER_USER),
    ).select(
        "*",
        *named_columns(
            repeat_rate_pct=pct("repeat_buyers", "buyers"),
            full_price_pct=pct("full_price_orders", "repeat_orders"),
        ),
    )


def _aggregate_by_buyer(
    study: Study,
    lines: DataFrame,
    span: Span,
    per_order: dict[str, Sql],
    per_user: dict[str, Sql],
) -> DataFrame:
    """Aggregate promoted product lines by order, then by user, and filter to campaign buyers.

    Only orders created within the span are included.
    """
    order_metrics = materialize_to_temp(_aggregate_by_order(lines, per_order))
    user_orders = order_metrics.join(
        study.orders_among(order_metrics, "order_id", span), "order_id"
    )
    return _aggregate_by_user(user_orders, span, per_user)


def _get_orders_with_promoted_items(
    study: Study, orders: DataFrame, span: Span
) -> DataFrame:
    """Join materialized orders to their `gmv` per promoted product, day and 0/1 `discount` flag."""
    sales = study.campaigns.matched_by_any(study.sales(span), span)
    discount_flag = named_columns(discount="int(discount > 0)")
    return (
        bloom_filter_by_key(sales, orders, "order_id")
        .groupBy("order_id", "product_id", "day", "count_to_gmv", *discount_flag)
        .agg(*named_columns(gmv="sum(gmv)"))
        .join(orders, "order_id")
    )


def _aggregate_by_order(
    lines: DataFrame, per_order: dict[str, Sql], *header_cols: str
) -> DataFrame:
    is_promo_sale = f"count_to_gmv AND {PROMO_DAY.holds()}"
    order_aggs = named_columns(has_promo_sale=f"any({is_promo_sale})", **per_order)
    return lines.groupBy(*CAMPAIGN_KEYS, "order_id", *header_cols).agg(*order_aggs)


def _aggregate_by_user(
    user_orders: DataFrame, span: Span, per_user: dict[str, Sql]
) -> DataFrame:
    is_promo_purchase = f"has_promo_sale AND {PROMO_DAY.holds('order_day')}"
    return (
        user_orders.filter(span.holds("order_day"))
        .groupBy(*CAMPAIGN_KEYS, "user_id")
        .agg(*named_columns(is_buyer=f"any({is_promo_purchase})", **per_user))
        .filter("is_buyer")
        .drop("is_buyer")
    )
