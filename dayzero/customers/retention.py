"""Channel retention of campaign buyers.

An order on the promo day never counts as a return. Horizons extending past the as-of date use the
available orders, which understates recent campaigns; `retention_summary` flags the mature horizons.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, lit

from dayzero.customers.segments import (
    LAST_PRIOR_ORDER_DAY,
    LOOKBACK,
    SEGMENT_COUNTS,
    classify_segment,
    with_channel_days,
)
from dayzero.functions.arithmetic import pct, ratio, rounded
from dayzero.functions.dates import PROMO_DAY, Span, date_literal
from dayzero.functions.expressions import named_columns, value_if, total
from dayzero.impact.base import (
    buyers,
    get_materialized_buyer_orders,
    promo_order_totals,
    promo_sales,
)
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.operators.joins import union_by_name
from dayzero.sources.workspace import pinned
from dayzero.study import Study, query, shared

HORIZONS = (15, 30, 45, 60)
RETURN_DAYS = 30
NEW_RETURNED = f"count_if(segment = 'NEW' AND days_to_return <= {RETURN_DAYS})"


@shared
def buyer_returns(study: Study) -> DataFrame:
    """Compute the 120-day `segment`, `days_to_return` and `later_orders` per campaign and buyer."""
    span = Span(LOOKBACK.first, max(HORIZONS))
    orders = get_materialized_buyer_orders(study, span)
    return _compute_user_retention(
        with_channel_days(study, buyers(study), span, orders=orders)
    )


@query
def retention_by_segment(study: Study) -> DataFrame:
    """Compute 15-, 30-, 45- and 60-day retention for new, reactivated and existing buyers."""
    return _aggregate_by_segment(buyer_returns(study))


@query
def retention_by_segment_since(study: Study) -> DataFrame:
    """Compute retention by segment using the long lookback, so lapsed users aren't counted as new.

    The cohort is every known user with a promo order, regardless of the order's creation date.
    """
    return _aggregate_by_segment(_compute_long_history_retention(study, max(HORIZONS)))


@query
def retention_summary(study: Study) -> DataFrame:
    """Summarise each campaign's new-buyer retention and acquisition cost per retained buyer.

    `quality_gap` is the new buyers' 30-day return rate minus the benchmark, in percentage points.
    `true_cac` attributes the entire discount to the new buyers who returned.
    """
    settings = study.settings
    combined = union_by_name(
        buyer_returns(study),
        promo_sales(study).select(*CAMPAIGN_KEYS, "discount"),
        study.campaigns.products.select(*CAMPAIGN_KEYS),
    )
    return (
        combined.groupBy(*CAMPAIGN_KEYS)
        .agg(
            *named_columns(
                buyers="count(segment)",
                **SEGMENT_COUNTS,
                new_returned=NEW_RETURNED,
                discount=total("discount"),
            )
        )
        .withColumn("days_since", datediff(lit(settings.as_of), "promo_date"))
        .withColumn("benchmark", lit(settings.return_benchmark_pct))
        .select(
            "campaign_id",
            "buyers",
            "new_buyers",
            *named_columns(
                existing_pct=pct("existing_buyers", "buyers"),
                new_returned="new_returned",
                quality_gap=f"{pct('new_returned', 'new_buyers')} - benchmark",
                true_cac=ratio("greatest(discount, 0)", "new_returned"),
                days_since="days_since",
                **{f"mature_{days}d": f"days_since >= {days}" for days in HORIZONS},
            ),
        )
    )


@query
def new_user_return_30d(study: Study) -> DataFrame:
    """Count each campaign's first-time channel users and those who order again within 30 days.

    Segments use the long lookback and cover every known user with a promo order.
    """
    return study.campaigns.summarise(
        _compute_long_history_retention(study, RETURN_DAYS),
        **SEGMENT_COUNTS,
        new_returned=NEW_RETURNED,
    ).select("*", *named_columns(new_return_pct=pct("new_returned", "new_buyers")))


@query
def organic_return_benchmark(study: Study) -> DataFrame:
    """Compare the 30-day return rates of a campaign's new users and same-day organic new users.

    This measures the benchmark that `retention_summary` takes as a fixed setting. A user is new if
    they placed a channel order on the promo day and none in the previous 120 days, and organic if
    they bought in none of that day's campaigns.

    Counts are to date; rates are null until all 30 days are observed, or if there are no new users.
    Daily cohorts are small, so `pooled_organic_pct` covers the `pooled_organic_new` users of all
    mature promo days. Use that rate as the benchmark, as `pooled_gap` does.
    """
    span = Span(LOOKBACK.first, RETURN_DAYS)
    days_since_promo = f"datediff({date_literal(study.settings.as_of)}, promo_date)"
    channel_orders = study.order_deliveries(PROMO_DAY).filter(
        "is_channel AND user_id IS NOT NULL"
    )
    active_users = channel_orders.select(
        "user_id", *named_columns(promo_date="order_day")
    ).distinct()
    new_user_counts = pinned(
        with_channel_days(study, active_users, span)
        .groupBy("promo_date", "user_id")
        .agg(*named_columns(first_day="min(order_day)", last_day="max(order_day)"))
        .filter("first_day = promo_date")
        .join(buyers(study), ["promo_date", "user_id"], "left")
        .groupBy("promo_date", *named_columns(bought_in="campaign_id"))
        .agg(
            *named_columns(users="count(*)", returned="count_if(last_day > promo_date)")
        )
    )
    mature_organic_counts = new_user_counts.filter(
        f"bought_in IS NULL AND {days_since_promo} >= {RETURN_DAYS}"
    )
    pooled_new, pooled_returned = mature_organic_counts.selectExpr(
        total("users"), total("returned")
    ).first()
    pooled_pct = f"try_divide(100 * {pooled_returned}L, {pooled_new}L)"
    promoted_pct = value_if(
        "try_divide(100 * promoted_returned, promoted_new)", "mature_30d"
    )
    organic_pct = value_if(
        "try_divide(100 * organic_returned, organic_new)", "mature_30d"
    )
    return study.campaigns.summarise(
        study.campaigns.per_campaign(new_user_counts),
        days_observed=f"least(max({days_since_promo}), {RETURN_DAYS})",
        mature_30d=f"max({days_since_promo}) >= {RETURN_DAYS}",
        promoted_new=total("users", "bought_in = campaign_id"),
        promoted_returned=total("returned", "bought_in = campaign_id"),
        organic_new=total("users", "bought_in IS NULL"),
        organic_returned=total("returned", "bought_in IS NULL"),
    ).select(
        "*",
        *named_columns(
            promoted_return_pct=promoted_pct,
            organic_return_pct=organic_pct,
            measured_gap=f"{promoted_pct} - {organic_pct}",
            pooled_organic_new=f"{pooled_new}L",
            pooled_organic_pct=pooled_pct,
            pooled_gap=f"{promoted_pct} - {pooled_pct}",
        ),
    )


def _compute_long_history_retention(study: Study, horizon: int) -> DataFrame:
    order_keys = pinned(promo_order_totals(study).select(*CAMPAIGN_KEYS, "order_id"))
    users = (
        order_keys.join(study.orders_among(order_keys, "order_id"), "order_id")
        .select(*CAMPAIGN_KEYS, "user_id")
        .distinct()
    )
    history_start = study.settings.history_start
    return _compute_user_retention(
        with_channel_days(study, users, Span.until(horizon), history_start)
    )


def _compute_user_retention(daily_orders: DataFrame) -> DataFrame:
    is_return = "order_day > promo_date"
    return daily_orders.groupBy(*CAMPAIGN_KEYS, "user_id").agg(
        *named_columns(
            segment=classify_segment(LAST_PRIOR_ORDER_DAY),
            days_to_return=f"datediff(min({value_if('order_day', is_return)}), promo_date)",
            later_orders=total("orders", is_return),
        )
    )


def _aggregate_by_segment(retention: DataFrame) -> DataFrame:
    return_counts = {
        f"returned_{days}d": f"count_if(days_to_return <= {days})" for days in HORIZONS
    }
    return_rates = {
        f"pct_{days}d": pct(f"returned_{days}d", "cohort_size") for days in HORIZONS
    }
    return (
        retention.groupBy("campaign_id", "segment")
        .agg(
            *named_columns(
                cohort_size="count(*)",
                **return_counts,
                later_orders="sum(later_orders)",
            )
        )
        .select(
            "*",
            *named_columns(
                **return_rates, avg_orders_60d=rounded("later_orders", "cohort_size", 1)
            ),
        )
        .drop("later_orders")
    )
