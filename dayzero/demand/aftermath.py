"""Sustained demand uplift in the two weeks after a campaign."""

from pyspark.sql import DataFrame

from dayzero.demand.timeline import (
    windowed_baseline,
    daily_mean,
    observed_days,
    period_totals,
)
from dayzero.functions.arithmetic import Mean
from dayzero.functions.dates import DAY_INDEX, PROMO_DAY, RECENT_DAYS, Span
from dayzero.functions.expressions import (
    Sql,
    distinct_count,
    mean,
    named_columns,
    value_if,
    total,
    totals,
)
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.study import Study, query, shared

FORTNIGHT_AFTER = Span(1, 14)
BOTH_FORTNIGHTS = Span.covering(RECENT_DAYS, FORTNIGHT_AFTER)
SUSTAINED_FROM_PCT = 105
NORMAL_UP_TO_PCT = 120
AMOUNTS = totals("gmv", "units")
CAMPAIGN_DAY = [*CAMPAIGN_KEYS, "day"]


@query
def post_demand(study: Study) -> DataFrame:
    """Compare daily sales in the two weeks after a campaign with the two weeks before it.

    Sustained uplift below 5% sets `is_just_a_peak`. `days_to_normalize` is the 1-based position,
    among observed post-campaign days, of the first day at or below 120% of the baseline.
    """
    baseline = daily_mean("recent", "gmv")
    post_mean = daily_mean("after", "gmv")
    is_elevated = Mean("later.gmv").is_above(NORMAL_UP_TO_PCT, baseline)
    first_normal_position = (
        f"array_position(transform(later_days, later -> {is_elevated}), false)"
    )
    return period_totals(
        study,
        {"recent": RECENT_DAYS, "after": FORTNIGHT_AFTER},
        later_days=f"sort_array(collect_list({value_if('struct(day, gmv)', FORTNIGHT_AFTER.holds())}))",
    ).select(
        "campaign_id",
        *named_columns(
            baseline_gmv=baseline.value,
            baseline_units=daily_mean("recent", "units").value,
            post_avg_gmv=post_mean.value,
            post_avg_units=daily_mean("after", "units").value,
            incremental_gmv=f"promo_gmv - {baseline.value}",
            sustained_uplift_pct=post_mean.change_from(baseline),
            is_just_a_peak=f"recent_gmv <= 0 OR {post_mean.is_below(SUSTAINED_FROM_PCT, baseline)}",
            days_to_normalize=f"int(nullif({first_normal_position}, 0))",
        ),
    )


@query
def post_demand_users(study: Study) -> DataFrame:
    """Compute mean buyers of promoted products per observed day before, on and after the promo day.

    More users afterwards indicate a larger customer base, not just larger purchases per customer.
    """
    return study.campaigns.summarise(
        _get_daily_totals_with_users(study),
        baseline_users=mean("users", RECENT_DAYS.holds()),
        promo_users=total("users", PROMO_DAY.holds()),
        post_avg_users=mean("users", FORTNIGHT_AFTER.holds()),
    )


@query
def post_demand_curve(study: Study) -> DataFrame:
    """Return daily sales and users for two weeks before and after a campaign (baseline = 100)."""
    return _get_daily_totals_with_users(study).select(
        "campaign_id",
        *named_columns(day_index=DAY_INDEX),
        "gmv",
        "units",
        "orders",
        "users",
        *named_columns(
            gmv_pct=Mean("gmv").pct_of(windowed_baseline("gmv", RECENT_DAYS)),
            users_pct=Mean("users").pct_of(windowed_baseline("users", RECENT_DAYS)),
        ),
    )


@shared
def fortnight_orders(study: Study) -> DataFrame:
    """Return distinct orders with promoted product sales per campaign and `day` in both fortnights."""
    return (
        study.product_sales(BOTH_FORTNIGHTS)
        .select(*CAMPAIGN_DAY, "order_id")
        .distinct()
    )


def _get_daily_totals_with_users(study: Study) -> DataFrame:
    """Return sales totals, order counts and user counts per campaign and day.

    If `fortnight_orders` is materialized, amounts come from the timeline and aren't shuffled by order.
    """
    if (materialized_orders := study.provided(fortnight_orders)) is None:
        sales = study.product_sales(BOTH_FORTNIGHTS)
        order_totals = sales.groupBy(*CAMPAIGN_DAY, "order_id").agg(
            *named_columns(**AMOUNTS)
        )
        return _aggregate_by_day(
            order_totals,
            study.orders(BOTH_FORTNIGHTS, "user_id IS NOT NULL"),
            **AMOUNTS,
        )
    daily_counts = _aggregate_by_day(
        materialized_orders,
        study.orders_among(materialized_orders, "order_id", BOTH_FORTNIGHTS),
    )
    return daily_counts.join(
        observed_days(study).select(*CAMPAIGN_DAY, *AMOUNTS), CAMPAIGN_DAY
    )


def _aggregate_by_day(
    sold: DataFrame, orders: DataFrame, **amount_aggs: Sql
) -> DataFrame:
    user_count = distinct_count("user_id", BOTH_FORTNIGHTS.holds("order_day"))
    return (
        sold.join(orders, "order_id", "left")
        .groupBy(*CAMPAIGN_DAY)
        .agg(*named_columns(**amount_aggs, orders="count(*)", users=user_count))
    )
