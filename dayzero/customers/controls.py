"""Control group analyses comparing buyers with non-buyers active in the same period.

A control group covers nearly the whole user base. To avoid materializing one per campaign, the
comparisons aggregate all users once per promo day and subtract each campaign's buyers.
"""

from pyspark.sql import DataFrame

from dayzero.functions.arithmetic import change_pct
from dayzero.functions.dates import Span
from dayzero.functions.expressions import named_columns, total, totals
from dayzero.impact.base import buyers
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.operators.joins import left_join_where, union_by_name
from dayzero.operators.ranking import sample_per_group
from dayzero.operators.skew import repartition_by_size
from dayzero.sources.workspace import materialize_to_temp
from dayzero.stores.activity import count_daily_user_orders
from dayzero.study import Study, query

CONTROL_GROUP_SIZE = 3_000
STOCKPILING_DAYS = 7
STOCKPILING_GAP_PCT = 10
MATCHING_DAYS = 30
TOP_LEVEL = 5


@query
def control_group_sample(study: Study) -> DataFrame:
    """Deterministically sample up to 3,000 users per campaign who ordered in the preceding week.

    The campaign's own buyers are excluded. All other active users are sampled uniformly, regardless
    of order frequency; `eligible_users` is their count before sampling.
    """
    campaigns = study.campaigns
    week_before = Span(-STOCKPILING_DAYS, -1)
    join_keys = ["promo_date", "user_id"]
    orders = study.order_deliveries(week_before).filter("user_id IS NOT NULL")
    buyer_campaigns = (
        buyers(study)
        .groupBy(*join_keys)
        .agg(*named_columns(bought_in="collect_set(campaign_id)"))
    )
    active_users = (
        campaigns.near(orders, week_before, "order_day")
        .select(*join_keys)
        .distinct()
        .join(buyer_campaigns, join_keys, "left")
    )
    eligible_users = campaigns.per_campaign(active_users).filter(
        "array_contains(bought_in, campaign_id) IS NOT TRUE"
    )
    sample = sample_per_group(
        eligible_users, "campaign_id", "user_id", CONTROL_GROUP_SIZE, campaigns.lookup
    )
    return sample.withColumnRenamed("group_size", "eligible_users")


@query
def stockpiling_test(study: Study) -> DataFrame:
    """Test whether buyers' orders fell more than non-buyers' in the week after a campaign.

    Controls are all other users with an order in the week before. A drop more than ten percentage
    points larger among buyers indicates stockpiling rather than increased consumption.
    """
    span = Span(-STOCKPILING_DAYS, STOCKPILING_DAYS)
    user_order_counts, buyer_order_counts = _count_pre_post_orders(
        study, study.order_deliveries(span), span
    )
    active_totals = user_order_counts.groupBy("promo_date").agg(
        *named_columns(
            active="count(*)", active_before="sum(before)", active_after="sum(after)"
        )
    )
    counts = study.campaigns.summarise(
        union_by_name(buyer_order_counts, study.campaigns.per_campaign(active_totals)),
        buyers="count(user_id)",
        controls=f"{total('active')} - count_if(before > 0)",
        buyer_before=total("before"),
        buyer_after=total("after"),
        control_before=f"{total('active_before')} - {total('before')}",
        control_after=f"{total('active_after')} - {total('after', 'before > 0')}",
    )
    # Compare both changes over a common denominator, using decimals to avoid overflow.
    buyer_denominator = "CAST(greatest(buyer_before, 1) AS DECIMAL(19))"
    control_denominator = "CAST(greatest(control_before, 1) AS DECIMAL(19))"
    gap_numerator = f"""
        IF(buyer_before > 0, buyer_after - buyer_before, 0) * {control_denominator}
        - (control_after - control_before) * {buyer_denominator}
    """
    threshold = f"-{STOCKPILING_GAP_PCT} * {buyer_denominator} * {control_denominator}"
    return counts.select(
        "*",
        *named_columns(
            buyer_change_pct=change_pct("buyer_before", "buyer_after"),
            control_change_pct=change_pct("control_before", "control_after"),
            is_stockpiling=f"100 * ({gap_numerator}) < {threshold}",
        ),
    )


@query
def matched_control_lift(study: Study) -> DataFrame:
    """Estimate incremental channel orders per buyer in the 30 days after a campaign.

    Heavy users are more likely both to buy a promotion and to order afterwards. To control for this,
    buyers are matched to non-buyers with the same order count in the previous 30 days, with five
    or more orders forming one stratum. The means are null if no buyer has matching controls.
    """
    span = Span(-MATCHING_DAYS, MATCHING_DAYS)
    channel_orders = study.order_deliveries(span).filter("is_channel")
    user_order_counts, buyer_order_counts = _count_pre_post_orders(
        study, channel_orders, span
    )
    stratum = f"least(before, {TOP_LEVEL})"
    user_strata = user_order_counts.groupBy(
        "promo_date", *named_columns(level=stratum)
    ).agg(*named_columns(users="count(*)", user_orders="sum(after)"))
    matched_strata = (
        buyer_order_counts.groupBy(*CAMPAIGN_KEYS, *named_columns(level=stratum))
        .agg(*named_columns(matched_buyers="count(*)", buyer_orders="sum(after)"))
        .join(user_strata, ["promo_date", "level"])
        .filter("users > matched_buyers")
    )
    control_mean = "(user_orders - buyer_orders) / (users - matched_buyers)"
    return study.campaigns.summarise(
        matched_strata,
        **totals("matched_buyers"),
        buyer_avg_orders="sum(buyer_orders) / sum(matched_buyers)",
        control_avg_orders=f"sum(matched_buyers * ({control_mean})) / sum(matched_buyers)",
    ).select(
        "*",
        *named_columns(extra_orders_per_buyer="buyer_avg_orders - control_avg_orders"),
    )


def _count_pre_post_orders(
    study: Study, deliveries: DataFrame, span: Span
) -> tuple[DataFrame, DataFrame]:
    """Count orders `before` and `after` the promo day, per previously active user and per buyer.

    Daily counts are partitioned by user before they fan out to nearby promo days, so the expanded
    rows are aggregated without a shuffle. Spark cannot estimate the fan-out, so the expanded rows
    are counted first to determine the number of partitions.
    """
    # Only one join below implies this filter; applying it up front lets both reuse the same shuffle.
    daily_orders = materialize_to_temp(count_daily_user_orders(deliveries)).filter(
        "user_id IS NOT NULL AND order_day IS NOT NULL"
    )
    daily_orders = repartition_by_size(
        daily_orders,
        study.campaigns.near(daily_orders, span, "order_day").count(),
        "user_id",
    )
    period_aggs = {
        "before": total("orders", "order_day < promo_date"),
        "after": total("orders", "order_day > promo_date"),
    }
    user_order_counts = (
        study.campaigns.near(daily_orders, span, "order_day")
        .groupBy("promo_date", "user_id")
        .agg(*named_columns(**period_aggs))
        .filter("before > 0")
    )
    buyer_order_counts = (
        left_join_where(
            buyers(study), daily_orders, ["user_id"], span.holds("order_day")
        )
        .groupBy(*CAMPAIGN_KEYS, "user_id")
        .agg(*named_columns(**period_aggs))
    )
    return user_order_counts, buyer_order_counts
