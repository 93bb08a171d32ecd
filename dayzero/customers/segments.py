"""Buyer segmentation (new, reactivated, existing) by order history in the promoted channel."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from dayzero.functions.arithmetic import pct
from dayzero.functions.dates import NeededDays, Span, date_literal
from dayzero.functions.expressions import Sql, named_columns, value_if
from dayzero.impact.base import buyers
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.operators.joins import left_join_where, union_by_name
from dayzero.operators.narrowing import KeyFilter
from dayzero.sources.workspace import pinned
from dayzero.stores.activity import ActivityIndex, count_daily_user_orders
from dayzero.study import Study, query

LOOKBACK = Span(-120, -1)
ACTIVE_DAYS = 30
LAST_PRIOR_ORDER_DAY = f"max({value_if('order_day', 'order_day < promo_date')})"


def classify_segment(last_order_date: Sql, as_of_date: Sql = "promo_date") -> Sql:
    """Build the SQL for a user's segment on a date, given their last order in the lookback."""
    return f"""
        CASE WHEN {last_order_date} IS NULL THEN 'NEW'
             WHEN datediff({as_of_date}, {last_order_date}) <= {ACTIVE_DAYS} THEN 'EXISTING'
             ELSE 'REACTIVATED' END
    """


def segment_counts(segment_col: str) -> dict[str, Sql]:
    """Return aggregate expressions that count the rows in each segment."""
    return {
        "new_buyers": f"count_if({segment_col} = 'NEW')",
        "reactivated_buyers": f"count_if({segment_col} = 'REACTIVATED')",
        "existing_buyers": f"count_if({segment_col} = 'EXISTING')",
    }


SEGMENT_COUNTS = segment_counts("segment")
SEGMENT_SHARES = {
    "new_pct": pct("new_buyers", "buyers"),
    "reactivated_pct": pct("reactivated_buyers", "buyers"),
    "existing_pct": pct("existing_buyers", "buyers"),
}


def with_channel_days(
    study: Study,
    cohort: DataFrame,
    span: Span,
    since: date = date.min,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Left join the cohort to its users' daily channel order counts within the span.

    Orders before `since` are excluded, and other users' orders are filtered out before any shuffle.
    If an activity index is configured, orders are read only for the days it doesn't cover.
    If given, `orders` replaces the table and must hold each cohort order in the span exactly once.
    """
    cohort = pinned(cohort)
    user_filter = KeyFilter.of(cohort, "user_id")
    needed_days = study.campaigns.days(span).between(since, date.max)

    def read_daily_orders(days: NeededDays) -> DataFrame:
        if orders is None:
            source_orders = study.deliveries_on(days)
        else:
            source_orders = orders.filter(days.on_date("order_day"))
        cohort_orders = user_filter.narrow(
            source_orders.filter("is_channel"), "user_id"
        )
        return count_daily_user_orders(cohort_orders, has_repeats=orders is None)

    if study.settings.activity_index:
        index = ActivityIndex(
            study.spark, study.settings.activity_index, study.settings
        )
        daily_orders = union_by_name(
            read_daily_orders(
                needed_days.between(date.min, index.first_day - timedelta(1))
            ),
            user_filter.narrow(
                index.active_days().filter(needed_days.on_date("order_day")), "user_id"
            ),
            read_daily_orders(
                needed_days.between(index.last_day + timedelta(1), date.max)
            ),
        )
    else:
        daily_orders = read_daily_orders(needed_days)
    return left_join_where(cohort, daily_orders, ["user_id"], span.holds("order_day"))


def with_segment(study: Study, cohort: DataFrame) -> DataFrame:
    """Add `segment` and the first and last order dates in the lookback to each cohort row."""
    return (
        with_channel_days(study, cohort, LOOKBACK)
        .groupBy(*cohort.columns)
        .agg(
            *named_columns(
                first_order_date="min(order_day)", last_order_date="max(order_day)"
            )
        )
        .select("*", *named_columns(segment=classify_segment("last_order_date")))
    )


@query
def buyer_segments(study: Study) -> DataFrame:
    """Segment each campaign's buyers by their channel orders in the previous 120 days.

    NEW has none, EXISTING has one within the last 30 days and REACTIVATED has only older ones.
    """
    return with_segment(study, buyers(study)).drop("promo_date")


@query
def buyer_segments_since(study: Study) -> DataFrame:
    """Segment each campaign's buyers by their full channel history to identify first-time users.

    A user whose last order was over 120 days earlier is REACTIVATED here but NEW in `buyer_segments`.
    `first_order_date` may be the promo day itself.
    """
    return (
        with_channel_days(
            study, buyers(study), Span.until(0), study.settings.history_start
        )
        .groupBy(*CAMPAIGN_KEYS, "user_id")
        .agg(
            *named_columns(
                first_order_date="min(order_day)", last_before_date=LAST_PRIOR_ORDER_DAY
            )
        )
        .select("*", *named_columns(segment=classify_segment("last_before_date")))
        .drop("promo_date")
    )


@query
def impact_user_mix(study: Study) -> DataFrame:
    """Compute segment counts and shares per campaign for both the short and long lookbacks.

    The difference between a campaign's two rows shows how many "new" buyers had only lapsed.
    """
    history_start = study.settings.history_start
    scan_start = min(
        history_start, study.campaigns.days(LOOKBACK).first_day or history_start
    )
    last_order_short = value_if("last_before", LOOKBACK.holds("last_before"))
    last_order_long = value_if(
        "last_before", f"last_before >= {date_literal(history_start)}"
    )
    segments = (
        with_channel_days(study, buyers(study), Span.until(LOOKBACK.last), scan_start)
        .groupBy(*CAMPAIGN_KEYS, "user_id")
        .agg(*named_columns(last_before="max(order_day)"))
        .select(
            "campaign_id",
            *named_columns(
                short=classify_segment(last_order_short),
                long=classify_segment(last_order_long),
            ),
        )
    )
    lookback_labels = {
        "short": f"{len(LOOKBACK)}d",
        "long": f"since_{history_start.year}",
    }

    def build_counts_struct(segment_col: str) -> Sql:
        fields = {
            "lookback": f"'{lookback_labels[segment_col]}'",
            "buyers": f"count({segment_col})",
        }
        fields |= segment_counts(segment_col)
        return f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"

    return (
        study.campaigns.summarise(
            segments,
            mixes=f"array({build_counts_struct('short')}, {build_counts_struct('long')})",
        )
        .selectExpr("campaign_id", "inline(mixes)")
        .select("*", *named_columns(**SEGMENT_SHARES))
    )
