"""Placebo test comparing a campaign's verdict with its products' results on non-promo days."""

from pyspark.sql import DataFrame

from dayzero.demand.shift import SHIFT_PERIODS, verdict, with_net_demand
from dayzero.demand.timeline import TIMELINE
from dayzero.functions.arithmetic import pct
from dayzero.functions.dates import (
    PROMO_DAY,
    NeededDays,
    Span,
    date_literal,
    days_between,
)
from dayzero.functions.expressions import Sql, named_columns, value_if, total
from dayzero.operators.joins import union_by_name
from dayzero.study import Study, query

# Net / expected units (0 unless expected is positive), kept as a fraction for exact comparison.
NET_SHARE = {
    "upper": "CAST(IF(expected_units > 0, net_units, 0) AS DECIMAL(19, 0))",
    "lower": "greatest(expected_units, 1)",
}


@query
def verdict_placebo_test(study: Study) -> DataFrame:
    """Compare each campaign's `demand_shift` verdict with the verdicts of placebo days.

    A placebo day's 61-day window lies within the sales history and contains no campaign on any of
    the products. `false_generation` and `false_destruction` count the false positives among placebo
    days. `as_high` and `as_low` count the placebo days whose net units percentage is at least and
    at most the campaign's. `tail_share` is the smaller count divided by the number of placebo days,
    so a value near 0 means the campaign is an outlier. It is null if there are no placebo days.

    Order lines are scanned once into daily units per campaign; a sliding window evaluates each day.
    """
    periods = SHIFT_PERIODS | {"promo": PROMO_DAY}
    rolling_sums = {
        f"{period}_{measure}": f"coalesce(sum({measure}) {_rolling_window(span)}, 0)"
        for period, span in periods.items()
        for measure in ("units", "days")
    }
    is_placebo = f"is_candidate AND NOT any(is_promoted) {_rolling_window(TIMELINE)}"
    rolling_totals = _build_campaign_calendar(study).select(
        "*", *named_columns(**rolling_sums, is_placebo=is_placebo)
    )
    campaign_window = "OVER (PARTITION BY campaign_id)"
    campaign_share_exprs = {
        f"own_{column}": f"max({value_if(column, 'is_own')}) {campaign_window}"
        for column in NET_SHARE
    }
    return (
        with_net_demand(
            rolling_totals.filter("is_own OR is_placebo"), SHIFT_PERIODS, ["units"]
        )
        .select(
            "*",
            *named_columns(**NET_SHARE, outcome=verdict("net_units", "expected_units")),
        )
        .select("*", *named_columns(**campaign_share_exprs))
        .groupBy("campaign_id")
        .agg(
            *named_columns(
                net_units_pct=f"max({value_if(pct('upper', 'lower'), 'is_own')})",
                verdict=f"max({value_if('outcome', 'is_own')})",
                placebo_days="count_if(is_placebo)",
                false_generation="count_if(is_placebo AND outcome = 'GENERATION')",
                false_destruction="count_if(is_placebo AND outcome = 'DESTRUCTION')",
                as_high="count_if(is_placebo AND upper * own_lower >= own_upper * lower)",
                as_low="count_if(is_placebo AND upper * own_lower <= own_upper * lower)",
            )
        )
        .select(
            "*",
            *named_columns(
                tail_share="try_divide(least(as_high, as_low), placebo_days)"
            ),
        )
    )


def _build_campaign_calendar(study: Study) -> DataFrame:
    """Return `units`, `days` (1 if observed) and day-type flags per campaign and day."""
    campaigns = study.campaigns
    settings = study.settings
    products = campaigns.lookup(campaigns.products.drop("promo_date"))
    history_days = days_between(settings.sales_start, settings.as_of)
    candidate_days = history_days[-TIMELINE.first : -TIMELINE.last]
    date_filter = NeededDays(
        [*candidate_days, *campaigns.promo_days], TIMELINE
    ).on_date("created_date")
    daily_units = (
        campaigns.narrow(study.sales().filter(date_filter))
        .groupBy("product_id", "day")
        .agg(*named_columns(units=total("units")))
    )
    product_promo_days = campaigns.products.select(
        "product_id", *named_columns(day="promo_date", is_promoted="true")
    )
    start_date = date_literal(candidate_days[0] if candidate_days else settings.as_of)
    candidate_day_expr = f"explode(transform(array_repeat({start_date}, {len(candidate_days)}), (d, n) -> d + n))"
    flag_aggs = {
        name: f"count({name}) > 0" for name in ("is_own", "is_promoted", "is_candidate")
    }
    return (
        union_by_name(
            union_by_name(daily_units, product_promo_days.distinct()).join(
                products, "product_id"
            ),
            campaigns.calendar.select(
                "campaign_id", *named_columns(day="promo_date", is_own="true")
            ),
            campaigns.calendar.select(
                "campaign_id",
                *named_columns(day=candidate_day_expr, is_candidate="true"),
            ),
        )
        .groupBy("campaign_id", "day")
        .agg(
            *named_columns(
                units="sum(units)", days="int(count(units) > 0)", **flag_aggs
            )
        )
        .select("*", *named_columns(day_number="unix_date(day)"))
    )


def _rolling_window(span: Span) -> Sql:
    """Build a per-campaign OVER clause whose range frame covers the span around each day."""
    offsets = span.first, span.last
    start, end = (
        f"{abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"
        for offset in offsets
    )
    return f"OVER (PARTITION BY campaign_id ORDER BY day_number RANGE BETWEEN {start} AND {end})"
