"""Daily sales and period totals for each campaign's products.

Only observed days are included: days on which at least one of the products sold. Means are computed
over those days, so that days on which a product was not listed don't lower its baseline.
"""

from pyspark.sql import DataFrame

from dayzero.functions.arithmetic import Mean
from dayzero.functions.dates import DAY_INDEX, PROMO_DAY, Span
from dayzero.functions.expressions import distinct_count, named_columns, value_if, total
from dayzero.impact.base import AMOUNTS
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.study import Study, query, shared

TIMELINE = Span(-30, 30)
PROMO_GMV = Mean("promo_gmv")


@shared
def observed_days(study: Study) -> DataFrame:
    """Aggregate amounts and distinct `orders` per campaign and `day` of its timeline.

    `known_units` equals `units`, except that it is null when all of a day's lines have null units.
    """
    return (
        study.product_sales(TIMELINE)
        .groupBy(*CAMPAIGN_KEYS, "day")
        .agg(
            *named_columns(
                **AMOUNTS, orders=distinct_count("order_id"), known_units="sum(units)"
            )
        )
    )


def observed_days_in(study: Study, span: Span) -> DataFrame:
    """Filter the timeline to a span. Predicate pushdown avoids scanning the other days."""
    daily_sales = observed_days(study)
    if span == TIMELINE:
        return daily_sales
    return daily_sales.filter(span.holds()).filter(
        study.campaigns.days(span).on_date("day")
    )


def period_totals(
    study: Study, periods: dict[str, Span], **extra_aggs: str
) -> DataFrame:
    """Return one row per campaign with `<period>_gmv`, `<period>_units` and `<period>_days`.

    The `promo` period and its `promo_discount` are always included. `extra_aggs` adds further
    aggregates over the same days.
    """
    periods = {"promo": PROMO_DAY} | periods
    aggregates = {"promo_discount": total("discount", PROMO_DAY.holds())}
    for period, span in periods.items():
        aggregates[f"{period}_gmv"] = total("gmv", span.holds())
        aggregates[f"{period}_units"] = total("units", span.holds())
        aggregates[f"{period}_days"] = f"count_if({span.holds()})"
    daily_sales = observed_days_in(study, Span.covering(*periods.values()))
    return study.campaigns.summarise(daily_sales, **aggregates, **extra_aggs)


def daily_mean(period: str, measure: str) -> Mean:
    """Return a measure's mean per observed day for a `period_totals` row."""
    return Mean(f"{period}_{measure}", f"{period}_days")


def windowed_baseline(measure: str, span: Span) -> Mean:
    """Return the campaign's mean of a measure over a span, as a window aggregate on daily rows."""
    campaign_window = "OVER (PARTITION BY campaign_id)"
    return Mean(
        f"coalesce(sum({value_if(measure, span.holds())}) {campaign_window}, 0)",
        f"count_if({span.holds()}) {campaign_window}",
    )


@query
def daily_timeline(study: Study) -> DataFrame:
    """Return daily GMV, units and orders per campaign from 30 days before to 30 days after."""
    return observed_days(study).select(
        "campaign_id",
        *named_columns(sale_date="day", day_index=DAY_INDEX),
        "gmv",
        "units",
        "orders",
    )
