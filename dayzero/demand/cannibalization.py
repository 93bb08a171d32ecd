"""Cannibalization of post-promo sales and of other products in the same category."""

from pyspark.sql import DataFrame

from dayzero.demand.timeline import (
    PROMO_GMV,
    windowed_baseline,
    daily_mean,
    observed_days_in,
    period_totals,
)
from dayzero.functions.arithmetic import Mean
from dayzero.functions.dates import DAY_INDEX, BASELINE_WEEKS, PROMO_DAY, Span
from dayzero.functions.expressions import named_columns, total
from dayzero.impact.base import promo_sales
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.study import Study, query

REST_OF_WEEK = Span(1, 6)
OBSERVATION_SPAN = Span.covering(BASELINE_WEEKS, REST_OF_WEEK)
CANNIBALIZED_BELOW_PCT = 95

BASELINE = daily_mean("normal", "gmv")
# Promo day vs. baseline metrics, as SQL expressions over `period_totals` with this period.
PEAK_PERIODS = {"normal": BASELINE_WEEKS}
PEAK_METRICS = {
    "baseline_gmv": BASELINE.value,
    "incremental_gmv": f"promo_gmv - {BASELINE.value}",
    "multiplier": PROMO_GMV.multiple_of(BASELINE),
}


@query
def cannibalization(study: Study) -> DataFrame:
    """Compare the promo day and the following six days with the campaign's daily baseline.

    The baseline is the daily mean from 28 to 8 days before the promo. A campaign is cannibalized if
    post-promo sales are more than 5% below it, meaning part of the peak was demand pulled forward.
    """
    post_mean = daily_mean("after", "gmv")
    return period_totals(study, PEAK_PERIODS | {"after": REST_OF_WEEK}).select(
        "campaign_id",
        *named_columns(
            baseline_gmv=PEAK_METRICS["baseline_gmv"],
            baseline_units=daily_mean("normal", "units").value,
            promo_gmv="promo_gmv",
            post_avg_gmv=post_mean.value,
            incremental_gmv=PEAK_METRICS["incremental_gmv"],
            multiplier=PEAK_METRICS["multiplier"],
            post_vs_baseline_pct=post_mean.change_from(BASELINE),
            is_cannibalized=(
                f"normal_gmv > 0 AND {post_mean.is_below(CANNIBALIZED_BELOW_PCT, BASELINE)}"
            ),
        ),
    )


@query
def cannibalization_curve(study: Study) -> DataFrame:
    """Return daily GMV as a percentage of baseline, from 28 days before to 6 days after the promo."""
    baseline = windowed_baseline("gmv", BASELINE_WEEKS)
    return observed_days_in(study, OBSERVATION_SPAN).select(
        "campaign_id",
        *named_columns(
            day_index=DAY_INDEX,
            gmv="gmv",
            baseline_gmv=baseline.value,
            gmv_pct=Mean("gmv").pct_of(baseline),
        ),
    )


@query
def category_substitution(study: Study) -> DataFrame:
    """Measure whether a campaign displaced sales of other products in its categories.

    Competing sales are the category's daily totals minus the campaign's own, so a large category is
    aggregated only once, regardless of how many campaigns it has.
    """
    daily_aggs = named_columns(gmv=total("gmv"), lines="count(*)")
    sales = study.sales(OBSERVATION_SPAN).filter(
        "category IS NOT NULL AND product_id IS NOT NULL"
    )
    grouped_campaign_sales = study.campaigns.match(sales, OBSERVATION_SPAN).groupBy(
        *CAMPAIGN_KEYS, "category", "day"
    )
    category_totals = (
        promo_sales(study)
        .select(*CAMPAIGN_KEYS, "category")
        .distinct()
        .selectExpr("*", f"explode({OBSERVATION_SPAN.days()}) AS day")
        .join(sales.groupBy("category", "day").agg(*daily_aggs), ["category", "day"])
    )
    daily_totals = category_totals.join(
        grouped_campaign_sales.agg(
            *named_columns(own_gmv=total("gmv"), own_lines="count(*)")
        ),
        [*CAMPAIGN_KEYS, "category", "day"],
        "left",
    )

    def build_competing_mean(span: Span) -> Mean:
        condition = f"{span.holds()} AND lines > coalesce(own_lines, 0)"
        return Mean(
            total("gmv - coalesce(own_gmv, 0)", condition), f"count_if({condition})"
        )

    baseline, promo_mean, post_mean = map(
        build_competing_mean, (BASELINE_WEEKS, PROMO_DAY, REST_OF_WEEK)
    )
    return daily_totals.groupBy("campaign_id", "category").agg(
        *named_columns(
            baseline_gmv=baseline.value,
            promo_day_gmv=promo_mean.value,
            post_avg_gmv=post_mean.value,
            promo_day_change_pct=promo_mean.change_from(baseline),
            post_change_pct=post_mean.change_from(baseline),
        )
    )
