"""Per-campaign scorecards over a 61-day or 7-day window."""

from pyspark.sql import DataFrame

from dayzero.demand.cannibalization import BASELINE, PEAK_METRICS, PEAK_PERIODS
from dayzero.demand.shift import SHIFT_METRICS, SHIFT_PERIODS, with_net_demand
from dayzero.demand.timeline import PROMO_GMV, daily_mean, period_totals
from dayzero.functions.arithmetic import money_ratio, ratio
from dayzero.functions.dates import RECENT_DAYS, Span
from dayzero.functions.expressions import named_columns
from dayzero.study import Study, query

WEEK_PERIODS = {"pre": RECENT_DAYS, "post": Span(1, 7)}
DIP_DAYS = 7
HIGH_PEAK_THRESHOLD_PCT = 300
HOLDING_MIN_PCT = 90
PROMO_DAY_ROI_METRICS = {
    "gmv": "promo_gmv",
    "discount": "promo_discount",
    "roi": money_ratio("promo_gmv", "promo_discount"),
}


@query
def executive_campaigns(study: Study) -> DataFrame:
    """Compute each campaign's GMV, ROI, peak, 61-day net effect and verdict.

    `post_dip` is the post-promo percentage decline in units applied to one week of baseline GMV.
    A campaign is net positive if its net units are positive, regardless of net GMV.
    """
    totals_df = period_totals(
        study, PEAK_PERIODS | SHIFT_PERIODS, promo_date="max(promo_date)"
    )
    decline_rate = f"greatest(0 - {SHIFT_METRICS['post_change_pct']}, 0) / 100"
    return with_net_demand(totals_df, SHIFT_PERIODS).select(
        "campaign_id",
        "promo_date",
        *named_columns(**PROMO_DAY_ROI_METRICS, **PEAK_METRICS),
        "net_gmv",
        "net_units",
        *named_columns(
            net_units_pct=SHIFT_METRICS["net_units_pct"],
            post_change_pct=SHIFT_METRICS["post_change_pct"],
            verdict=SHIFT_METRICS["verdict"],
            post_avg_gmv=daily_mean("post", "gmv").value,
            post_dip=f"{decline_rate} * {BASELINE.value} * {DIP_DAYS}",
            is_net_positive="net_units > 0",
        ),
    )


@query
def executive_campaigns_7d(study: Study) -> DataFrame:
    """Compute the early 7-day scorecard: promo-day uplift minus the following week's dip.

    Both are measured against the preceding 14 days. Planned campaigns are included.
    """
    baseline = daily_mean("pre", "gmv")
    # Scale by pre_length and divide last, so that the sign of the net value is exact.
    scaled_dip = "greatest(pre_gmv * post_length - post_gmv * pre_length, 0)"
    scaled_net = f"promo_gmv * pre_length - pre_gmv - {scaled_dip}"
    return with_net_demand(
        period_totals(study.with_planned, WEEK_PERIODS), WEEK_PERIODS
    ).select(
        "campaign_id",
        *named_columns(
            **PROMO_DAY_ROI_METRICS,
            baseline_gmv=baseline.value,
            post_avg_gmv=daily_mean("post", "gmv").value,
            multiplier=PROMO_GMV.multiple_of(baseline),
            post_dip=ratio(scaled_dip, "pre_length"),
            net_incremental=ratio(scaled_net, "pre_length"),
            is_net_positive=f"{scaled_net} > 0",
        ),
        "net_units",
        "net_gmv",
        *named_columns(
            net_units_pct=SHIFT_METRICS["net_units_pct"],
            verdict=f"IF(expected_units > 0, {SHIFT_METRICS['verdict']}, 'NEUTRAL')",
        ),
    )


@query
def demand_quadrant(study: Study) -> DataFrame:
    """Classify campaigns that have a baseline by promo-day peak and the following month's sales.

    A peak of up to three times the baseline is LOW_IMPACT. A higher peak is PURE_GENERATION if
    post-promo sales decline by at most 10%, and MIXED otherwise.
    """
    post_avg_gmv = daily_mean("post", "gmv")
    quadrant = f"""
        CASE WHEN NOT {PROMO_GMV.is_above(HIGH_PEAK_THRESHOLD_PCT, BASELINE)} THEN 'LOW_IMPACT'
             WHEN {post_avg_gmv.is_below(HOLDING_MIN_PCT, BASELINE)} THEN 'MIXED'
             ELSE 'PURE_GENERATION' END
    """
    return (
        period_totals(study, PEAK_PERIODS | {"post": SHIFT_PERIODS["post"]})
        .filter("normal_gmv > 0")
        .select(
            "campaign_id",
            *named_columns(
                multiplier=PEAK_METRICS["multiplier"],
                post_vs_baseline_pct=post_avg_gmv.change_from(BASELINE),
                quadrant=quadrant,
            ),
        )
        .select(
            "*",
            *named_columns(quadrant_campaigns="count(*) OVER (PARTITION BY quadrant)"),
        )
    )
