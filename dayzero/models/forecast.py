"""Counterfactual forecast of what a campaign's products would have sold without the campaign.

A product's daily forecast is its market share times that day's market level, plus the median
promo-day units if the campaign sheet lists another campaign for it. The market is modeled as a
linear trend with multiplicative factors for the weekday and for days with any campaign. All
components are refitted for each promo date, using only sales from more than a week before it.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from dayzero.functions.dates import (
    DAY_INDEX,
    BASELINE_WEEKS,
    PROMO_DAY,
    Span,
    date_literal,
)
from dayzero.functions.expressions import Sql, named_columns, value_if, total
from dayzero.models.product_days import product_days
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.operators.joins import union_by_name
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.sources.stored_table import StoredTable
from dayzero.sources.workspace import fresh_path
from dayzero.study import Study

log = logging.getLogger(__name__)

TRAINING_DAYS = Span(-189, -8)
TEST_DAYS = Span(-7, -1)
FORECAST_DAYS = Span(-7, 30)
ALL_DAYS = Span.covering(TRAINING_DAYS, FORECAST_DAYS)
# Minimum number of days needed to fit a trend; with fewer, the market is assumed to be flat.
MIN_TREND_DAYS = 28
# Prior weight, in average days, that shrinks each market factor toward 1 (no effect).
PRIOR_DAYS = 1
SHARE_HALF_LIFE_DAYS = 56
# Digits beyond this precision would depend on Spark's floating-point summation order.
ROUNDING_DIGITS = 6


def forecast_units(study: Study) -> DataFrame:
    """Return `actual_units`, `expected_units` and naive `flat_units` by campaign and `day_index`."""
    campaigns = study.campaigns
    daily_sales = product_days(study, ALL_DAYS)
    promotions = _get_promotion_shares(study)
    product_day_grid = (
        campaigns.products.join(
            _compute_market_levels(study, daily_sales, promotions), "promo_date"
        )
        .join(daily_sales, ["product_id", "day"], "left")
        .join(promotions, ["product_id", "day"], "left")
        .fillna(0, ["units", "promotion_share"])
    )
    product_window = "OVER (PARTITION BY campaign_id, product_id)"
    weight = value_if(
        f"pow(2, {DAY_INDEX} / {SHARE_HALF_LIFE_DAYS})",
        "is_observed AND promotion_share = 0",
    )
    share = f"try_divide(sum({weight} * units) {product_window}, sum({weight} * market) {product_window})"
    daily_totals = (
        product_day_grid.select(
            "*",
            *named_columns(
                ordinary=f"greatest({share}, 0) * market",
                flat=f"avg({value_if('units', BASELINE_WEEKS.holds())}) {product_window}",
            ),
        )
        .filter(FORECAST_DAYS.holds())
        .groupBy(*CAMPAIGN_KEYS, "day")
        .agg(
            *named_columns(
                units="sum(units)",
                ordinary="sum(ordinary)",
                flat_units="sum(flat)",
                promotions="sum(promotion_share)",
            )
        )
    )
    # Exclude the campaign itself, whose shares sum to one promotion on its promo day.
    other_promotions = f"greatest(promotions - int({PROMO_DAY.holds()}), 0)"
    expected = f"ordinary + {other_promotions} * coalesce(usual_promo_units, 0)"
    median_promo_units = campaigns.lookup(
        _compute_median_promo_units(study, daily_sales)
    )
    return daily_totals.join(median_promo_units, "promo_date", "left").select(
        "campaign_id",
        *named_columns(
            day_index=DAY_INDEX,
            actual_units=value_if(
                "units", f"day <= {date_literal(study.settings.as_of)}"
            ),
            expected_units=f"round({expected}, {ROUNDING_DIGITS})",
        ),
        "flat_units",
    )


def compute_holdout_errors(forecast: DataFrame) -> DataFrame:
    """Compute the total absolute error of the model and the flat forecast over the holdout week."""
    return forecast.filter(
        f"day_index BETWEEN {TEST_DAYS.first} AND {TEST_DAYS.last}"
    ).agg(
        *named_columns(
            test_units=total("actual_units"),
            model_error=total("abs(actual_units - expected_units)"),
            flat_error=total("abs(actual_units - flat_units)"),
        )
    )


def baseline_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast the daily units of each campaign's products from a week before it to 30 days after.

    The week before the campaign is held out for evaluation. The `test_errors` table compares the
    model's error with that of the baseline-week mean used by the other analyses.
    """
    output_dir = output_dir or fresh_path(spark, "forecast")
    predictions = forecast_units(Study.open(spark, data_dir, settings))
    forecast = StoredTable.publish(predictions, f"{output_dir}/forecast")
    errors = StoredTable.publish(
        compute_holdout_errors(forecast), f"{output_dir}/test_errors"
    )
    if log.isEnabledFor(logging.INFO):
        log.info("Baseline forecast: %s", errors.first().asDict())
    return forecast.drop("flat_units")


def _get_promotion_shares(study: Study) -> DataFrame:
    """Sum each product's share of its campaigns per promo day, including planned campaigns."""
    return (
        study.with_planned.sheet.select(*CAMPAIGN_KEYS, "product_id")
        .distinct()
        .select(
            "*", *named_columns(part="1 / count(*) OVER (PARTITION BY campaign_id)")
        )
        .groupBy("product_id", *named_columns(day="promo_date"))
        .agg(*named_columns(promotion_share="sum(part)"))
    )


def _compute_median_promo_units(study: Study, daily_sales: DataFrame) -> DataFrame:
    """Compute the median promo-day units of campaigns in each `promo_date`'s training window."""
    campaigns = study.campaigns
    promo_day_sales = campaigns.summarise(
        campaigns.match(daily_sales, PROMO_DAY),
        day="max(promo_date)",
        units=total("units"),
    )
    return (
        campaigns.near(promo_day_sales, TRAINING_DAYS)
        .groupBy("promo_date")
        .agg(*named_columns(usual_promo_units="greatest(median(units), 0)"))
    )


def _compute_market_levels(
    study: Study, daily_sales: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Compute the fitted total units of non-promoted products for each `promo_date` and day."""
    market_sales = (
        union_by_name(
            daily_sales.join(promotions, ["product_id", "day"], "left_anti"), promotions
        )
        .groupBy("day")
        .agg(
            *named_columns(
                sold="sum(units)", promoted_products="count(promotion_share)"
            )
        )
    )
    market_series = (
        study.campaigns.span_days(ALL_DAYS)
        .join(market_sales, "day", "left")
        .select(
            "promo_date",
            "day",
            *named_columns(
                sold=value_if("sold", TRAINING_DAYS.holds()),
                is_quiet="coalesce(promoted_products, 0) = 0",
            ),
        )
    )
    window = "OVER (PARTITION BY promo_date)"
    non_promo_units = value_if("sold", "is_quiet")
    regr_clause = f"({non_promo_units}, {DAY_INDEX}) {window}"
    linear_fit = f"regr_intercept{regr_clause} + regr_slope{regr_clause} * {DAY_INDEX}"
    mean_units = f"coalesce(avg({non_promo_units}) {window}, avg(sold) {window})"
    trend = f"greatest(IF(count({non_promo_units}) {window} >= {MIN_TREND_DAYS}, {linear_fit}, {mean_units}), 0)"
    return (
        market_series.select("*", *named_columns(trend=trend))
        .select(
            "*",
            *named_columns(
                weekly=_rescale_to_actuals("trend", non_promo_units, by="weekday(day)")
            ),
        )
        .select(
            "*",
            *named_columns(market=_rescale_to_actuals("weekly", "sold", by="is_quiet")),
        )
        .select(
            "promo_date",
            "day",
            "market",
            *named_columns(is_observed="sold IS NOT NULL"),
        )
    )


def _rescale_to_actuals(fitted: Sql, actual: Sql, by: Sql) -> Sql:
    """Scale `fitted` by the smoothed actual-to-fitted ratio of its `promo_date` and `by` group."""
    window = f"OVER (PARTITION BY promo_date, {by})"
    prior = f"{PRIOR_DAYS} * avg({fitted}) {window}"
    in_sample_fit = value_if(fitted, f"{actual} IS NOT NULL")
    factor = f"try_divide(sum({actual}) {window} + {prior}, sum({in_sample_fit}) {window} + {prior})"
    return f"{fitted} * greatest(coalesce({factor}, 1), 0)"
