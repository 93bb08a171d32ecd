"""Approximate distribution of basket values."""

from pyspark.sql import DataFrame

from dayzero.functions.dates import BASELINE_WEEKS, PROMO_DAY, Span
from dayzero.functions.expressions import named_columns, total
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.study import Study, query

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / ACCURACY.
ACCURACY = 10_000


@query
def approx_basket_quantiles(study: Study) -> DataFrame:
    """Estimate value quantiles of baskets with a promoted product, for PROMO and BASELINE periods.

    A few reseller baskets dominate the mean, so the median and upper quantiles better show
    whether a promotion attracts bargain hunters or full baskets. The quantiles come from mergeable
    summaries, which avoids sorting a campaign's baskets.
    """
    span = Span.covering(BASELINE_WEEKS, PROMO_DAY)
    basket_values = (
        study.sales(span)
        .groupBy("order_id", "day")
        .agg(*named_columns(value=total("gmv")))
    )
    probabilities = ", ".join(map(str, QUANTILES.values()))
    return (
        study.product_sales(span)
        .filter(f"{BASELINE_WEEKS.holds()} OR {PROMO_DAY.holds()}")
        .select(*CAMPAIGN_KEYS, "order_id", "day")
        .distinct()
        .join(basket_values, ["order_id", "day"])
        .groupBy(
            "campaign_id",
            *named_columns(period=f"IF({PROMO_DAY.holds()}, 'PROMO', 'BASELINE')"),
        )
        .agg(
            *named_columns(
                baskets="count(*)",
                quantiles=f"percentile_approx(double(value), array({probabilities}), {ACCURACY})",
            )
        )
        .select(
            "*",
            *named_columns(
                **{name: f"quantiles[{i}]" for i, name in enumerate(QUANTILES)}
            ),
        )
        .drop("quantiles")
    )
