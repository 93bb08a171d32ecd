"""A campaign's net effect on demand over the two months around the promo day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dayzero.demand.timeline import daily_mean, observed_days, period_totals
from dayzero.functions.arithmetic import pct, ratio, rounded_half_ceiling
from dayzero.functions.dates import Span
from dayzero.functions.expressions import Sql, named_columns
from dayzero.study import Study, query

SHIFT_PERIODS = {"pre": Span(-30, -1), "post": Span(1, 30)}
NEUTRAL_BAND_PCT = 5


def with_net_demand(
    totals: DataFrame,
    periods: dict[str, Span],
    measures: Sequence[str] = ("units", "gmv"),
) -> DataFrame:
    """Compare sales across `pre`, `promo` and `post` with a projection of the `pre` run rate.

    Adds `pre_length` and `post_length` (observed days, or calendar days if the period had no
    sales), plus `actual_`, `expected_` and `net_` columns for each measure.
    """
    length_exprs = {
        f"{period}_length": f"int(IF({period}_days > 0, {period}_days, {len(periods[period])}))"
        for period in ("pre", "post")
    }
    demand_exprs = {}
    for measure in measures:
        actual = f"pre_{measure} + promo_{measure} + post_{measure}"
        expected = rounded_half_ceiling(
            f"pre_{measure} * (pre_length + 1 + post_length)", "pre_length"
        )
        demand_exprs[f"actual_{measure}"] = actual
        demand_exprs[f"expected_{measure}"] = expected
        demand_exprs[f"net_{measure}"] = f"{actual} - {expected}"
    return totals.select("*", *named_columns(**length_exprs)).select(
        "*", *named_columns(**demand_exprs)
    )


def verdict(net: Sql, expected: Sql) -> Sql:
    """Classify net demand as GENERATION or DESTRUCTION, or NEUTRAL within the neutral band."""
    return f"""
        CASE WHEN 100 * ({net}) > {NEUTRAL_BAND_PCT} * ({expected}) THEN 'GENERATION'
             WHEN 100 * ({net}) < -{NEUTRAL_BAND_PCT} * ({expected}) THEN 'DESTRUCTION'
             ELSE 'NEUTRAL' END
    """


# Campaign metrics and verdict, as SQL expressions over the output of `with_net_demand`.
SHIFT_METRICS = {
    "net_units_pct": pct("net_units", "expected_units"),
    "net_gmv_pct": pct("net_gmv", "expected_gmv"),
    "post_change_pct": daily_mean("post", "units").change_from(
        daily_mean("pre", "units")
    ),
    "verdict": verdict("net_units", "expected_units"),
}


@query
def demand_shift(study: Study) -> DataFrame:
    """Determine whether each campaign generated, shifted or destroyed demand over a 61-day window.

    The preceding month sets the expected run rate. Units more than 5% above it are GENERATION, and
    more than 5% below it DESTRUCTION. `discount_wasted` flags a discount with no incremental units.
    """
    return with_net_demand(period_totals(study, SHIFT_PERIODS), SHIFT_PERIODS).select(
        "campaign_id",
        *named_columns(pre_days="pre_length", post_days="post_length"),
        "actual_units",
        "actual_gmv",
        "expected_units",
        *named_columns(expected_gmv="double(expected_gmv)"),
        "net_units",
        "net_gmv",
        *named_columns(
            **SHIFT_METRICS, discount_wasted="net_units <= 0 AND promo_discount > 0"
        ),
    )


@query
def demand_shift_periods(study: Study) -> DataFrame:
    """Return the totals underlying `demand_shift` for each period with sales: PRE, PROMO and POST."""
    period = """
        CASE WHEN day < promo_date THEN 'PRE' WHEN day = promo_date THEN 'PROMO' ELSE 'POST' END
    """
    return (
        observed_days(study)
        .groupBy("campaign_id", *named_columns(period=period))
        .agg(
            *named_columns(
                units="sum(units)", gmv="sum(gmv)", observed_days="int(count(*))"
            )
        )
        .select(
            "*",
            *named_columns(
                daily_avg_units=ratio("units", "observed_days"),
                daily_avg_gmv=ratio("gmv", "observed_days"),
            ),
        )
    )
