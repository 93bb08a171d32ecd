"""Estimate the sensitivity of unit sales to discount depth."""

from pyspark.sql import DataFrame

from dayzero.functions.expressions import named_columns, value_if
from dayzero.study import Study, query

# With less variation in discount depth than this, the slope estimate would be noise.
MIN_SQUARED_DEVIATION = 0.001


@query
def discount_response(study: Study) -> DataFrame:
    """Estimate each category's uplift in daily units per 10 percentage points of extra discount.

    Regresses each product's log daily units on the daily discount rate, with product fixed effects
    so that popularity is not mistaken for discount sensitivity. The least-squares slope is the
    ratio of the pooled within-product moments, which Spark aggregates in a single pass.
    """
    slope = value_if(
        "sum(covariation) / sum(variation)",
        f"sum(variation) >= {MIN_SQUARED_DEVIATION}",
    )
    return (
        study.sales()
        .filter(
            "category IS NOT NULL AND product_id IS NOT NULL AND gmv > 0 AND units > 0"
        )
        .groupBy("category", "product_id", "day")
        .agg(
            *named_columns(
                depth="sum(double(discount)) / sum(double(gmv))",
                log_units="ln(sum(units))",
            )
        )
        .groupBy("category", "product_id")
        .agg(
            *named_columns(
                days="count(*)",
                variation="regr_sxx(log_units, depth)",
                covariation="regr_sxy(log_units, depth)",
            )
        )
        .groupBy("category")
        .agg(*named_columns(observations="sum(days)", products="count(*)", slope=slope))
        .select("*", *named_columns(uplift_10pt_pct="100 * expm1(slope / 10)"))
    )
