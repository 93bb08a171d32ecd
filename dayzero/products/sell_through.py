"""Stock levels and sell-through rates for promoted products."""

from pyspark.sql import DataFrame

from dayzero.functions.arithmetic import pct
from dayzero.functions.expressions import named_columns, totals
from dayzero.products.performance import PRODUCT_KEYS, product_performance
from dayzero.study import Study, query
from dayzero.supply.stock import stock_pairs

RISK_THRESHOLD_PCT = 80
MEDIUM_THRESHOLD_PCT = 40
STOCK_COLUMNS = ("opening_stock", "closing_stock", "warehouses_with_stock")


@query
def product_stock(study: Study) -> DataFrame:
    """Sum each promoted product's promo-day opening and closing stock in the campaign's cities.

    A warehouse counts as stocked if any of its storage positions had stock, regardless of their sum.
    """
    return (
        stock_pairs(study)
        .filter("first_snapshot_day <= promo_date")
        .groupBy(*PRODUCT_KEYS)
        .agg(
            *named_columns(
                **totals("opening_stock", "closing_stock"),
                warehouses_with_stock="count_if(has_stocked_position)",
            )
        )
    )


@query
def product_sell_through(study: Study) -> DataFrame:
    """Compute each product's sell-through of opening stock and assign a stockout risk band.

    Above 80% is RISK, above 40% MEDIUM and the rest SURPLUS. A product that sold without recorded
    stock counts as 100%. The rate can exceed 100%, as sales are nationwide and stock may not be.
    """
    units_sold = "IF(opening_stock > 0, units, int(units > 0))"
    units_available = "greatest(opening_stock, 1)"
    return (
        product_performance.of(study)
        .join(product_stock.of(study), PRODUCT_KEYS, "left")
        .fillna(0, STOCK_COLUMNS)
        .select(
            *PRODUCT_KEYS,
            "product_name",
            "gmv",
            "units",
            "discount",
            "warehouses_sold",
            *STOCK_COLUMNS,
            *named_columns(
                sell_through_pct=pct(units_sold, units_available),
                band=f"""
                    CASE WHEN 100 * {units_sold} > {RISK_THRESHOLD_PCT} * {units_available} THEN 'RISK'
                         WHEN 100 * {units_sold} > {MEDIUM_THRESHOLD_PCT} * {units_available} THEN 'MEDIUM'
                         ELSE 'SURPLUS' END
                """,
            ),
        )
    )
