"""Last known stock levels, used to distinguish true stock-outs from missing snapshots.

The other stock analyses treat a day without a snapshot as zero stock. This module forward-fills
the latest snapshot with no age limit and reports its age as a measure of staleness.
"""

from pyspark.sql import DataFrame

from dayzero.catalog.geography import campaign_warehouses
from dayzero.functions.arithmetic import pct
from dayzero.functions.dates import DAY_AFTER, Span
from dayzero.functions.expressions import Sql, named_columns, value_if
from dayzero.operators.as_of import as_of_join
from dayzero.study import Study, query
from dayzero.supply.stock import STOCK_LEVEL_SPANS

WAREHOUSE_PRODUCT_KEYS = ["warehouse_id", "product_id"]
SNAPSHOT_SPANS = {
    level.removesuffix("_stock"): span for level, span in STOCK_LEVEL_SPANS.items()
}


@query
def stock_as_of(study: Study) -> DataFrame:
    """Return the last known stock and its age per campaign, warehouse and product.

    Snapshots with non-null units are summed per warehouse, product and day. Opening, closing and
    next-day stock are the latest totals as of the day before, the promo day and the day after.
    Each age is the number of days since that snapshot. Stock and age are null if no snapshot exists
    by that day, and warehouse-product pairs with no match on any of the three days are omitted.

    The state is UNSTOCKED if there was no opening stock, otherwise GAP if that day has no snapshot,
    otherwise SOLD_OUT or IN_STOCK.
    """
    campaigns = study.campaigns
    daily_stock_df = (
        campaigns.narrow(study.snapshots(Span.until(DAY_AFTER.last)))
        .filter("units IS NOT NULL")
        .groupBy(*WAREHOUSE_PRODUCT_KEYS, *named_columns(read_on="day"))
        .agg(*named_columns(stock="sum(units)"))
    )
    date_spine_df = (
        campaign_warehouses.of(study)
        .join(campaigns.lookup(campaigns.products), "campaign_id")
        .select("campaign_id", "promo_date", *WAREHOUSE_PRODUCT_KEYS)
        .select(
            "*",
            *named_columns(
                day=f"explode({Span.covering(*SNAPSHOT_SPANS.values()).days()})"
            ),
        )
    )
    agg_exprs = {
        f"{period}_{metric}": f"max({value_if(expr, span.holds())})"
        for metric, expr in {"stock": "stock", "age": "datediff(day, read_on)"}.items()
        for period, span in SNAPSHOT_SPANS.items()
    }
    return (
        as_of_join(
            date_spine_df, daily_stock_df, WAREHOUSE_PRODUCT_KEYS, "day", "read_on"
        )
        .filter("read_on IS NOT NULL")
        .groupBy("campaign_id", *WAREHOUSE_PRODUCT_KEYS)
        .agg(*named_columns(**agg_exprs))
        .select(
            "*",
            *named_columns(
                closing_state=_classify_stock_state("closing"),
                next_day_state=_classify_stock_state("next_day"),
            ),
        )
    )


@query
def stockout_evidence(study: Study) -> DataFrame:
    """Compute lower and upper bounds on each campaign's stock-out rate.

    Among warehouse-product pairs with last known opening stock, counts confirmed stock-outs and
    missing snapshots on the promo day. `sold_out_min_pct` assumes none of the missing snapshots
    were stock-outs, and `sold_out_max_pct` assumes all were. `carried_openings` counts pairs with
    forward-filled opening stock, which the other analyses treat as zero.
    """
    return study.campaigns.summarise(
        stock_as_of.of(study).filter("opening_stock > 0"),
        stocked_pairs="count(opening_stock)",
        sold_out_pairs="count_if(closing_state = 'SOLD_OUT')",
        gap_pairs="count_if(closing_state = 'GAP')",
        carried_openings="count_if(opening_age > 0)",
        oldest_opening_age="max(opening_age)",
    ).select(
        "*",
        *named_columns(
            sold_out_min_pct=pct("sold_out_pairs", "stocked_pairs"),
            sold_out_max_pct=pct("sold_out_pairs + gap_pairs", "stocked_pairs"),
        ),
    )


def _classify_stock_state(period: str) -> Sql:
    return f"""
        CASE WHEN coalesce(opening_stock, 0) <= 0 THEN 'UNSTOCKED'
             WHEN {period}_age > 0 THEN 'GAP'
             WHEN {period}_stock <= 0 THEN 'SOLD_OUT'
             ELSE 'IN_STOCK' END
    """
