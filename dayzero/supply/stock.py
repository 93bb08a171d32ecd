"""Stock levels of promoted products in each campaign's warehouses around the promo day.

Snapshots are taken at end of day, so opening stock comes from the previous day's snapshot. A day
without a snapshot is treated as zero stock.
"""

from pyspark.sql import DataFrame

from dayzero.catalog.geography import campaign_warehouses
from dayzero.functions.arithmetic import change_pct, pct
from dayzero.functions.dates import DAY_AFTER, DAY_BEFORE, PROMO_DAY, Span, date_literal
from dayzero.functions.expressions import distinct_count, named_columns, total, totals
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.operators.joins import join_campaign_sections
from dayzero.operators.ranking import top_per_group
from dayzero.products.performance import product_performance
from dayzero.study import Study, query, shared
from dayzero.supply.snapshots import get_snapshots_in_span

STOCK_LEVEL_SPANS = {
    "opening_stock": DAY_BEFORE,
    "closing_stock": PROMO_DAY,
    "next_day_stock": DAY_AFTER,
}
AVAILABLE_UNITS = f"{total('stock')} - {total('reserved')}"
TOP_CITIES = 10
HIGH_THRESHOLD_PCT = 50
MODERATE_THRESHOLD_PCT = 25


@shared
def stock_pairs(study: Study) -> DataFrame:
    """Return opening, closing and next-day stock per campaign, warehouse and product, with `city`."""
    return (
        get_snapshots_in_span(study, Span.covering(*STOCK_LEVEL_SPANS.values()))
        .groupBy(*CAMPAIGN_KEYS, "warehouse_id", "product_id")
        .agg(
            *named_columns(
                **{
                    level: total("units", span.holds())
                    for level, span in STOCK_LEVEL_SPANS.items()
                },
                has_next_day_snapshot=f"any({DAY_AFTER.holds()})",
                has_stocked_position=f"count_if({DAY_BEFORE.holds()} AND units > 0) > 0",
                first_snapshot_day="min(day)",
            )
        )
        .join(campaign_warehouses.of(study), ["campaign_id", "warehouse_id"])
    )


@query
def stock_detail(study: Study) -> DataFrame:
    """Return each promoted product's stock per warehouse before, on and after the promo day.

    `has_next_day_snapshot` distinguishes zero next-day stock from missing data.
    """
    return stock_pairs(study).select(
        "campaign_id",
        "warehouse_id",
        "product_id",
        *STOCK_LEVEL_SPANS,
        "has_next_day_snapshot",
    )


@query
def stockout_summary(study: Study) -> DataFrame:
    """Aggregate stock-outs per campaign, counted in warehouse-product pairs."""
    has_opening_stock = "opening_stock > 0"
    return study.campaigns.summarise(
        stock_pairs(study),
        warehouses=distinct_count("warehouse_id"),
        products=distinct_count("product_id"),
        **totals("opening_stock", "closing_stock"),
        stocked_pairs=f"count_if({has_opening_stock})",
        warehouses_with_stock=distinct_count("warehouse_id", has_opening_stock),
        sold_out_pairs=f"count_if({has_opening_stock} AND closing_stock <= 0)",
        products_out_next_day=distinct_count(
            "product_id", f"{has_opening_stock} AND next_day_stock <= 0"
        ),
    )


@query
def sell_through_coverage(study: Study) -> DataFrame:
    """Compute each campaign's sell-through (units sold / opening stock) and warehouse coverage.

    Sell-through is HIGH above 50%, MODERATE above 25% and LOW otherwise. `coverage_pct` is the
    warehouse count of the most widely sold product as a percentage of warehouses with stock. Both
    percentages can exceed 100, since sales are nationwide and stock may not be.
    """
    sales_df = study.campaigns.summarise(
        product_performance.of(study),
        units=total("units"),
        warehouses_sold="coalesce(max(warehouses_sold), 0)",
    )
    band_expr = f"""
        CASE WHEN opening_stock <= 0 THEN 'LOW'
             WHEN 100 * units > {HIGH_THRESHOLD_PCT} * opening_stock THEN 'HIGH'
             WHEN 100 * units > {MODERATE_THRESHOLD_PCT} * opening_stock THEN 'MODERATE'
             ELSE 'LOW' END
    """
    return join_campaign_sections(sales_df, stockout_summary.of(study)).select(
        "campaign_id",
        "units",
        "opening_stock",
        *named_columns(sell_through_pct=pct("units", "opening_stock"), band=band_expr),
        "warehouses_with_stock",
        "warehouses_sold",
        *named_columns(
            coverage_pct=pct("warehouses_sold", "warehouses_with_stock"),
            soldout_pct=pct("products_out_next_day", "stocked_pairs"),
        ),
    )


@query
def city_stock(study: Study) -> DataFrame:
    """Return each campaign's top ten cities by opening stock, with their change in stock."""
    city_stock_df = (
        stock_pairs(study)
        .groupBy("campaign_id", *named_columns(city="coalesce(city, '')"))
        .agg(
            *named_columns(
                warehouses=distinct_count("warehouse_id"), **totals(*STOCK_LEVEL_SPANS)
            )
        )
        .filter("opening_stock > 0")
    )
    return top_per_group(
        city_stock_df, "campaign_id", "opening_stock DESC, city", TOP_CITIES
    ).select(
        "campaign_id",
        "rank_no",
        "city",
        "warehouses",
        *STOCK_LEVEL_SPANS,
        *named_columns(change_pct=change_pct("opening_stock", "closing_stock")),
    )


def get_active_lots(study: Study) -> DataFrame:
    """Return lots that are not deleted and had not expired at the start of the as-of date."""
    expiry_cutoff = f"CAST({date_literal(study.settings.as_of)} AS TIMESTAMP_NTZ)"
    return study.tables["stock_lots"].filter(
        f"deleted IS NOT TRUE AND (expiration_at IS NULL OR expiration_at > {expiry_cutoff})"
    )


@query
def live_stock(study: Study) -> DataFrame:
    """Return the currently available units of each campaign's products across all warehouses.

    Available units are on-hand minus reserved units, in lots that are neither deleted nor expired.
    """
    campaigns = study.campaigns
    product_stock_df = (
        get_active_lots(study)
        .groupBy("product_id")
        .agg(*named_columns(lots="count(lot_id)", live_units=AVAILABLE_UNITS))
        .join(campaigns.lookup(campaigns.products), "product_id")
    )
    return campaigns.summarise(product_stock_df, **totals("lots", "live_units"))
