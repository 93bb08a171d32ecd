"""Sales lost to missing stock, with each warehouse weighted by its historical order volume.

These analyses cover the whole warehouse network and ignore a campaign's target cities.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from dayzero.catalog.geography import active_warehouse_ids
from dayzero.functions.arithmetic import pct, ratio, rounded
from dayzero.functions.dates import DAY_BEFORE, PROMO_DAY, Span
from dayzero.functions.expressions import (
    distinct_count,
    named_columns,
    total,
    totals,
    cast_decimals_to_double,
)
from dayzero.impact.base import promo_sales
from dayzero.operators.joins import union_by_name
from dayzero.operators.masks import (
    count_distinct_per_promo_date,
    count_distinct_per_span,
)
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.sources.workspace import fresh_path
from dayzero.stores.order_bitmaps import OrderBitmaps
from dayzero.study import Study, query, shared
from dayzero.supply.snapshots import get_snapshots_in_span

CAPACITY_DAYS = Span(-30, -1)
WEIGHT_DAYS = Span(-180, -1)
VOLUME_COLUMN_BY_SPAN = {CAPACITY_DAYS: "capacity", WEIGHT_DAYS: "weight"}
CAMPAIGN_WAREHOUSE_KEYS = ["campaign_id", "warehouse_id"]

# Aggregates over `campaign_losses`.
PROGRAM_LOSS_METRICS = {
    "campaigns_counted": "count(lost_gmv)",
    "lost_gmv": total("lost_gmv"),
    "gmv": total("gmv"),
    "lost_gmv_pct": pct(total("lost_gmv"), total("gmv")),
}


@query
def stockout_mix(study: Study) -> DataFrame:
    """Compute the share of network order volume affected by each campaign's stock-outs.

    Stock-outs matter more in high-volume warehouses, so each warehouse is weighted by its order
    count over the previous 180 days. A product stocked out if any storage position had units at
    the end of the previous day and none did at the end of the promo day.
    """
    in_stock_template = "count_if({} AND units > 0) > 0"
    stock_flags_df = (
        get_snapshots_in_span(study, Span.covering(DAY_BEFORE, PROMO_DAY))
        .groupBy(*CAMPAIGN_WAREHOUSE_KEYS, "product_id")
        .agg(
            *named_columns(
                had_stock=in_stock_template.format(DAY_BEFORE.holds()),
                has_stock=in_stock_template.format(PROMO_DAY.holds()),
            )
        )
        .join(active_warehouse_ids(study), "warehouse_id")
    )
    warehouse_weights_df = (
        union_by_name(stock_flags_df, _count_warehouse_orders(study, WEIGHT_DAYS))
        .groupBy(*CAMPAIGN_WAREHOUSE_KEYS)
        .agg(
            *named_columns(
                ran_out="any(had_stock AND NOT has_stock)", volume=total("volume")
            )
        )
    )

    def build_volume_pct_expr(condition: str) -> str:
        pct_expr = rounded(f"100 * {total('volume', condition)}", total("volume"), 2)
        return f"coalesce({pct_expr}, 0)"

    return study.campaigns.summarise(
        warehouse_weights_df,
        warehouses="count(ran_out)",
        warehouses_with_stockout="count_if(ran_out)",
        total_weight=total("volume"),
        mix_affected_pct=build_volume_pct_expr("ran_out"),
        mix_covered_pct=build_volume_pct_expr("NOT ran_out"),
    )


def stockout_mix_from_bitmaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update the stored order bitmaps and compute `stockout_mix` with weights derived from them.

    When `Settings.order_bitmaps` points to the bitmap directory, `stockout_mix`, `stock_opportunity`
    and `program_lost_gmv` read exact warehouse order counts from it instead of scanning order lines.
    """
    bitmap_settings = replace(
        settings, order_bitmaps=output_dir or fresh_path(spark, "bitmaps")
    )
    study = Study.open(spark, data_dir, bitmap_settings)
    OrderBitmaps(spark, bitmap_settings.order_bitmaps, settings).update(study)
    return cast_decimals_to_double(stockout_mix.of(study))


@query
def stock_opportunity(study: Study) -> DataFrame:
    """Estimate each campaign's lost sales in active warehouses that stocked none of its products.

    A warehouse's capacity is its order count over the previous 30 days. The estimate assumes
    unstocked warehouses would have earned the same GMV per unit of capacity as stocked ones.
    """
    sales_df = (
        promo_sales(study)
        .groupBy(*CAMPAIGN_WAREHOUSE_KEYS)
        .agg(
            *named_columns(
                promo_gmv=total("gmv"), promo_orders=distinct_count("order_id")
            )
        )
    )
    capacity_df = (
        _compute_warehouse_capacities(
            study, sales_df, totals("promo_gmv", "promo_orders")
        )
        .filter("capacity > 0")
        .join(active_warehouse_ids(study), "warehouse_id")
    )
    return study.campaigns.summarise(
        capacity_df,
        stocked_warehouses="count_if(is_stocked)",
        unstocked_warehouses="count_if(NOT is_stocked)",
        stocked_capacity=f"greatest({total('capacity', 'is_stocked')}, 1)",
        unstocked_capacity=total("capacity", "NOT is_stocked"),
        **totals("promo_gmv", "promo_orders"),
    ).select(
        "*",
        *named_columns(
            conversion_pct=pct("promo_orders", "stocked_capacity"),
            lost_gmv=ratio("unstocked_capacity * promo_gmv", "stocked_capacity"),
        ),
    )


def campaign_losses(study: Study) -> DataFrame:
    """Return each campaign's promo `gmv` and, where it can be estimated, its `lost_gmv`.

    Capacity includes every warehouse with sales, even inactive or unknown ones.
    """
    sales_df = promo_sales(study).select(*CAMPAIGN_WAREHOUSE_KEYS, "gmv")
    return study.campaigns.summarise(
        _compute_warehouse_capacities(study, sales_df, totals("gmv")),
        stocked=total("capacity", "is_stocked"),
        unstocked=total("capacity", "NOT is_stocked"),
        gmv=total("gmv"),
    ).select(
        "campaign_id",
        "gmv",
        *named_columns(lost_gmv=f"nullif({ratio('gmv * unstocked', 'stocked')}, 0)"),
    )


@query
def program_lost_gmv(study: Study) -> DataFrame:
    """Estimate the additional GMV the program would have earned with every warehouse stocked.

    Includes planned campaigns. A campaign is counted if it had sales and both stocked and
    unstocked capacity.
    """
    return campaign_losses(study.with_planned).agg(
        *named_columns(**PROGRAM_LOSS_METRICS)
    )


@shared
def order_volumes(study: Study) -> DataFrame:
    """Count distinct orders per promo date and warehouse in both spans (null if there are none)."""
    spans = {name: span for span, name in VOLUME_COLUMN_BY_SPAN.items()}
    sales_df = study.sales(Span.covering(*VOLUME_COLUMN_BY_SPAN))
    return count_distinct_per_span(
        sales_df, study.campaigns, spans, "order_id", by=["warehouse_id"]
    )


def persist_order_volumes(study: Study, output_dir: str) -> None:
    """Materialize warehouse order counts for reuse, unless order bitmaps are configured."""
    if not study.settings.order_bitmaps:
        study.keep(order_volumes, output_dir)


def _count_warehouse_orders(study: Study, span: Span) -> DataFrame:
    """Count distinct orders in the span per campaign and warehouse, across all products."""
    campaigns = study.campaigns
    settings = study.settings
    if settings.order_bitmaps:
        bitmaps = OrderBitmaps(study.spark, settings.order_bitmaps, settings)
        order_counts_df = bitmaps.orders_per_promo_date(campaigns, span)
    elif (persisted_df := study.provided(order_volumes)) is not None:
        order_counts_df = persisted_df.select(
            "promo_date",
            "warehouse_id",
            *named_columns(orders=VOLUME_COLUMN_BY_SPAN[span]),
        )
        order_counts_df = order_counts_df.filter("orders IS NOT NULL")
    else:
        order_counts_df = count_distinct_per_promo_date(
            study.sales(span),
            campaigns,
            span,
            "order_id",
            by=["warehouse_id"],
            name="orders",
        )
    return campaigns.per_campaign(order_counts_df.withColumnRenamed("orders", "volume"))


def _compute_warehouse_capacities(
    study: Study, sales_df: DataFrame, sales_agg_exprs: dict[str, str]
) -> DataFrame:
    """Compute `capacity`, `is_stocked` and sales totals per campaign and warehouse."""
    stocked_warehouses_df = (
        get_snapshots_in_span(study, DAY_BEFORE)
        .filter("units > 0")
        .select(*CAMPAIGN_WAREHOUSE_KEYS, *named_columns(is_stocked="true"))
        .distinct()
        .join(active_warehouse_ids(study), "warehouse_id")
    )
    return (
        union_by_name(
            _count_warehouse_orders(study, CAPACITY_DAYS),
            stocked_warehouses_df,
            sales_df,
        )
        .groupBy(*CAMPAIGN_WAREHOUSE_KEYS)
        .agg(
            *named_columns(
                capacity=total("volume"),
                is_stocked="count(is_stocked) > 0",
                **sales_agg_exprs,
            )
        )
    )
