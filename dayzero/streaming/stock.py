"""Streaming jobs that maintain the warehouse dimension and sold-out product alerts."""

from pyspark.sql import DataFrame, SparkSession

from dayzero.catalog.geography import campaign_warehouses, get_latest_versions
from dayzero.functions.dates import DAY_BEFORE, PROMO_DAY, Span
from dayzero.functions.expressions import Sql, named_columns, value_if
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.sources.workspace import fresh_path
from dayzero.streaming.runner import CATCH_UP, Pace, mirror_stream_to_table

RESTOCK_DAYS = Span(1, 7)
CAMPAIGN_WAREHOUSE_KEYS = ["campaign_id", "warehouse_id"]


def stream_soldout_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Track promoted products that sold out in a warehouse, and when they were restocked.

    An alert requires positive stock the day before the campaign and recorded stock of zero or less
    on the promo day; missing data raises none. A day's storage positions may arrive separately, so
    an alert is retracted if a later row invalidates it. `restocked_date` looks up to a week ahead.
    """
    study = pace.study(spark, data_dir, settings, "inventory_snapshots").with_planned
    restock_date_exprs = ", ".join(
        value_if(
            f"date_add(promo_date, {offset})", f"{_stock(Span(offset, offset))} > 0"
        )
        for offset in range(RESTOCK_DAYS.first, RESTOCK_DAYS.last + 1)
    )
    stock_levels = (
        study.product_snapshots(Span.covering(DAY_BEFORE, RESTOCK_DAYS))
        .groupBy(*CAMPAIGN_KEYS, "warehouse_id", "product_id")
        .agg(
            *named_columns(
                opening_stock=_stock(DAY_BEFORE),
                closing_stock=_stock(PROMO_DAY),
                restocked_date=f"coalesce({restock_date_exprs})",
            )
        )
        # Rows still missing a stock count never raised an alert, so there is nothing to retract.
        .filter("opening_stock IS NOT NULL AND closing_stock IS NOT NULL")
        .join(
            campaign_warehouses.of(study).select(*CAMPAIGN_WAREHOUSE_KEYS),
            CAMPAIGN_WAREHOUSE_KEYS,
        )
    )
    output_dir = output_dir or fresh_path(spark, "alerts")
    retract_condition = "opening_stock <= 0 OR closing_stock > 0"
    alerts = mirror_stream_to_table(
        stock_levels,
        [*CAMPAIGN_WAREHOUSE_KEYS, "product_id"],
        output_dir,
        pace,
        withdraw=retract_condition,
    )
    return alerts.filter(study.has_taken_place).drop("promo_date")


def stream_warehouse_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert the latest active version of each warehouse as versions arrive.

    A late-arriving older version never overwrites a newer one, and inactive versions are ignored.
    """
    study = pace.study(spark, data_dir, settings, "warehouse_versions")
    latest_versions = get_latest_versions(
        study.active_versions(), "warehouse_id"
    ).select(
        "warehouse_id",
        "warehouse_name",
        "city",
        *named_columns(synced_date="date(synced_at)"),
    )
    return mirror_stream_to_table(
        latest_versions,
        ["warehouse_id"],
        output_dir or fresh_path(spark, "warehouses"),
        pace,
    )


def _stock(day: Span) -> Sql:
    return f"sum({value_if('units', day.holds())})"
