"""Filters and derived columns for sales, orders, ledger entries, stock, warehouses and sheet rows.

These are row-level transformations, so batch and streaming jobs share them.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from dayzero.functions.dates import utc_day
from dayzero.functions.expressions import named_columns
from dayzero.functions.text import non_blank
from dayzero.settings import Settings
from dayzero.sources.schemas import BUCKETS

LINE_DISCOUNT = " + ".join(f"coalesce({bucket}, 0)" for bucket in BUCKETS)


def booked_lines(order_lines: DataFrame, settings: Settings) -> DataFrame:
    """Return the market's order lines with `day` and total `discount`, including cancelled ones."""
    return order_lines.filter(in_market(settings)).select(
        "*", *named_columns(day="created_date", discount=LINE_DISCOUNT)
    )


def sales(order_lines: DataFrame, settings: Settings) -> DataFrame:
    """Return the booked lines that were not cancelled. Duplicate rows count as separate sales."""
    return booked_lines(order_lines, settings).filter("count_to_gmv")


def order_deliveries(app_orders: DataFrame, settings: Settings) -> DataFrame:
    """Return the market's order headers. The feed may contain duplicate orders."""
    return app_orders.filter(in_market(settings)).select(
        "order_id",
        "user_id",
        "created_at",
        *named_columns(order_day="date(created_at)", order_hour="hour(created_at)"),
        _contains_ignore_case("store_type", settings.channel).alias("is_channel"),
    )


def ledger_entries(funding_ledger: DataFrame, settings: Settings) -> DataFrame:
    """Add the UTC `day` and `funder` (GROWTH, MAKER, or null if `list_allies` is null)."""
    is_growth = _contains_ignore_case("list_allies", settings.growth_fund)
    has_payers = col("list_allies").isNotNull()
    return funding_ledger.select(
        "*",
        *named_columns(day=utc_day("discount_at")),
        when(is_growth, "GROWTH").when(has_payers, "MAKER").alias("funder"),
    )


def snapshots(inventory_snapshots: DataFrame, settings: Settings) -> DataFrame:
    """Return the market's end-of-day inventory snapshots, one row per storage position."""
    return inventory_snapshots.filter(in_market(settings)).withColumnRenamed(
        "snapshot_date", "day"
    )


def active_versions(warehouse_versions: DataFrame, settings: Settings) -> DataFrame:
    """Return the market's warehouse versions, excluding inactive ones and distribution centres."""
    return warehouse_versions.filter(in_market(settings)).filter(
        "NOT is_cedi AND NOT contains(warehouse_name, 'INACTIVE')"
    )


def clean_sheet_rows(campaign_skus: DataFrame) -> DataFrame:
    """Null out blank text, drop rows missing a campaign, date or product, and add `campaign_id`."""
    text_columns = ("campaign_name", "product_name", "city", "status")
    return (
        campaign_skus.withColumns(
            {column: expr(non_blank(column)) for column in text_columns}
        )
        .filter(
            "campaign_name IS NOT NULL AND promo_date IS NOT NULL AND product_id IS NOT NULL"
        )
        .select(
            "*",
            *named_columns(
                campaign_id="concat(campaign_name, '_', string(promo_date))"
            ),
        )
    )


def in_market(settings: Settings) -> Column:
    """Build a predicate that matches rows in the configured country."""
    return col("country") == settings.country


def _contains_ignore_case(column: str, text: str) -> Column:
    """Build a case-insensitive substring match. A regex is far faster than lowercasing each row."""
    return col(column).rlike(("(?i)" if text.isascii() else "(?iu)") + re.escape(text))
