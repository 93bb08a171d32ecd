"""Detect stored campaigns that are stale because of late-arriving order lines.

Campaigns are frozen by age alone, but lines can arrive months late. Every export therefore stores a
watermark, and each campaign is compared with the watermark of the last run that computed or checked
it. The scan returns only lines past the oldest of these watermarks.
"""

from collections.abc import Collection, Mapping
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dayzero.basket.cross_sell import HABIT_DAYS
from dayzero.customers.habits import PRIOR_DAYS, REPEAT_DAYS
from dayzero.functions.dates import PROMO_DAY, Span, is_in_days
from dayzero.functions.expressions import Sql, named_columns, total, totals
from dayzero.impact.base import PROMO_ORDER_KEY, promo_orders
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.operators.joins import union_by_name
from dayzero.operators.narrowing import bloom_filter_by_key
from dayzero.plans.store import LATEST, ResultStore
from dayzero.sources.line_mark import LineMark
from dayzero.sources.workspace import pinned
from dayzero.study import Study

PRODUCT_DAYS = Span.covering(PRIOR_DAYS, REPEAT_DAYS)
IS_NEW = """
    IF(synced_at IS NULL, array_contains(undated_changes, day),
       synced_through IS NULL OR synced_at > synced_through)
"""


def count_new_lines_per_campaign(
    study: Study, store: ResultStore, current_watermark: LineMark
) -> DataFrame:
    """Count the new order lines that affect each campaign's main sections.

    - `product_lines` are sales of its products from 120 days before to 60 days after. Those on the
      promo day are summed into `late_gmv`.
    - `basket_lines` are promo-day sales of other products in its promo orders.
    - `history_lines` are lines with a category, cancelled or not, in its buyers' orders from the
      previous 60 days, which determine what counts as cross-selling.

    A campaign `is_stale` if it has any new lines. Campaigns that aren't stored are compared with the
    latest run, and without a watermark every line is new. `current_watermark` is the watermark of
    the study's order lines. Nothing is written to the store.
    """
    campaigns = study.campaigns
    watermarks = store.marks()
    scan_filter = _new_rows_predicate(watermarks.values(), current_watermark)
    orders_df = pinned(
        promo_orders(study).select(*CAMPAIGN_KEYS, "order_id", "user_id")
    )
    candidates_df = union_by_name(
        study.product_sales(PRODUCT_DAYS)
        .filter(scan_filter)
        .select(
            *CAMPAIGN_KEYS,
            "day",
            "synced_at",
            "gmv",
            *named_columns(product_lines="1L"),
        ),
        _count_basket_lines(study, orders_df, scan_filter),
        _count_history_lines(study, orders_df, scan_filter, watermarks.values()),
    )
    attempts_df = campaigns.calendar.join(
        store.campaigns, list(CAMPAIGN_KEYS), "left"
    ).select("campaign_id", *named_columns(attempt=f"coalesce(checked_in, {LATEST})"))
    # The lookup holds at most one watermark per stored campaign, plus that of the latest run.
    with_watermarks_df = candidates_df.join(
        campaigns.lookup(attempts_df), "campaign_id"
    ).join(
        campaigns.lookup(
            _build_watermark_df(study.spark, watermarks, current_watermark)
        ),
        "attempt",
    )
    return campaigns.summarise(
        with_watermarks_df.filter(IS_NEW),
        **totals("product_lines", "basket_lines", "history_lines"),
        is_stale="count(attempt) > 0",
        late_gmv=total("gmv", PROMO_DAY.holds()),
    )


def _count_basket_lines(
    study: Study, orders_df: DataFrame, scan_filter: Sql
) -> DataFrame:
    products_df = study.campaigns.lookup(study.campaigns.products)
    return (
        bloom_filter_by_key(
            study.sales(PROMO_DAY).filter(scan_filter), orders_df, "order_id"
        )
        .groupBy("order_id", "product_id", "day", "synced_at")
        .agg(*named_columns(basket_lines="count(*)", promo_date="day"))
        .join(orders_df, PROMO_ORDER_KEY)
        .groupBy("campaign_id", "product_id", "day", "synced_at")
        .agg(*named_columns(**totals("basket_lines")))
        .join(products_df, ["campaign_id", "product_id"], "left_anti")
    )


def _count_history_lines(
    study: Study,
    orders_df: DataFrame,
    scan_filter: Sql,
    watermarks: Collection[LineMark],
) -> DataFrame:
    """Count new lines in buyers' prior orders, shuffling only those lines and their orders."""
    new_lines_df = pinned(
        study.booked_lines(HABIT_DAYS)
        .filter(f"category IS NOT NULL AND ({scan_filter})")
        .groupBy("order_id", "day", "synced_at")
        .agg(*named_columns(history_lines="count(*)"))
    )
    return (
        new_lines_df.join(
            study.orders_among(new_lines_df, "order_id", HABIT_DAYS), "order_id"
        )
        .groupBy(
            "user_id",
            "order_day",
            "day",
            *named_columns(synced_at=_round_up_to_watermark(watermarks)),
        )
        .agg(*named_columns(**totals("history_lines")))
        .join(orders_df.drop("order_id").distinct(), "user_id")
        .filter(f"{HABIT_DAYS.holds()} AND {HABIT_DAYS.holds('order_day')}")
    )


def _new_rows_predicate(
    watermarks: Collection[LineMark], current_watermark: LineMark
) -> Sql:
    """Build a pushdown predicate that lets the scan skip files every run has already read."""
    if not all(watermark.synced_through for watermark in watermarks):
        return "true"
    min_synced_through = min(watermark.synced_through for watermark in watermarks)
    day_filter = is_in_days(
        "created_date",
        {
            day
            for watermark in watermarks
            for day in watermark.undated_changes(current_watermark)
        },
    )
    return f"synced_at > TIMESTAMP_NTZ'{min_synced_through}' OR synced_at IS NULL AND {day_filter}"


def _round_up_to_watermark(watermarks: Collection[LineMark]) -> Sql:
    """Build an expression that rounds `synced_at` up to the nearest watermark.

    This preserves watermark comparisons while reducing cardinality for high-volume accounts.
    """
    timestamps = sorted(
        {watermark.synced_through or datetime.max for watermark in watermarks}
        | {datetime.max}
    )
    literals = ", ".join(f"TIMESTAMP_NTZ'{timestamp}'" for timestamp in timestamps)
    return f"array_min(filter(array({literals}), mark -> mark >= synced_at))"


def _build_watermark_df(
    spark: SparkSession, watermarks: Mapping[int, LineMark], current_watermark: LineMark
) -> DataFrame:
    timestamps = [
        watermark.synced_through and str(watermark.synced_through)
        for watermark in watermarks.values()
    ]
    changed_days = [
        watermark.undated_changes(current_watermark)
        for watermark in watermarks.values()
    ]
    columns = {
        "attempt": list(watermarks),
        "time": pa.array(timestamps, pa.string()),
        "undated_changes": pa.array(changed_days, pa.list_(pa.date32())),
    }
    df = spark.createDataFrame(pa.table(columns))
    return df.select("*", *named_columns(synced_through="CAST(time AS TIMESTAMP_NTZ)"))
