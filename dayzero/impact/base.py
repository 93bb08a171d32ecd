"""Base datasets for most analyses: promo-day order lines, orders and buyers."""

from pyspark.sql import DataFrame, SparkSession

from dayzero.functions.dates import PROMO_DAY, Span
from dayzero.functions.expressions import (
    Sql,
    named_columns,
    totals,
    cast_decimals_to_double,
)
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.operators.joins import left_join_where
from dayzero.operators.narrowing import bloom_filter_by_key_and_span
from dayzero.operators.skew import salted_join
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.sources.stored_table import StoredTable
from dayzero.sources.workspace import fresh_path, materialize_to_temp
from dayzero.study import Study, shared

AMOUNTS = totals("gmv", "units", "discount")
TOTALS = AMOUNTS | {"orders": "count(order_id)"}
PROMO_ORDER_KEY = ["order_id", "promo_date"]
UNUSED_LINE_COLUMNS = ("country", "count_to_gmv", "created_date", "synced_at")
HEADER_COLUMNS = ("user_id", "order_hour")
# The window over which export sections track a campaign's buyers.
BUYER_DAYS = Span(-120, 60)


@shared
def promo_sales(study: Study) -> DataFrame:
    """Return the promo-day sales of each campaign's products across all cities."""
    return study.product_sales(PROMO_DAY).drop(*UNUSED_LINE_COLUMNS)


@shared
def promo_orders(study: Study) -> DataFrame:
    """Return the promo amounts and `lines` count per campaign and order with a promo sale.

    `user_id` and `order_hour` are null unless the order was also created on the promo day.
    Lines are aggregated before the join to orders, so a very large order is shuffled as one row.
    """
    headers = study.orders(PROMO_DAY).select("order_id", "order_day", *HEADER_COLUMNS)
    # With the day as a second join key, Spark would shuffle even tables that are bucketed by order.
    is_same_day = "datediff(order_day, promo_date) = 0"
    orders = left_join_where(
        promo_order_totals(study), headers, ["order_id"], is_same_day
    )
    return orders.drop("order_day")


def promo_order_totals(study: Study) -> DataFrame:
    """Return `promo_orders` without the header columns, which avoids scanning orders."""
    return _aggregate_by_order(promo_sales(study))


@shared
def buyers(study: Study) -> DataFrame:
    """Return one row per campaign and non-null user who placed a promo order on the promo day."""
    return _get_distinct_users(promo_orders(study))


@shared
def buyer_orders(study: Study) -> DataFrame:
    """Return a deduplicated superset of buyers' orders within `BUYER_DAYS` of their campaigns."""
    return study.orders_near(buyers(study), BUYER_DAYS).drop("order_hour")


def get_materialized_buyer_orders(study: Study, span: Span) -> DataFrame | None:
    """Return `buyer_orders` for a span's dates, or None unless materialized and covering the span."""
    materialized_orders = study.provided(buyer_orders)
    if materialized_orders is None or Span.covering(span, BUYER_DAYS) != BUYER_DAYS:
        return None
    return materialized_orders.filter(study.campaigns.days(span).on_date("order_day"))


def materialize_orders_for_buyers(
    study: Study, selected_buyers: DataFrame, span: Span, where: Sql = "true"
) -> DataFrame:
    """Materialize for reuse the buyers' orders that match `where` within their campaigns' span.

    The result is a superset, so callers must apply an exact join on `user_id` and the span.
    """
    if (materialized_orders := get_materialized_buyer_orders(study, span)) is None:
        orders = study.orders_near(selected_buyers, span)
    else:
        orders = bloom_filter_by_key_and_span(
            materialized_orders, selected_buyers, "user_id", span, "order_day"
        )
    return materialize_to_temp(
        orders.filter(where).select("order_id", "user_id", "order_day")
    )


def promo_sales_with_buyer(study: Study) -> DataFrame:
    """Enrich `promo_sales` with the header columns of `promo_orders`.

    This join must stay at line level, so it is salted to spread oversized orders across tasks.
    """
    return salted_join(
        promo_sales(study), _get_promo_day_headers(study), PROMO_ORDER_KEY, "left"
    )


def use_promo_base(study: Study, base_df: DataFrame) -> None:
    """Register a materialized `promo_sales_with_buyer` as the input to the study's analyses."""
    study.provide(promo_sales, base_df.drop(*HEADER_COLUMNS))
    study.provide(promo_orders, _aggregate_by_order(base_df, *HEADER_COLUMNS))
    study.provide(buyers, _get_distinct_users(base_df))


def promo_base(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return every campaign's promo sales with their total discount and buyer.

    A line that matches two campaigns appears under both. A line with no matching order is kept
    with a null `user_id`. The rows are saved, with all line columns, to the `promo_sales` table,
    which `use_promo_base` provides to other analyses in place of the fact tables.
    """
    base_df = promo_sales_with_buyer(Study.open(spark, data_dir, settings))
    output_dir = output_dir or fresh_path(spark, "base")
    return cast_decimals_to_double(
        StoredTable.publish(base_df, f"{output_dir}/promo_sales")
    ).select(
        "campaign_id",
        "order_id",
        "product_id",
        "reference_id",
        "warehouse_id",
        "gmv",
        "units",
        "discount",
        "user_id",
    )


def _get_promo_day_headers(study: Study) -> DataFrame:
    return (
        study.order_deliveries(PROMO_DAY)
        .select("order_id", *named_columns(promo_date="order_day"), *HEADER_COLUMNS)
        .dropDuplicates(PROMO_ORDER_KEY)
    )


def _aggregate_by_order(lines: DataFrame, *header_columns: str) -> DataFrame:
    return lines.groupBy(*CAMPAIGN_KEYS, "order_id", *header_columns).agg(
        *named_columns(**AMOUNTS, lines="count(*)")
    )


def _get_distinct_users(df: DataFrame) -> DataFrame:
    return df.filter("user_id IS NOT NULL").select(*CAMPAIGN_KEYS, "user_id").distinct()
