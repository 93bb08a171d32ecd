"""Campaign sales, updated incrementally from the order line and order streams.

Planned campaigns are tracked too, so their baseline is ready by their promo day. A campaign added
to the sheet later only sees rows processed after that; use a new output directory to backfill it.
"""

from pyspark.sql import DataFrame, SparkSession

from dayzero.demand.timeline import TIMELINE
from dayzero.functions.dates import DAY_INDEX, PROMO_DAY
from dayzero.functions.expressions import (
    named_columns,
    total,
    totals,
    cast_decimals_to_double,
)
from dayzero.impact.base import AMOUNTS
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.operators.joins import union_by_name
from dayzero.operators.narrowing import bloom_filter_by_key
from dayzero.operators.skew import deduplicate_stream
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.sources.stored_table import StoredTable
from dayzero.sources.workspace import fresh_path, pinned
from dayzero.streaming.runner import (
    CATCH_UP,
    Pace,
    mirror_stream_to_table,
    run_stream,
    upsert_days,
)

ORDER = ["promo_date", "order_id"]
MONEY_TOTALS = totals("gmv", "discount")
HOURLY_SALES_SCHEMA = """
    campaign_id STRING, promo_date DATE, order_hour INT, gmv DOUBLE, discount DOUBLE, orders BIGINT,
    buyers BIGINT, first_seen_buyers BIGINT
"""


def stream_daily_timeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Update each campaign's daily sales as order lines arrive, including late ones.

    Every line contributes to the amounts, but lines are deduplicated by order to count `orders`, so
    the count is exact even if an order's lines arrive in different batches.
    """
    study = pace.study(spark, data_dir, settings, "order_lines").with_planned
    lines = study.product_sales(TIMELINE)
    dedup_keys = ["campaign_id", "day", "order_id"]
    distinct_orders = deduplicate_stream(
        lines.select(*dedup_keys, "promo_date"), dedup_keys
    )
    daily_sales = (
        union_by_name(lines.select(*CAMPAIGN_KEYS, "day", *AMOUNTS), distinct_orders)
        .groupBy(*CAMPAIGN_KEYS, "day")
        .agg(*named_columns(**AMOUNTS, orders="count(order_id)"))
        .select(
            *CAMPAIGN_KEYS,
            *named_columns(sale_date="day", day_index=DAY_INDEX),
            *AMOUNTS,
            "orders",
        )
    )
    output_dir = output_dir or fresh_path(spark, "timeline")
    timeline = mirror_stream_to_table(
        daily_sales, ["campaign_id", "sale_date"], output_dir, pace
    )
    return cast_decimals_to_double(
        timeline.filter(study.has_taken_place).drop("promo_date")
    )


def stream_promo_day_hourly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Track each promo day's sales and buyers by the hour in which the orders were placed.

    Both streams are unioned into one stateful aggregation, with one row per order header and one
    per order and campaign for the lines. The side that arrives first is buffered in the `details`
    table, and duplicate headers have no effect. `first_seen_buyers` counts each buyer in their
    earliest hour only, so its running total is the campaign's reach.
    """
    study = pace.study(
        spark, data_dir, settings, "order_lines", "app_orders"
    ).with_planned
    headers = study.order_deliveries(PROMO_DAY).withColumnRenamed(
        "order_day", "promo_date"
    )
    key_columns = [*ORDER, "campaign_id"]
    sales_and_headers = (
        union_by_name(study.product_sales(PROMO_DAY), headers)
        .groupBy(*key_columns)
        .agg(
            *named_columns(
                **MONEY_TOTALS, user_id="max(user_id)", order_hour="max(order_hour)"
            )
        )
    )
    output_dir = output_dir or fresh_path(spark, "hourly")
    details_table = StoredTable(
        spark,
        f"{output_dir}/details",
        sales_and_headers.schema,
        key_columns,
        partition="promo_date",
    )
    hourly_table = StoredTable(
        spark,
        f"{output_dir}/current",
        HOURLY_SALES_SCHEMA,
        ["campaign_id", "order_hour"],
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        details = upsert_days(details_table, batch_df)
        sales = pinned(
            details.filter("campaign_id IS NOT NULL").select(
                *key_columns, *MONEY_TOTALS
            )
        )
        orders = details.filter("campaign_id IS NULL").select(
            *ORDER, "user_id", "order_hour"
        )
        hourly_table.upsert(
            _aggregate_by_hour(
                sales.join(bloom_filter_by_key(orders, sales, "order_id"), ORDER)
            )
        )

    run_stream(sales_and_headers, write_batch, output_dir, pace)
    return hourly_table.read().filter(study.has_taken_place).drop("promo_date")


def _aggregate_by_hour(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy(*CAMPAIGN_KEYS, "user_id", "order_hour")
        .agg(*named_columns(**MONEY_TOTALS, orders="count(*)"))
        .select(
            "*",
            *named_columns(
                first_hour="min(order_hour) OVER (PARTITION BY campaign_id, user_id)"
            ),
        )
        .groupBy(*CAMPAIGN_KEYS, "order_hour")
        .agg(
            *named_columns(
                **MONEY_TOTALS,
                orders=total("orders"),
                buyers="count(user_id)",
                first_seen_buyers="count_if(user_id IS NOT NULL AND order_hour = first_hour)",
            )
        )
    )
