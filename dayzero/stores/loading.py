"""The fact store load job and the daily totals used to validate a load."""

from pyspark.sql import DataFrame, SparkSession

from dayzero.functions.expressions import (
    named_columns,
    total,
    totals,
    cast_decimals_to_double,
)
from dayzero.operators.joins import union_by_name
from dayzero.operators.skew import repartition_by_size
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.sources.tables import Tables
from dayzero.sources.workspace import fresh_path
from dayzero.stores.facts import FactStore
from dayzero.study import Study


def fact_store_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load order lines and orders into tables partitioned by day and bucketed by order.

    Jobs read these instead of the raw tables when `Settings.fact_store` points to the directory.
    Returns `daily_facts`, computed from the stored tables only.
    """
    store = FactStore(spark, output_dir or fresh_path(spark, "facts"), settings)
    store.load(Tables(spark, data_dir))
    study = Study(store.attach(Tables(spark), by_order=True), settings)
    return cast_decimals_to_double(daily_facts(study, store.size))


def daily_facts(study: Study, num_rows: int | None = None) -> DataFrame:
    """Aggregate and reconcile the lines booked and the orders created per `fact_date`.

    `linked_gmv` is the GMV of sales that match an order from any day, and `channel_gmv` the GMV of
    those that match a channel order. `users` counts the known users of the matched orders.
    `orders_with_sales` counts the day's `orders` that have a sale on any day.

    `num_rows` is the table size, if known, and sets the partition count for the user aggregation.
    """
    sales_aggs = {
        name: total(name, "count_to_gmv") for name in ("gmv", "units", "discount")
    }

    def join_lines_to_orders(part: Study) -> DataFrame:
        return (
            part.booked_lines()
            .groupBy("order_id", "day")
            .agg(
                *named_columns(
                    lines="count(*)", sales="count_if(count_to_gmv)", **sales_aggs
                )
            )
            .join(study.orders(), "order_id", "left")
        )

    user_day_aggs = {
        **totals("lines", "sales", *sales_aggs),
        "linked_gmv": total("gmv", "order_day IS NOT NULL"),
        "channel_gmv": total("gmv", "is_channel"),
    }
    booking_day_aggs = totals(*user_day_aggs) | {
        "users": "count_if(user_id IS NOT NULL AND sales > 0)"
    }
    joined = union_by_name(*map(join_lines_to_orders, study.line_parts()))
    lines_by_day = (
        (
            repartition_by_size(joined, num_rows, "day", "user_id")
            if num_rows
            else joined
        )
        .groupBy("day", "user_id")
        .agg(*named_columns(**user_day_aggs))
        .groupBy(*named_columns(fact_date="day"))
    )

    orders = study.orders().select(
        "order_id", *named_columns(fact_date="order_day", has_sale="false")
    )
    for part in study.line_parts():
        orders_with_sales = (
            part.sales().select("order_id", *named_columns(is_sold="true")).distinct()
        )
        orders = orders.join(orders_with_sales, "order_id", "left").select(
            "order_id",
            "fact_date",
            *named_columns(has_sale="has_sale OR is_sold IS TRUE")
        )
    order_day_aggs = {"orders": "count(*)", "orders_with_sales": "count_if(has_sale)"}
    orders_by_day = orders.groupBy("fact_date")
    return (
        union_by_name(
            lines_by_day.agg(*named_columns(**booking_day_aggs)),
            orders_by_day.agg(*named_columns(**order_day_aggs)),
        )
        .groupBy("fact_date")
        .agg(*named_columns(**totals(*booking_day_aggs, *order_day_aggs)))
    )
