"""Each user's channel order history, updated incrementally from the order stream."""

from pyspark.sql import DataFrame, SparkSession

from dayzero.customers.segments import LOOKBACK, classify_segment
from dayzero.functions.dates import date_literal
from dayzero.functions.expressions import named_columns, value_if
from dayzero.operators.skew import deduplicate_stream
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.sources.workspace import fresh_path
from dayzero.streaming.runner import CATCH_UP, Pace, mirror_stream_to_table


def stream_user_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = CATCH_UP,
    open_ended: bool = False,
) -> DataFrame:
    """Track each user's first and last channel order and order count, to segment without a scan.

    `segment` is the user's segment for a campaign held on `settings.as_of`. It is computed at read
    time, since users can lapse without any new row arriving.

    The history covers orders before the as-of date, with a separate table for each cutoff. With
    `open_ended`, no cutoff is applied and the same table is reused across days.
    """
    as_of_date = date_literal(settings.as_of)
    study = pace.study(spark, data_dir, settings, "app_orders")
    orders = study.order_deliveries().filter("is_channel AND user_id IS NOT NULL")
    if not open_ended:
        orders = orders.filter(f"order_day < {as_of_date}")
    user_stats = (
        deduplicate_stream(
            orders.select("order_id", "user_id", "order_day"), ["order_id"]
        )
        .groupBy("user_id")
        .agg(
            *named_columns(
                first_order_date="min(order_day)",
                last_order_date="max(order_day)",
                orders="count(*)",
            )
        )
    )
    cutoff_label = "open-ended" if open_ended else f"before-{settings.as_of}"
    history_dir = f"{output_dir or fresh_path(spark, 'users')}/{cutoff_label}"
    recent_order_date = value_if(
        "last_order_date",
        f"datediff(last_order_date, {as_of_date}) >= {LOOKBACK.first}",
    )
    history = mirror_stream_to_table(user_stats, ["user_id"], history_dir, pace)
    return history.select(
        "*", *named_columns(segment=classify_segment(recent_order_date, as_of_date))
    )
