"""Order ID bitmaps per warehouse and day, for exact distinct counts over any date range.

Daily counts aren't additive, since an order's lines may be booked on several days, but bitmaps can
be merged. Spark splits the IDs into buckets of 32,768, with one bitmap per non-empty bucket.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dayzero.functions.dates import Span, date_literal
from dayzero.functions.expressions import named_columns
from dayzero.operators.campaign_set import CampaignSet
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.stores.days import DayStore, DayTable, compute_day_digests
from dayzero.study import Study

BITMAPS = DayTable(
    "order_bitmaps",
    "warehouse_id BIGINT, bucket BIGINT, bitmap BINARY, day DATE",
    "day",
    "warehouse_id",
)
# Composite join key. A struct keeps the join null-safe for sales without a warehouse.
BITMAP_KEY = "struct(warehouse_id, bucket)"


class OrderBitmaps:
    """Stores the IDs of orders with a sale of any product as bitmaps per warehouse and day.

    Storage is compact when IDs are sequential, so that each bucket covers a short time range.
    Sparse IDs give the same counts, but need one bitmap each.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self._days = DayStore(spark, path, country=settings.country)

    def update(self, study: Study, since: date = date.min) -> list[date]:
        """Rebuild and return the days on or after `since` whose sales have changed."""
        sales = study.sales().filter(
            f"day >= {date_literal(since)} AND order_id IS NOT NULL"
        )
        sales = sales.select("day", "warehouse_id", "order_id")
        changed_days = self._days.changed(
            BITMAPS, compute_day_digests(sales, "day"), since
        )
        bitmaps = sales.groupBy(
            "day",
            "warehouse_id",
            *named_columns(bucket="bitmap_bucket_number(order_id)"),
        ).agg(
            *named_columns(bitmap="bitmap_construct_agg(bitmap_bit_position(order_id))")
        )
        self._days.replace({BITMAPS: (bitmaps, changed_days)})
        return sorted(changed_days)

    def orders_between(self, first: date, last: date) -> DataFrame:
        """Count distinct `orders` per `warehouse_id` in a date range."""
        days = {day for day in self._days.digests(BITMAPS) if first <= day <= last}
        return (
            self._read(days)
            .groupBy("warehouse_id", "bucket")
            .agg(*named_columns(orders="bitmap_count(bitmap_or_agg(bitmap))"))
            .groupBy("warehouse_id")
            .agg(*named_columns(orders="sum(orders)"))
        )

    def orders_per_promo_date(self, campaigns: CampaignSet, span: Span) -> DataFrame:
        """Count distinct `orders` per `warehouse_id` within the span of each `promo_date`.

        Most spans cover either all of a bucket's days or none. Spans are therefore first clipped to
        each bucket's days, without reading the bitmaps, and identical ranges share a single merge.
        """
        bitmaps = self._read().filter(campaigns.days(span).on_date("day"))
        bitmaps = bitmaps.select(*named_columns(shelf=BITMAP_KEY), "day", "bitmap")
        date_ranges = (
            campaigns.near(bitmaps.drop("bitmap"), span)
            .groupBy("shelf", "promo_date")
            .agg(*named_columns(first_day="min(day)", last_day="max(day)"))
            .groupBy("shelf", "first_day", "last_day")
            .agg(*named_columns(promo_dates="sort_array(collect_list(promo_date))"))
        )
        return (
            bitmaps.join(date_ranges, "shelf")
            .filter("day BETWEEN first_day AND last_day")
            .groupBy("shelf", "promo_dates")
            .agg(*named_columns(orders="bitmap_count(bitmap_or_agg(bitmap))"))
            .select(
                "shelf.warehouse_id",
                "orders",
                *named_columns(promo_date="explode(promo_dates)"),
            )
            .groupBy("promo_date", "warehouse_id")
            .agg(*named_columns(orders="sum(orders)"))
        )

    def _read(self, days: set[date] | None = None) -> DataFrame:
        self._days.require_written()
        return self._days.read(BITMAPS, days)
