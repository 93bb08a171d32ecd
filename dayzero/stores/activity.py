"""An index of the days on which each user ordered in the channel."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from dayzero.functions.dates import PROMO_DAY, NeededDays, days_between
from dayzero.functions.expressions import named_columns
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.stores.days import DayStore, DayTable
from dayzero.study import Study

ACTIVE_DAYS = DayTable(
    "active_days",
    "user_id BIGINT, order_day DATE, orders BIGINT",
    "order_day",
    "user_id",
)


def count_daily_user_orders(
    deliveries: DataFrame, has_repeats: bool = True
) -> DataFrame:
    """Count distinct orders per user and day as `orders`, excluding null user IDs.

    All joins on user start from this aggregate, since one row per user and day limits skew from
    busy accounts. For deduplicated input, `has_repeats=False` needs one shuffle instead of two.
    """
    count_expr = "count(DISTINCT order_id)" if has_repeats else "count(order_id)"
    return (
        deliveries.filter("user_id IS NOT NULL")
        .groupBy("user_id", "order_day")
        .agg(*named_columns(orders=count_expr))
    )


class ActivityIndex:
    """Persisted `count_daily_user_orders` output for the channel, from `history_start` onward.

    It stores daily rows rather than each user's latest state, so it supports point-in-time queries
    and each day can be added or reprocessed independently.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self.spark = spark
        self.first_day = settings.history_start
        self._days = DayStore(
            spark, path, country=settings.country, channel=settings.channel
        )

    @property
    def last_day(self) -> date:
        """The last day indexed without gaps, or the day before `first_day` for an empty index."""
        indexed_days = self._days.digests(ACTIVE_DAYS)
        day = self.first_day
        while day in indexed_days:
            day += timedelta(1)
        return day - timedelta(1)

    def add_day(self, study: Study, day: date) -> None:
        """Write or overwrite one day's partition using only that day's orders."""
        self.add_days(study, [day])

    def add_days(self, study: Study, days: Collection[date]) -> None:
        """Write or overwrite the partitions for several days in one pass."""
        orders = study.deliveries_on(NeededDays(days, PROMO_DAY)).filter("is_channel")
        self._days.replace(
            {ACTIVE_DAYS: (count_daily_user_orders(orders), dict.fromkeys(days))}
        )

    def catch_up(self, study: Study, end_day: date, lookback_days: int = 3) -> None:
        """Backfill through `end_day`, reprocessing the last indexed days for late-arriving data."""
        start_day = max(self.last_day - timedelta(lookback_days - 1), self.first_day)
        self.add_days(study, days_between(start_day, end_day))

    def active_days(self, end_day: date | None = None) -> DataFrame:
        """Return `user_id`, `order_day` and `orders` from `first_day` through `end_day`.

        `end_day` defaults to `last_day`. A later date raises `LookupError`, since users who
        ordered only on the missing days would be misclassified as new.
        """
        end_day = end_day or self.last_day
        if end_day > self.last_day:
            raise LookupError(
                f"The activity index ends on {self.last_day}, before {end_day}."
            )
        return self._days.read(ACTIVE_DAYS, set(days_between(self.first_day, end_day)))
