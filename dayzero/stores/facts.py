"""A market's order lines and orders, partitioned and bucketed for the analyses' access patterns.

The raw orders are unsorted, so every analysis needs a full scan and a shuffle to join them with
their lines. Here both tables are partitioned by day and bucketed identically by `order_id`.
Date range reads prune the other partitions, and lines join to orders without a shuffle as long
as one bucket, across all days, fits in a single task.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, to_date

from dayzero.concurrency import map_concurrently
from dayzero.functions.dates import PROMO_DAY, NeededDays, is_in_days, date_literal
from dayzero.operators.skew import find_hot_keys, repartition_by_size
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.sources.records import in_market
from dayzero.sources.schemas import SCHEMAS
from dayzero.sources.tables import Tables
from dayzero.sources.workspace import pinned, run_scope
from dayzero.stores.days import (
    DayStore,
    DayTable,
    Digests,
    compute_day_digests,
    row_count,
)

DAY_COLUMN = "created_date"
LINES = DayTable(
    "order_lines", SCHEMAS["order_lines"], DAY_COLUMN, "order_id", is_bucketed=True
)
ORDER = f"{SCHEMAS['app_orders']}, {DAY_COLUMN} DATE"
ORDERS = DayTable("orders", ORDER, DAY_COLUMN, "order_id", is_bucketed=True)
# Lines of orders large enough to skew a bucket are stored here, in as many files as needed.
OVERSIZED_LINES = DayTable(
    "oversized_lines", SCHEMAS["order_lines"], DAY_COLUMN, "order_id"
)

ROWS_PER_FILE = 2_000_000
MIN_BUCKETS = 2
# Row limit per bucket, since Spark reads a bucket's files across all days in a single task.
ROWS_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class LoadResult:
    """Summary of a load: the days rewritten in each table and the store's bucket count."""

    line_days: list[date]
    order_days: list[date]
    buckets: int


class FactStore:
    """Stores all of the market's order lines and orders, with their source columns unchanged.

    Cancelled and duplicate lines are retained, redelivered orders are deduplicated, and unmatched
    rows are kept on both sides. Rows with a null date are excluded.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self._settings = settings
        self._days = DayStore(spark, path, country=settings.country)

    def load(
        self, tables: Tables, since: date = date.min, buckets: int | None = None
    ) -> LoadResult:
        """Sync the store with the raw tables, rewriting only the daily partitions that changed.

        Changes are detected by checksum in one shuffle-free scan, which catches late, corrected and
        deleted rows and makes reloading the same tables a no-op. Days before `since` are neither
        read nor modified.

        The first load sizes the bucket count for its largest day. Later loads reuse that count,
        unless `buckets` specifies a different one, which triggers a full rewrite.
        """
        needs_rebucketing = buckets is not None and self._days.buckets not in (
            None,
            buckets,
        )
        since = date.min if needs_rebucketing else since
        lines, orders = (
            tables[name].filter(in_market(self._settings))
            for name in ("order_lines", "app_orders")
        )
        sources = {
            LINES: lines.filter(f"{DAY_COLUMN} >= {date_literal(since)}"),
            ORDERS: orders.filter(f"created_at >= TIMESTAMP_NTZ'{since}'").withColumn(
                DAY_COLUMN, to_date("created_at")
            ),
        }
        digests = map_concurrently(
            tables.spark,
            lambda df: compute_day_digests(df, DAY_COLUMN),
            sources.values(),
        )
        line_days, order_days = (
            self._days.changed(table, source_digests, since)
            | (source_digests if needs_rebucketing else {})
            for table, source_digests in zip(sources, digests)
        )
        buckets = buckets or self._days.buckets or _choose_bucket_count(*digests)

        with run_scope():
            lines = lines.filter(is_in_days(DAY_COLUMN, line_days))
            hot_keys = broadcast(
                pinned(find_hot_keys(lines, col("order_id")).select("_key"))
            )
            is_hot_key = col("order_id") == col("_key")
            date_filter = NeededDays(order_days, PROMO_DAY).on_wall_clock("created_at")
            raw_orders = repartition_by_size(
                sources[ORDERS].filter(date_filter), row_count(order_days), "order_id"
            )
            changes = {
                LINES: (lines.join(hot_keys, is_hot_key, "left_anti"), line_days),
                OVERSIZED_LINES: (
                    lines.join(hot_keys, is_hot_key, "left_semi"),
                    line_days,
                ),
                ORDERS: (raw_orders.distinct(), order_days),
            }
            self._days.replace(changes, buckets)
        return LoadResult(sorted(line_days), sorted(order_days), buckets)

    @property
    def size(self) -> int:
        """The source row count of the larger table."""
        return max(row_count(self._days.digests(table)) for table in (LINES, ORDERS))

    def attach(self, tables: Tables, by_order: bool = False) -> Tables:
        """Return `tables` with the raw lines and orders replaced by the store's current snapshot.

        Buckets too large for one task are read as unbucketed files. In that case `by_order`, meant
        for jobs that join all lines to all orders, co-partitions both into task-sized partitions.
        """
        self._days.require_written()

        def read_table(table: DayTable) -> DataFrame:
            if self.size <= self._days.buckets * ROWS_PER_BUCKET:
                return self._days.read_bucketed(table)
            df = self._days.read(table)
            return repartition_by_size(df, self.size, table.key) if by_order else df

        parts = [read_table(LINES)]
        if self._days.has_rows(OVERSIZED_LINES):
            parts.append(self._days.read(OVERSIZED_LINES))
        return tables.replacing(app_orders=read_table(ORDERS)).with_line_parts(parts)

    def lines(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Return the lines booked in a date range, without listing any other partition."""
        return self._between(LINES, first, last).union(
            self._between(OVERSIZED_LINES, first, last)
        )

    def orders(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Return the orders created in a date range, including a `created_date` column."""
        return self._between(ORDERS, first, last)

    def superseded(self) -> list[str]:
        """List earlier loads with no live partitions, which the storage retention job can expire."""
        return self._days.superseded()

    def _between(self, table: DayTable, first: date, last: date) -> DataFrame:
        days = {day for day in self._days.digests(table) if first <= day <= last}
        return self._days.read(table, days)


def _choose_bucket_count(*tables: Digests) -> int:
    """Return a power of two that keeps the largest day's files within `ROWS_PER_FILE`."""
    max_daily_rows = max(
        (num_rows for digests in tables for num_rows, _ in digests.values()), default=1
    )
    return max(
        2 ** (math.ceil(max_daily_rows / ROWS_PER_FILE) - 1).bit_length(), MIN_BUCKETS
    )
