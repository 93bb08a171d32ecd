"""A study bundles the input tables, the settings and the campaigns being measured."""

import inspect
from collections.abc import Callable
from functools import cached_property, wraps
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from dayzero.functions.dates import NeededDays, Span, date_literal
from dayzero.functions.expressions import Sql, cast_decimals_to_double
from dayzero.operators.campaign_set import CampaignSet
from dayzero.operators.narrowing import (
    bloom_filter_by_key_and_span,
    bloom_filter_by_key,
)
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.sources import records
from dayzero.sources.tables import Tables
from dayzero.sources.workspace import written
from dayzero.stores.facts import FactStore

Analysis = Callable[["Study"], DataFrame]


class Study:
    """The context passed to every analysis.

    It exposes fact tables filtered to the days its campaigns need, and memoizes the
    intermediate tables shared between analyses, so that a job can compute them once.
    Without `campaign_rows`, it measures the sheet's campaigns that have already taken place.
    """

    def __init__(
        self,
        tables: Tables,
        settings: Settings = DEFAULT_SETTINGS,
        campaign_rows: DataFrame | None = None,
        include_planned: bool = False,
    ):
        self.spark = tables.spark
        self.tables = tables
        self.settings = settings
        self._campaign_rows = campaign_rows
        self._include_planned = include_planned
        self._shared: dict[Analysis, DataFrame] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> "Study":
        """Create a study from the Parquet tables in `data_dir` and the fact store, if configured."""
        tables = Tables(spark, data_dir)
        if settings.fact_store:
            tables = FactStore(spark, settings.fact_store, settings).attach(tables)
        return cls(tables, settings)

    def about(self, campaign_rows: DataFrame) -> "Study":
        """Return a study of the given `campaign_id`, `promo_date` and `product_id` rows."""
        return Study(self.tables, self.settings, campaign_rows, self._include_planned)

    def line_parts(self) -> list["Study"]:
        """Return one study per stored part of the order lines. There is usually only one.

        An order's lines for a given day are all in one part. A union loses any partitioning by
        order that the parts have, so join each part to the orders first and union the results.
        """
        parts = (
            self.tables.replacing(order_lines=part) for part in self.tables.line_parts
        )
        study_args = self.settings, self._campaign_rows, self._include_planned
        return [Study(tables, *study_args) for tables in parts] or [self]

    @property
    def follows_sheet(self) -> bool:
        """Whether the campaigns come from the sheet. `with_planned` doesn't affect explicit ones."""
        return self._campaign_rows is None

    @cached_property
    def with_planned(self) -> "Study":
        """This study, extended to include the sheet's future campaigns."""
        if self._include_planned:
            return self
        return Study(
            self.tables, self.settings, self._campaign_rows, include_planned=True
        )

    @cached_property
    def sheet(self) -> DataFrame:
        """The cleaned campaign sheet, excluding future campaigns unless `include_planned` is set."""
        df = records.clean_sheet_rows(self.tables["campaign_skus"])
        return df if self._include_planned else df.filter(self.has_taken_place)

    @property
    def has_taken_place(self) -> Sql:
        """A SQL predicate that checks whether `promo_date` is on or before the as-of date."""
        return f"promo_date <= {date_literal(self.settings.as_of)}"

    @cached_property
    def campaigns(self) -> CampaignSet:
        """The campaigns being measured."""
        df = self.sheet if self._campaign_rows is None else self._campaign_rows
        return CampaignSet(df, self.settings.max_lookup_rows)

    def booked_lines(self, span: Span | None = None) -> DataFrame:
        """Return order lines, including cancelled ones. `span` prunes days no campaign needs."""
        return records.booked_lines(self._order_lines(span), self.settings)

    def sales(self, span: Span | None = None) -> DataFrame:
        """Return sales of all products. `span` prunes days no campaign needs."""
        return records.sales(self._order_lines(span), self.settings)

    def product_sales(self, span: Span) -> DataFrame:
        """Return the sales of each campaign's products within its span."""
        return self.campaigns.match(self.sales(span), span)

    def order_deliveries(self, span: Span | None = None) -> DataFrame:
        """Return order headers without deduplication, for analyses unaffected by duplicates."""
        if span is None:
            return records.order_deliveries(self.tables["app_orders"], self.settings)
        return self.deliveries_on(self.campaigns.days(span))

    def deliveries_on(self, days: NeededDays) -> DataFrame:
        """Return order headers for at least the given days, pruning date partitions if present."""
        df = self.tables["app_orders"].filter(days.on_wall_clock("created_at"))
        if "created_date" in df.columns:
            df = df.filter(days.on_date("created_date"))
        return records.order_deliveries(df, self.settings)

    def orders(self, span: Span | None = None, where: str = "true") -> DataFrame:
        """Return the orders matching `where`, deduplicated by `order_id`."""
        return self.order_deliveries(span).filter(where).dropDuplicates(["order_id"])

    def orders_among(
        self, keys_df: DataFrame, join_key: str, span: Span | None = None
    ) -> DataFrame:
        """Return deduplicated orders of known users whose `join_key` may be in `keys_df`.

        `keys_df` should be materialized. A Bloom filter drops other orders at scan time but allows
        false positives, so an exact join on the key must follow.
        """
        headers = self.order_deliveries(span).filter("user_id IS NOT NULL")
        return bloom_filter_by_key(headers, keys_df, join_key).dropDuplicates(
            ["order_id"]
        )

    def orders_near(self, members: DataFrame, span: Span) -> DataFrame:
        """Return deduplicated orders of `members` within the span around their own `promo_date`.

        `members` should be materialized. A Bloom filter drops other orders at scan time but allows
        false positives, so an exact join on `user_id` and the span must follow.
        """
        headers = self.order_deliveries(span).filter("user_id IS NOT NULL")
        candidate_orders = bloom_filter_by_key_and_span(
            headers, members, "user_id", span, "order_day"
        )
        return candidate_orders.dropDuplicates(["order_id"])

    def ledger_entries(self, span: Span | None = None) -> DataFrame:
        """Return funding ledger entries. `span` prunes days no campaign needs."""
        df = self.tables["funding_ledger"]
        if span is not None:
            df = df.filter(self.campaigns.days(span).on_instant("discount_at"))
        return records.ledger_entries(df, self.settings)

    def snapshots(self, span: Span) -> DataFrame:
        """Return stock snapshots of all products. `span` prunes days no campaign needs."""
        date_filter = self.campaigns.days(span).on_date("snapshot_date")
        return records.snapshots(
            self.tables["inventory_snapshots"].filter(date_filter), self.settings
        )

    def product_snapshots(self, span: Span) -> DataFrame:
        """Return the stock snapshots of each campaign's products within its span."""
        return self.campaigns.match(self.snapshots(span), span)

    def active_versions(self) -> DataFrame:
        """Return the versions in which a warehouse served the market's customers."""
        return records.active_versions(self.tables["warehouse_versions"], self.settings)

    def keep(self, analysis: Analysis, output_dir: str) -> None:
        """Materialize a shared table under `output_dir` for all later analyses to read."""
        self.provide(
            analysis, written(analysis(self), f"{output_dir}/{analysis.__name__}")
        )

    def provide(self, analysis: Analysis, df: DataFrame) -> None:
        """Register `df` as a shared table for all later analyses to use."""
        self._shared[analysis] = df

    def provided(self, analysis: Analysis) -> DataFrame | None:
        """Return a shared table, or None if it has not been built or registered."""
        return self._shared.get(analysis)

    def _order_lines(self, span: Span | None) -> DataFrame:
        df = self.tables["order_lines"]
        if span is not None:
            df = df.filter(self.campaigns.days(span).on_date("created_date"))
        return df


def shared(build: Analysis) -> Analysis:
    """Memoize a table used by several analyses, so that `Study.keep` can materialize it once."""

    @wraps(build)
    def wrapper(study: Study) -> DataFrame:
        if study.provided(wrapper) is None:
            study.provide(wrapper, build(study))
        return study.provided(wrapper)

    return wrapper


class Query(Protocol):
    """An analysis that can be run directly against a data directory."""

    of: Analysis

    def __call__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> DataFrame: ...


def query(build: Analysis) -> Query:
    """Wrap an analysis as a function of `(spark, data_dir)` that returns amounts as doubles.

    The underlying analysis remains available as `.of(study)`, with exact decimals, for other
    analyses to build on and for callers whose tables are not in a directory.
    """

    def run(
        spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> DataFrame:
        return cast_decimals_to_double(build(Study.open(spark, data_dir, settings)))

    run.__signature__ = inspect.signature(run)
    run.of = shared(build)
    return wraps(build)(run)
