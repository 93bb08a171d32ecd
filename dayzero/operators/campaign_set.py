"""A set of campaigns and the joins that attach facts to all of them in one pass."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_set, count

from dayzero.functions.dates import NeededDays, Span, date_literal
from dayzero.functions.expressions import Sql, named_columns
from dayzero.operators.narrowing import KeyFilter
from dayzero.sources.workspace import pinned

CAMPAIGN_KEYS = ("campaign_id", "promo_date")
# Salt buckets that spread a hot product's lines across tasks when the join key has no day.
PRODUCT_SALTS = 64


class CampaignSet:
    """Campaigns given as rows of `campaign_id`, `promo_date` and `product_id`.

    The rows are deduplicated, materialized and counted once. The count only determines whether joins
    get a broadcast hint. Lists too large to broadcast are joined on keys that split hot products.

    Attributes:
        products: One row per campaign and product.
        calendar: One row per campaign: `campaign_id` and `promo_date`.
        promo_days: The distinct promo days, ascending.
    """

    def __init__(self, rows: DataFrame, max_lookup_rows: int):
        self._spark = rows.sparkSession
        self._max_lookup_rows = max_lookup_rows
        levels = [[*CAMPAIGN_KEYS, "product_id"], [*CAMPAIGN_KEYS]]
        grouped = pinned(
            rows.groupingSets(levels, *levels[0]).agg(
                *named_columns(level="grouping_id()")
            )
        )
        self.products = grouped.filter("level = 0").select(levels[0])
        self.calendar = grouped.filter("level = 1").select(levels[1])
        self._size, days = self.products.agg(
            count("*"), collect_set("promo_date")
        ).collect()[0]
        self.promo_days = sorted(days)

    @cached_property
    def dates(self) -> DataFrame:
        """One row per promo day: `promo_date` and its zero-based `position`."""
        days = f"CAST(array({', '.join(map(date_literal, self.promo_days))}) AS ARRAY<DATE>)"
        one_row = self._spark.range(1, numPartitions=1)
        return one_row.selectExpr(f"posexplode({days}) AS (position, promo_date)")

    def days(self, span: Span) -> NeededDays:
        """Return the calendar days that a scan must read to cover every campaign's span."""
        return NeededDays(self.promo_days, span)

    def lookup(self, df: DataFrame, times: int = 1) -> DataFrame:
        """Broadcast `df` if small enough, assuming at most `times` rows per row of `products`."""
        return self._broadcast_if_few(df, times * self._size)

    def day_lookup(self, df: DataFrame, span: Span) -> DataFrame:
        """Broadcast `df` if small enough, assuming at most one row per row of `span_days(span)`."""
        return self._broadcast_if_few(df, len(self.promo_days) * len(span))

    def narrow(self, facts: DataFrame) -> DataFrame:
        """Bloom-filter facts to promoted products, for any list size. False positives may remain."""
        return KeyFilter.sized(self.products, "product_id", self._size).narrow(
            facts, "product_id"
        )

    def span_days(self, span: Span, day_col: str = "day") -> DataFrame:
        """Explode `dates` to one row per day of the span, turning a range join into an equi-join."""
        return self.dates.selectExpr("*", f"explode({span.days()}) AS {day_col}")

    def match(self, facts: DataFrame, span: Span) -> DataFrame:
        """Join each fact to every campaign that has its product and whose span contains its day."""
        return facts.join(self._product_days(span), ["product_id", "day"])

    def matched_by_any(self, facts: DataFrame, span: Span) -> DataFrame:
        """Keep the facts that match at least one campaign: the semi-join version of `match`."""
        return facts.join(self._product_days(span), ["product_id", "day"], "left_semi")

    def match_any_day(self, lines: DataFrame) -> DataFrame:
        """Join each order line to every campaign that has its product."""
        salted = lines.select(
            "*", *named_columns(salt=f"pmod(hash(order_id), {PRODUCT_SALTS})")
        )
        replicated = self.products.selectExpr(
            "*", f"explode(sequence(0, {PRODUCT_SALTS - 1})) AS salt"
        )
        return salted.join(
            self.lookup(replicated, PRODUCT_SALTS), ["product_id", "salt"]
        ).drop("salt")

    def near(self, facts: DataFrame, span: Span, day_col: str = "day") -> DataFrame:
        """Join each fact to every `promo_date` whose span contains its day, regardless of product."""
        return facts.join(
            self.day_lookup(self.span_days(span, day_col).drop("position"), span),
            day_col,
        )

    def per_campaign(self, per_date: DataFrame) -> DataFrame:
        """Replicate rows keyed by `promo_date` for each campaign on that date."""
        return per_date.join(self.lookup(self.calendar), "promo_date")

    def summarise(self, rows: DataFrame, /, **aggregates: Sql) -> DataFrame:
        """Aggregate to one row per `campaign_id`, including campaigns that have no rows.

        Every campaign gets placeholder rows with only its ID and `promo_date`, which avoids an
        outer join afterwards. The aggregates must therefore skip nulls: count a column, not `*`.
        """
        placeholders = self.products.select(*CAMPAIGN_KEYS)
        return (
            rows.unionByName(placeholders, allowMissingColumns=True)
            .groupBy("campaign_id")
            .agg(*named_columns(**aggregates))
        )

    def _product_days(self, span: Span) -> DataFrame:
        product_days = self.products.select(
            "*", *named_columns(day=f"explode({span.days()})")
        )
        return self.lookup(product_days, len(span))

    def _broadcast_if_few(self, df: DataFrame, max_rows: int) -> DataFrame:
        return broadcast(df) if max_rows <= self._max_lookup_rows else df
