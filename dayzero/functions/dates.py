"""Day offsets relative to a promo day, and date range filters for scan pruning."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, time
from heapq import nlargest
from itertools import pairwise

from dayzero.functions.expressions import Sql

SECONDS_PER_DAY = 86_400
CALENDAR_DAYS = date.max.toordinal()
DAY_INDEX = "datediff(day, promo_date)"
PROMO_MONTH = "left(string(promo_date), 7)"

# More range predicates make the scan's generated code too large for the JVM to compile well.
MAX_SCAN_RANGES = 6
MAX_LISTED_DAYS = 400


@dataclass(frozen=True)
class Span:
    """An inclusive range of day offsets from `first` to `last`, relative to the promo day."""

    first: int
    last: int

    def __len__(self) -> int:
        return self.last - self.first + 1

    def holds(self, day: Sql = "day") -> Sql:
        """Check whether `day` falls within this span, relative to the row's `promo_date`."""
        if self.first == self.last == 0:
            return f"({day} = promo_date)"
        offset = f"datediff({day}, promo_date)"
        return f"({offset} >= {self.first} AND {offset} <= {self.last})"

    def days(self) -> Sql:
        """Build an array of the span's dates, relative to the row's `promo_date`."""
        return f"sequence(date_add(promo_date, {self.first}), date_add(promo_date, {self.last}))"

    @staticmethod
    def until(last: int) -> "Span":
        """Return a span that ends at `last` and has an effectively unbounded start."""
        return Span(-CALENDAR_DAYS, last)

    @staticmethod
    def covering(*spans: "Span") -> "Span":
        """Return the shortest span that contains all the given spans."""
        return Span(min(span.first for span in spans), max(span.last for span in spans))


PROMO_DAY = Span(0, 0)
DAY_BEFORE = Span(-1, -1)
DAY_AFTER = Span(1, 1)
# Three full weeks that end before the campaign announcement can affect sales.
BASELINE_WEEKS = Span(-28, -8)
# The two weeks before a campaign, excluding the day immediately before it.
RECENT_DAYS = Span(-14, -2)


class NeededDays:
    """The calendar dates covered by a span around any of the given promo days.

    Promo days come from data, so a join alone would scan the entire fact table. These dates become
    literal predicates, which Spark uses to prune partitions and row groups: a few ranges on the
    stored column, plus an IN list if the dates are too scattered. A predicate may match extra
    dates, but it never excludes a required one.
    """

    def __init__(self, promo_days: Iterable[date], span: Span):
        self._ranges: list[tuple[date, date]] = []
        for promo_day in sorted(promo_days):
            first = _add_days_clamped(promo_day, span.first)
            last = _add_days_clamped(promo_day, span.last)
            if self._ranges and (first - self._ranges[-1][1]).days <= 1:
                first = self._ranges.pop()[0]
            self._ranges.append((first, last))

    @property
    def first_day(self) -> date | None:
        """The earliest required date, or None if there are no dates."""
        return self._ranges[0][0] if self._ranges else None

    def between(self, first: date, last: date) -> "NeededDays":
        """Clip the dates to an inclusive range. The resulting predicates match no date outside it."""
        clipped = NeededDays([], PROMO_DAY)
        ranges = ((max(start, first), min(end, last)) for start, end in self._ranges)
        clipped._ranges = [(start, end) for start, end in ranges if start <= end]
        return clipped

    def on_date(self, column: str) -> Sql:
        """Build a predicate for a date column."""
        return self._filter(column, column, "DATE'{}'", "DATE'{}'")

    def on_wall_clock(self, column: str) -> Sql:
        """Build a predicate for a TIMESTAMP_NTZ column."""
        bound_templates = (
            f"TIMESTAMP_NTZ'{{}} {time_of_day}'" for time_of_day in (time.min, time.max)
        )
        return self._filter(column, f"date({column})", *bound_templates)

    def on_instant(self, column: str) -> Sql:
        """Build a predicate for a TIMESTAMP_LTZ column, using UTC day boundaries."""
        bound_templates = (
            f"TIMESTAMP_LTZ'{{}} {time_of_day}Z'"
            for time_of_day in (time.min, time.max)
        )
        return self._filter(column, utc_day(column), *bound_templates)

    def _filter(
        self, column: str, day: Sql, start_template: str, end_template: str
    ) -> Sql:
        if not self._ranges:
            return "false"
        range_predicate = " OR ".join(
            f"({column} >= {start_template.format(first)} AND {column} <= {end_template.format(last)})"
            for first, last in self._bridged()
        )
        range_lengths = {first: (last - first).days + 1 for first, last in self._ranges}
        if (
            len(range_lengths) <= MAX_SCAN_RANGES
            or sum(range_lengths.values()) > MAX_LISTED_DAYS
        ):
            return range_predicate
        days = (
            _add_days_clamped(first, n)
            for first, length in range_lengths.items()
            for n in range(length)
        )
        return (
            f"({range_predicate}) AND {day} IN ({', '.join(map(date_literal, days))})"
        )

    def _bridged(self) -> Iterable[tuple[date, date]]:
        """Merge the ranges into at most `MAX_SCAN_RANGES`, preserving only the largest gaps."""
        gaps = [
            (prev_range[1], next_range[0])
            for prev_range, next_range in pairwise(self._ranges)
        ]
        largest_gaps = sorted(
            nlargest(MAX_SCAN_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
        )
        starts = [self._ranges[0][0]] + [start for _, start in largest_gaps]
        ends = [end for end, _ in largest_gaps] + [self._ranges[-1][1]]
        return zip(starts, ends)


def _add_days_clamped(day: date, offset_days: int) -> date:
    """Add days to a date, clamping the result to the supported date range."""
    return date.fromordinal(min(max(day.toordinal() + offset_days, 1), CALENDAR_DAYS))


def date_literal(day: date) -> Sql:
    """Format a date as a SQL DATE literal."""
    return f"DATE'{day.isoformat()}'"


def days_between(first: date, last: date) -> list[date]:
    """Return all dates from `first` to `last`, inclusive."""
    return [date.fromordinal(n) for n in range(first.toordinal(), last.toordinal() + 1)]


def is_in_days(day: Sql, days: Iterable[date]) -> Sql:
    """Build a predicate that matches exactly the given dates."""
    literals = ", ".join(map(date_literal, sorted(days)))
    return f"{day} IN ({literals})" if literals else "false"


def utc_day(timestamp: Sql) -> Sql:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"
