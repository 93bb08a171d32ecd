"""SQL expressions for ratios, and for rounding and comparing them without floating-point error.

A verdict must not flip because 0.95 has no exact binary representation. All comparisons and rounding
therefore use decimal and integer numerators and denominators, never their quotient.
"""

from typing import NamedTuple

from dayzero.functions.expressions import Sql

MONEY_SCALE = 10_000


def ratio(numerator: Sql, denominator: Sql) -> Sql:
    """Return the quotient as a double, or 0 if the denominator is not positive."""
    return f"IF(({denominator}) > 0, double({numerator}) / double({denominator}), 0D)"


def pct(numerator: Sql, denominator: Sql) -> Sql:
    """Return the quotient as a percentage, or 0 if the denominator is not positive."""
    return ratio(f"100 * ({numerator})", denominator)


def change_pct(before: Sql, after: Sql) -> Sql:
    """Return the percent change, or 0 if the starting value is not positive."""
    return pct(f"({after}) - ({before})", before)


def money_ratio(numerator: Sql, denominator: Sql) -> Sql:
    """Divide two monetary amounts, scaled to integers so that equal fractions compare equal."""
    return ratio(f"({numerator}) * {MONEY_SCALE}", f"({denominator}) * {MONEY_SCALE}")


def rounded(numerator: Sql, denominator: Sql, scale: int) -> Sql:
    """Round the quotient half away from zero to `scale` decimal places; null if dividing by 0."""
    scaled = f"{10**scale} * ({numerator})"
    divisor = f"nullif({denominator}, 0)"
    # DIV truncates, and trunc(2x) - trunc(x) rounds x half away from zero.
    return f"(((2 * {scaled}) DIV {divisor} - ({scaled}) DIV {divisor}) * 1E-{scale}BD)"


def rounded_half_ceiling(numerator: Sql, denominator: Sql) -> Sql:
    """Round the quotient to an integer, ties toward +infinity. The denominator must be positive."""
    shifted = f"(2 * ({numerator}) + ({denominator}))"
    divisor = f"(2 * ({denominator}))"
    return f"(({shifted} - pmod({shifted}, {divisor})) DIV {divisor})"


class Mean(NamedTuple):
    """A mean represented by its sum and count. It evaluates to 0 when the count is 0."""

    amount: Sql
    size: Sql = "1"

    @property
    def value(self) -> Sql:
        """The mean as a double."""
        return ratio(self.amount, self.size)

    def pct_of(self, baseline: "Mean") -> Sql:
        """Return this mean as a percentage of the baseline, or 0 if the baseline is not positive."""
        return pct(*self._on_common_divisor(baseline))

    def multiple_of(self, baseline: "Mean") -> Sql:
        """Return this mean divided by the baseline, or 0 if the baseline is not positive."""
        return ratio(*self._on_common_divisor(baseline))

    def change_from(self, baseline: "Mean") -> Sql:
        """Return the percent change from the baseline, or 0 if the baseline is not positive."""
        scaled_self, scaled_baseline = self._on_common_divisor(baseline)
        return change_pct(scaled_baseline, scaled_self)

    def is_below(self, percent: int, baseline: "Mean") -> Sql:
        """Check whether this mean is less than `percent` percent of the baseline."""
        scaled_self, scaled_baseline = self._on_common_divisor(baseline)
        return f"(100 * {scaled_self} < {percent} * {scaled_baseline})"

    def is_above(self, percent: int, baseline: "Mean") -> Sql:
        """Check whether this mean is more than `percent` percent of the baseline."""
        scaled_self, scaled_baseline = self._on_common_divisor(baseline)
        return f"(100 * {scaled_self} > {percent} * {scaled_baseline})"

    def _on_common_divisor(self, other: "Mean") -> tuple[Sql, Sql]:
        return (
            f"({self.amount}) * greatest({other.size}, 1)",
            f"({other.amount}) * greatest({self.size}, 1)",
        )
