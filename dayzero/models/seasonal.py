"""A baseline adjusted for weekday and trend effects, modelled as product factor times day factor."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dayzero.functions.dates import PROMO_DAY, Span
from dayzero.functions.expressions import named_columns, value_if, total
from dayzero.models.product_days import product_days
from dayzero.operators.joins import union_by_name
from dayzero.sources.workspace import pinned
from dayzero.study import Study, query

PROMO_AFFECTED_DAYS = Span(0, 6)
TOLERANCE = 1e-10
# In each pass over the products, every task returns one days-by-days matrix to the driver.
AGGREGATION_TASKS = 32


@query
def seasonal_baseline_fit(study: Study) -> DataFrame:
    """Compare each campaign's promo-day order lines with the seasonal baseline for that day.

    Daily line counts are fitted as a product factor times a day factor, excluding the week that
    starts with each promotion of the product. `expected_lines` is null if the remaining sales don't
    connect one of the products to the promo day, since the estimate is then unidentifiable or
    infinite.
    """
    campaigns = study.campaigns
    daily_sales = product_days(study)
    excluded_days = campaigns.products.select(
        "product_id", *named_columns(day=f"explode({PROMO_AFFECTED_DAYS.days()})")
    )
    exclusions = excluded_days.groupBy("product_id").agg(
        *named_columns(holes="collect_set(unix_date(day))")
    )
    baseline_sales = (
        daily_sales.filter("lines > 0")
        .join(campaigns.lookup(exclusions), "product_id", "left")
        .select(
            "product_id",
            "lines",
            *named_columns(day="unix_date(day)", holes="nvl(holes, array())"),
        )
        .filter("NOT array_contains(holes, day)")
    )
    products = pinned(
        baseline_sales.groupBy("product_id", "holes").agg(
            *named_columns(kept="sum(lines)", sold="collect_list(day)")
        )
    )
    daily_totals = (
        baseline_sales.groupBy("day")
        .agg(*named_columns(kept="sum(lines)"))
        .toArrow()
        .sort_by("day")
    )
    model = fit_day_factors(
        products, daily_totals["day"].to_numpy(), daily_totals["kept"].to_numpy()
    )
    expected = (
        campaigns.products.join(products, "product_id")
        .select(
            "campaign_id",
            "holes",
            "kept",
            "sold",
            *named_columns(day="array(unix_date(promo_date))"),
        )
        .mapInArrow(
            lambda batches: map(model.expected, batches),
            "campaign_id STRING, expected DOUBLE",
        )
    )
    return campaigns.summarise(
        union_by_name(campaigns.match(daily_sales, PROMO_DAY), expected),
        promo_lines=total("lines"),
        expected_lines=value_if(total("expected"), f"NOT isnan({total('expected')})"),
    ).select(
        "*",
        *named_columns(adjusted_multiplier="try_divide(promo_lines, expected_lines)"),
    )


@dataclass(frozen=True)
class DayFactors:
    """Fitted day factors. Each product's factor is derived from these and its total line count.

    Product batches have the columns `kept` (baseline line count), `sold` (days with baseline sales)
    and `holes` (days excluded from the fit).

    Attributes:
        days: The days with at least one baseline sale, ascending.
        groups: The component ID of each day. Factors are comparable only within a component.
        factors: The multiplicative factor of each day.
    """

    days: np.ndarray
    groups: np.ndarray
    factors: np.ndarray

    def newton_terms(self, products: pa.RecordBatch) -> np.ndarray:
        """For each pair of days, sum the products' line counts times their fitted shares on both."""
        weights = (
            self._in_group(products)
            * ~_build_day_indicators(self.days, products["holes"])
            * self.factors
        )
        shares = weights / weights.sum(axis=1, keepdims=True)
        return shares.T * products["kept"].to_numpy() @ shares

    def expected(self, products: pa.RecordBatch) -> pa.RecordBatch:
        """Predict each product's line count on its `day`, or NaN if that is in another component."""
        in_component = self._in_group(products)
        is_target_day = _build_day_indicators(self.days, products["day"])
        factor_sums = (
            in_component & ~_build_day_indicators(self.days, products["holes"])
        ) @ self.factors
        lines = (
            products["kept"].to_numpy() / factor_sums * (is_target_day @ self.factors)
        )
        lines[(is_target_day & ~in_component).any(axis=1)] = np.nan
        return pa.record_batch(
            {"campaign_id": products["campaign_id"], "expected": lines}
        )

    def _in_group(self, products: pa.RecordBatch) -> np.ndarray:
        return (
            self.groups[
                _build_day_indicators(self.days, products["sold"]).argmax(axis=1), None
            ]
            == self.groups
        )


def fit_day_factors(
    products: DataFrame, days: np.ndarray, totals: np.ndarray
) -> DayFactors:
    """Run Newton's method on the log factors until the fitted daily totals match `totals`.

    Spark aggregates the terms of each iteration. A step with range s is damped to log(1 + s), which
    is guaranteed to improve this kind of fit, so no line search is needed.
    """
    model = DayFactors(
        days, _group_connected_days(products, days), totals.astype(float)
    )
    # Only ratios matter, so hold the factor of each component's busiest day fixed.
    busiest_first = np.argsort(-totals)
    free_indices = np.delete(
        busiest_first, np.unique(model.groups[busiest_first], return_index=True)[1]
    )
    while len(free_indices):
        terms = _sum_batch_matrices(products, model.newton_terms, len(days))
        residuals = totals - terms.sum(axis=0)
        np.fill_diagonal(terms, 0)
        hessian = np.diag(terms.sum(axis=0)) - terms
        step = np.zeros(len(days))
        step[free_indices] = np.linalg.solve(
            hessian[np.ix_(free_indices, free_indices)], residuals[free_indices]
        )
        step_range = np.ptp(step) or 1
        model = replace(
            model,
            factors=model.factors * np.exp(step * np.log1p(step_range) / step_range),
        )
        if not np.isfinite(step_range):
            raise ArithmeticError(
                "The seasonal factors differ by more than doubles can hold."
            )
        if np.all(np.abs(residuals) <= TOLERANCE * totals):
            break
    return model


def _group_connected_days(products: DataFrame, days: np.ndarray) -> np.ndarray:
    """Label each day with its strongly connected component.

    Edges lead from each day on which a product sold to every day not excluded for that product.
    Within a component, sales can be redistributed without changing any total, and the fit is finite.
    The totals force a product's fitted sales to 0 on days with no path back.
    """

    def count_edges(batch: pa.RecordBatch) -> np.ndarray:
        return _build_day_indicators(days, batch["sold"]).T.astype(
            float
        ) @ ~_build_day_indicators(days, batch["holes"])

    reachable = _sum_batch_matrices(products, count_edges, len(days)) > 0
    for _ in range(len(days).bit_length()):
        reachable = reachable.astype(np.float32) @ reachable > 0
    return np.array([row.argmax() for row in reachable & reachable.T], int)


def _sum_batch_matrices(
    products: DataFrame,
    compute_matrix: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
) -> np.ndarray:
    """Compute a square matrix for each batch of products and return their sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = sum(map(compute_matrix, batches), np.zeros((size, size)))
        yield pa.record_batch({"matrix": [matrix.tobytes()]})

    partial_sums = (
        products.coalesce(AGGREGATION_TASKS)
        .mapInArrow(sum_partition, "matrix BINARY")
        .collect()
    )
    return sum(
        (np.frombuffer(row.matrix) for row in partial_sums), np.zeros(size**2)
    ).reshape(size, size)


def _build_day_indicators(days: np.ndarray, day_lists: pa.ListArray) -> np.ndarray:
    """Build a boolean matrix with one row per list, marking which of `days` it contains."""
    flat_days = day_lists.flatten().to_numpy()
    row_indices = day_lists.value_parent_indices().to_numpy()
    is_known = np.isin(flat_days, days)
    indicators = np.zeros((len(day_lists), len(days)), bool)
    indicators[row_indices[is_known], np.searchsorted(days, flat_days[is_known])] = True
    return indicators
