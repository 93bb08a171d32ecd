"""Inventory snapshots around promo days, pre-aggregated so analyses can share a single scan."""

from pyspark.sql import DataFrame

from dayzero.functions.dates import Span
from dayzero.functions.expressions import named_columns
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.study import Study, shared

# Days, relative to the promo day, for which export sections need a campaign's stock snapshots.
STOCK_DAYS = Span(-1, 7)


@shared
def merged_snapshots(study: Study) -> DataFrame:
    """Sum each campaign's snapshots within `STOCK_DAYS` across a product's storage positions.

    Positions with positive units are grouped separately so negative ones cannot cancel them out.
    """
    return (
        study.product_snapshots(STOCK_DAYS)
        .groupBy(
            *CAMPAIGN_KEYS,
            "warehouse_id",
            "product_id",
            "day",
            *named_columns(has_units="units > 0")
        )
        .agg(*named_columns(units="sum(units)"))
        .drop("has_units")
    )


def get_snapshots_in_span(study: Study, span: Span) -> DataFrame:
    """Return each campaign's snapshots in a span, for summing `units` or checking for `units > 0`.

    Reuses `merged_snapshots` if it is persisted and covers the span.
    """
    persisted_df = study.provided(merged_snapshots)
    if persisted_df is None or Span.covering(span, STOCK_DAYS) != STOCK_DAYS:
        return study.product_snapshots(span)
    return persisted_df.filter(span.holds())
