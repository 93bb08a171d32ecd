"""Days of inventory (DOI): how long stock would last at the baseline sales velocity."""

from pyspark.sql import DataFrame

from dayzero.catalog.geography import active_warehouse_ids
from dayzero.demand.timeline import observed_days_in
from dayzero.functions.arithmetic import ratio, rounded
from dayzero.functions.dates import DAY_BEFORE, RECENT_DAYS, Span
from dayzero.functions.expressions import named_columns, value_if, total
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.operators.joins import union_by_name
from dayzero.study import Study, query
from dayzero.supply.snapshots import get_snapshots_in_span

WEEK_LATER = Span(7, 7)
AT_RISK_BELOW_DAYS = 14

# Aggregates over `days_of_inventory`, limited to campaigns with non-null, non-zero pre and post DOI.
_HAS_DOI = "doi_pre != 0 AND doi_post != 0"
PROGRAM_COVER_METRICS = {
    "campaigns_counted": f"count_if({_HAS_DOI})",
    "avg_doi_pre": ratio(total("doi_pre", _HAS_DOI), f"count_if({_HAS_DOI})"),
    "avg_doi_post": ratio(total("doi_post", _HAS_DOI), f"count_if({_HAS_DOI})"),
    "doi_delta": ratio(total("doi_post - doi_pre", _HAS_DOI), f"count_if({_HAS_DOI})"),
    "campaigns_at_risk": f"count_if({_HAS_DOI} AND doi_post < {AT_RISK_BELOW_DAYS})",
}


@query
def days_of_inventory(study: Study) -> DataFrame:
    """Compute days of inventory on the day before each campaign and one week after it.

    Includes all active warehouses and planned campaigns. Metrics are null when there is no
    snapshot or no sales velocity, since 0 would mean out of stock.
    """
    study = study.with_planned if study.follows_sheet else study
    stock_df = (
        get_snapshots_in_span(study, Span.covering(DAY_BEFORE, WEEK_LATER))
        .filter(f"{DAY_BEFORE.holds()} OR {WEEK_LATER.holds()}")
        .groupBy(*CAMPAIGN_KEYS, "warehouse_id", "day")
        .agg(*named_columns(units="sum(units)"))
        .join(active_warehouse_ids(study), "warehouse_id")
    )
    daily_sales_df = observed_days_in(study, RECENT_DAYS).select(
        "campaign_id", "known_units"
    )
    return study.campaigns.summarise(
        union_by_name(stock_df, daily_sales_df),
        stock_pre=f"sum({value_if('units', DAY_BEFORE.holds())})",
        stock_post=f"sum({value_if('units', WEEK_LATER.holds())})",
        avg_daily_units=rounded("sum(known_units)", "count(known_units)", 1),
    ).select(
        "*",
        *named_columns(
            doi_pre=rounded("stock_pre", "avg_daily_units", 1),
            doi_post=rounded("stock_post", "avg_daily_units", 1),
        ),
    )


@query
def program_doi(study: Study) -> DataFrame:
    """Compute average pre- and post-campaign DOI and count campaigns left with under 14 days."""
    return days_of_inventory.of(study).agg(*named_columns(**PROGRAM_COVER_METRICS))
