"""The business parameters of a run."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Run configuration. Runs never read the system clock, so they are reproducible.

    Attributes:
        as_of: Reference date of the run. Later campaigns are treated as planned.
        country: The market to analyse, as it appears in the source tables.
        channel: Substring of an order's store type that identifies the promoted line of business.
        growth_fund: Substring of a ledger entry's payers that identifies the business's own budget.
        history_start: Start date of the long-term customer history.
        sales_start: First date from which the order lines are complete.
        return_benchmark_pct: Percentage of typical new users who order again within 30 days.
        freeze_after_days: Age beyond which the export no longer recomputes a stored campaign.
        max_lookup_rows: Row limit for broadcasting a table derived from the campaign list.
        fact_store: Directory written by `fact_store_load`, used to read order lines and orders.
        activity_index: Directory written by `user_activity_index`, used to read user histories.
        order_bitmaps: Directory written by `stockout_mix_from_bitmaps`, used to count orders per
            warehouse.
    """

    as_of: date = date(2026, 6, 30)
    country: str = "MX"
    channel: str = "express"
    growth_fund: str = "house fund"
    history_start: date = date(2023, 1, 1)
    sales_start: date = date(2025, 5, 1)
    return_benchmark_pct: float = 20.0
    freeze_after_days: int = 90
    max_lookup_rows: int = 1_000_000
    fact_store: str | None = None
    activity_index: str | None = None
    order_bitmaps: str | None = None


DEFAULT_SETTINGS = Settings()
