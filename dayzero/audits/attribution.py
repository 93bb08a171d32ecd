"""Compare campaign funding attribution between the ledger and the order lines."""

from pyspark.sql import DataFrame

from dayzero.functions.arithmetic import pct
from dayzero.functions.expressions import named_columns, value_if
from dayzero.impact.funding import discount_breakdown, funding_split
from dayzero.operators.joins import join_campaign_sections
from dayzero.study import Study, query


@query
def funding_attribution_gap(study: Study) -> DataFrame:
    """Compare each campaign's growth-funded share in the ledger and the line discount buckets.

    A positive `gap_points` means the growth budget's share is larger in the ledger than in the
    buckets, and `gap_amount` is the spend to reallocate to the makers to close the gap. Shares are
    unaffected by uniform over- or under-booking, so that is reported separately: `unbooked` is the
    discount minus all ledger entries. A share and its gap are null unless the denominator is
    positive.
    """
    assigned_spend = "growth_spend + maker_spend"
    booked_spend = f"{assigned_spend} + unassigned_spend"
    ledger_pct = value_if(pct("growth_spend", assigned_spend), f"{assigned_spend} > 0")
    bucket_pct = value_if(pct("growth_discount", "discount"), "discount > 0")
    return join_campaign_sections(
        funding_split.of(study), discount_breakdown.of(study)
    ).select(
        "campaign_id",
        "discount",
        *named_columns(
            assigned_spend=assigned_spend,
            ledger_growth_pct=ledger_pct,
            bucket_growth_pct=bucket_pct,
            gap_points=f"{ledger_pct} - {bucket_pct}",
            gap_amount=f"({ledger_pct} - {bucket_pct}) / 100 * ({assigned_spend})",
            unassigned_spend="unassigned_spend",
            unbooked=f"discount - ({booked_spend})",
            booked_pct=pct(booked_spend, "discount"),
        ),
    )
