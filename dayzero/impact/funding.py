"""Attribution of campaign discounts to funding sources, by ledger and by accounting bucket."""

from pyspark.sql import DataFrame

from dayzero.catalog.campaigns import campaign_catalog
from dayzero.functions.arithmetic import pct
from dayzero.functions.dates import PROMO_DAY
from dayzero.functions.expressions import named_columns, total, totals
from dayzero.impact.base import promo_sales
from dayzero.operators.joins import join_campaign_sections
from dayzero.sources.schemas import BUCKETS
from dayzero.study import Study, query

# Buckets funded by the company's own growth budget. Makers fund the rest.
GROWTH_BUCKETS = ("disc_platform", "disc_shrinkage")
MAKER_BUCKETS = tuple(bucket for bucket in BUCKETS if bucket not in GROWTH_BUCKETS)
LEDGER_KEY = ["order_id", "reference_id", "day"]


def promo_ledger_keys(study: Study) -> DataFrame:
    """Return the join keys (order, product reference, day) that link ledger entries to campaigns.

    Keys are deduplicated per campaign, so an entry that matches several lines is counted once.
    """
    return promo_sales(study).select("campaign_id", *LEDGER_KEY).distinct()


@query
def funding_split(study: Study) -> DataFrame:
    """Split each campaign's ledger spend between the growth budget and makers.

    An entry that lists the growth fund is growth spend even if it has other payers. Entries without
    payers are reported as unassigned, and reversals are summed with their sign.
    """
    ledger_totals = (
        study.ledger_entries(PROMO_DAY)
        .groupBy(*LEDGER_KEY, "funder")
        .agg(*named_columns(value="sum(discount_value)", entries="count(*)"))
    )
    return study.campaigns.summarise(
        ledger_totals.join(promo_ledger_keys(study), LEDGER_KEY),
        growth_spend=total("value", "funder = 'GROWTH'"),
        maker_spend=total("value", "funder = 'MAKER'"),
        unassigned_spend=total("value", "funder IS NULL"),
        entries=total("entries"),
    )


@query
def discount_breakdown(study: Study) -> DataFrame:
    """Return the promo-day discount per accounting bucket, with growth and maker subtotals."""
    return study.campaigns.summarise(promo_sales(study), **totals(*BUCKETS)).select(
        "*",
        *named_columns(
            growth_discount=" + ".join(GROWTH_BUCKETS),
            maker_discount=" + ".join(MAKER_BUCKETS),
            discount=" + ".join(BUCKETS),
        ),
    )


@query
def budget_burn(study: Study) -> DataFrame:
    """Return each campaign's growth and maker budget usage and each payer's share of the discount.

    The shares may not sum to 100, because the ledger and the order lines are maintained separately.
    """
    return join_campaign_sections(
        campaign_catalog.of(study),
        funding_split.of(study),
        discount_breakdown.of(study),
    ).select(
        "campaign_id",
        "budget_growth",
        "budget_maker",
        "growth_spend",
        "maker_spend",
        "discount",
        *named_columns(
            growth_burn_pct=pct("growth_spend", "budget_growth"),
            maker_burn_pct=pct("maker_spend", "budget_maker"),
            growth_share_pct=pct("growth_spend", "discount"),
            maker_share_pct=pct("maker_spend", "discount"),
        ),
    )
