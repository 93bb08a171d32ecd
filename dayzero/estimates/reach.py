"""Approximate distinct buyers for any set of campaigns, using one small sketch per campaign."""

from pyspark.sql import DataFrame, SparkSession

from dayzero.functions.dates import PROMO_MONTH
from dayzero.functions.expressions import named_columns
from dayzero.impact.base import promo_orders
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.sources.stored_table import StoredTable
from dayzero.sources.workspace import fresh_path
from dayzero.study import Study

# 2^14 registers: at most 16 KB per campaign and a standard error of 0.8%.
REGISTER_BITS = 14


def buyer_sketches(study: Study) -> DataFrame:
    """Build a HyperLogLog sketch of each campaign's buyers."""
    return study.campaigns.summarise(
        promo_orders(study),
        promo_date="max(promo_date)",
        buyers=f"hll_sketch_agg(user_id, {REGISTER_BITS})",
    )


def reach(sketches: DataFrame, *group_columns: str) -> DataFrame:
    """Count `campaigns` and estimate their combined `reach` for each group of sketches."""
    return sketches.groupBy(*group_columns).agg(
        *named_columns(
            campaigns="count(campaign_id)",
            reach="coalesce(hll_sketch_estimate(hll_union_agg(buyers)), 0)",
        )
    )


def approx_program_reach(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate distinct buyers at the CAMPAIGN, MONTH and PROGRAM levels.

    Buyer counts are not additive, since a user can buy in several campaigns. The sketches are
    saved to the `buyer_sketches` table, so `reach` can be computed for any other set of campaigns
    without scanning orders.
    """
    output_dir = output_dir or fresh_path(spark, "reach")
    study = Study.open(spark, data_dir, settings)
    sketches = StoredTable.publish(
        buyer_sketches(study), f"{output_dir}/buyer_sketches"
    )
    labelled_sketches = sketches.selectExpr(
        "*",
        f"stack(2, 'CAMPAIGN', campaign_id, 'MONTH', {PROMO_MONTH}) AS (level, label)",
    )
    program_reach = reach(sketches).select(
        *named_columns(level="'PROGRAM'", label="'ALL'"), "*"
    )
    return reach(labelled_sketches, "level", "label").unionByName(program_reach)
