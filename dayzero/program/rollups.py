"""Program-level rollups.

Campaigns are summed without deduplication, so a sale or buyer shared by two campaigns counts twice.
Each rollup takes per-campaign tables as input, so the export can run it on stored results without
rescanning the fact tables.
"""

from pyspark.sql import DataFrame

from dayzero.customers.habits import repeat_purchase
from dayzero.customers.retention import retention_by_segment
from dayzero.customers.segments import SEGMENT_SHARES
from dayzero.functions.arithmetic import pct, ratio
from dayzero.functions.dates import PROMO_MONTH, date_literal
from dayzero.functions.expressions import (
    Sql,
    mean,
    money_total,
    named_columns,
    value_if,
    total,
)
from dayzero.impact.funding import discount_breakdown, funding_split
from dayzero.operators.joins import join_campaign_sections, union_by_name
from dayzero.program.scorecards import (
    WEEK_PERIODS,
    executive_campaigns,
    executive_campaigns_7d,
)
from dayzero.sources.schemas import BUCKETS
from dayzero.study import Study, query
from dayzero.supply.stock import sell_through_coverage

WORKS_MIN_PCT = 70
MIXED_MIN_PCT = 40

# Aggregate expressions that apply to either scorecard.
VOLUME_METRICS = {
    "campaigns": "count(*)",
    "gmv": money_total("gmv"),
    "discount": money_total("discount"),
}
ROI = ratio(money_total("gmv"), money_total("discount"))
NET_POSITIVE_PCT = pct("count_if(is_net_positive)", "count(*)")
VERDICT_COUNTS = {
    f"{verdict.lower()}_count": f"count_if(verdict = '{verdict}')"
    for verdict in ("GENERATION", "NEUTRAL", "DESTRUCTION")
}
PROGRAM_VERDICT = f"""
    CASE WHEN {NET_POSITIVE_PCT} >= {WORKS_MIN_PCT} THEN 'WORKS'
         WHEN {NET_POSITIVE_PCT} >= {MIXED_MIN_PCT} THEN 'MIXED'
         ELSE 'FAILS' END
"""


def roll_up_kpis(
    scorecard_df: DataFrame, coverage_df: DataFrame, funding_df: DataFrame
) -> DataFrame:
    """Build `program_kpis` from the per-campaign scorecard, sell-through and funding tables."""

    def positive_mean(column: str) -> Sql:
        return mean(column, f"{column} > 0")

    spend_df = funding_df.select("campaign_id", "growth_spend", "maker_spend")
    return join_campaign_sections(scorecard_df, coverage_df, spend_df).agg(
        *named_columns(
            **VOLUME_METRICS,
            net_gmv=money_total("net_gmv"),
            net_units=total("net_units"),
            post_dip=total("post_dip"),
            roi=ROI,
            post_dip_pct=pct(total("post_dip"), money_total("gmv")),
            net_positive_count="count_if(is_net_positive)",
            net_positive_pct=NET_POSITIVE_PCT,
            avg_multiplier=mean("multiplier"),
            **VERDICT_COUNTS,
            avg_sell_through_pct=positive_mean("sell_through_pct"),
            avg_coverage_pct=positive_mean("coverage_pct"),
            avg_soldout_pct=positive_mean("soldout_pct"),
            growth_spend=money_total("growth_spend"),
            maker_spend=money_total("maker_spend"),
            program_verdict=PROGRAM_VERDICT,
        )
    )


def roll_up_months(scorecard_df: DataFrame, net: str = "net_gmv") -> DataFrame:
    """Aggregate a scorecard by `promo_date` month. `net` is the name of its net value column."""
    return scorecard_df.groupBy(*named_columns(promo_month=PROMO_MONTH)).agg(
        *named_columns(
            **VOLUME_METRICS,
            **{net: total(net)},
            roi=ROI,
            net_positive_pct=NET_POSITIVE_PCT,
        )
    )


def roll_up_buckets(breakdown_df: DataFrame) -> DataFrame:
    """Build `program_discount_breakdown` from the discount per campaign and bucket."""
    bucket_structs = ", ".join(
        f"struct(-{money_total(bucket)} AS descending, '{bucket.removeprefix('disc_')}' AS bucket)"
        for bucket in BUCKETS
    )
    return (
        breakdown_df.agg(
            *named_columns(
                ranked=f"sort_array(array({bucket_structs}))",
                whole=money_total("discount"),
            )
        )
        .selectExpr("posexplode(ranked) AS (position, entry)", "whole")
        .filter("entry.descending < 0")
        .select(
            "entry.bucket",
            *named_columns(
                amount="-entry.descending",
                share_pct=pct("-entry.descending", "whole"),
                rank_no="position + 1",
            ),
        )
    )


def roll_up_users(
    retention_df: DataFrame, repeat_purchase_df: DataFrame, benchmark_pct: float
) -> DataFrame:
    """Build `program_user_metrics` from retention per segment and repeat purchases per campaign."""
    new_return_pct = pct("new_returned", "new_buyers")
    return (
        union_by_name(retention_df, repeat_purchase_df)
        .agg(
            *named_columns(
                new_buyers=total("cohort_size", "segment = 'NEW'"),
                reactivated_buyers=total("cohort_size", "segment = 'REACTIVATED'"),
                existing_buyers=total("cohort_size", "segment = 'EXISTING'"),
                buyers=total("cohort_size"),
                new_returned=total("returned_30d", "segment = 'NEW'"),
                repeat_rate_pct=pct(total("repeat_buyers"), total("buyers")),
                full_price_pct=pct(total("full_price_orders"), total("repeat_orders")),
            )
        )
        .select(
            "new_buyers",
            "reactivated_buyers",
            "existing_buyers",
            *named_columns(**SEGMENT_SHARES),
            "new_returned",
            *named_columns(
                new_return_pct=new_return_pct,
                quality_gap=f"{new_return_pct} - {float(benchmark_pct)}",
            ),
            "repeat_rate_pct",
            "full_price_pct",
        )
    )


@query
def program_kpis(study: Study) -> DataFrame:
    """Return one row of program KPIs with a verdict of WORKS, MIXED or FAILS.

    WORKS requires at least 70% of campaigns to have positive net units, and MIXED at least 40%.
    Stock averages exclude campaigns without a positive value, most of which lack snapshots.
    """
    return roll_up_kpis(
        executive_campaigns.of(study),
        sell_through_coverage.of(study),
        funding_split.of(study),
    )


@query
def monthly_rollup(study: Study) -> DataFrame:
    """Aggregate program results by month, attributing each campaign entirely to its promo month."""
    return roll_up_months(executive_campaigns.of(study))


@query
def monthly_rollup_7d(study: Study) -> DataFrame:
    """Aggregate the 7-day scorecard by month, so a month can be evaluated a week after it ends.

    Metrics cover only finished campaigns (promo day at least seven days ago) and are null for months
    without any. A month `is_final` once it is over and all its campaigns are finished.
    """
    as_of = date_literal(study.settings.as_of)
    is_finished = f"date_add(promo_date, {WEEK_PERIODS['post'].last}) <= {as_of}"
    gmv, discount = (
        money_total(value_if(column, is_finished)) for column in ("gmv", "discount")
    )
    metrics = {
        "gmv": gmv,
        "discount": discount,
        "net_incremental": total("net_incremental", is_finished),
        "roi": ratio(gmv, discount),
        "net_positive_pct": mean("100 * int(is_net_positive)", is_finished),
    }
    calendar_df = study.with_planned.campaigns.calendar
    scorecard_df = join_campaign_sections(executive_campaigns_7d.of(study), calendar_df)
    return scorecard_df.groupBy(*named_columns(promo_month=PROMO_MONTH)).agg(
        *named_columns(
            finished_campaigns=f"count_if({is_finished})",
            unfinished_campaigns=f"count_if({study.has_taken_place} AND NOT {is_finished})",
            planned_campaigns=f"count_if(NOT {study.has_taken_place})",
            is_final=f"every({is_finished} AND last_day(promo_date) <= {as_of})",
            **{
                name: value_if(expr, f"any({is_finished})")
                for name, expr in metrics.items()
            },
        )
    )


@query
def program_discount_breakdown(study: Study) -> DataFrame:
    """Rank the program's discount funding buckets that have a positive total, largest first."""
    return roll_up_buckets(discount_breakdown.of(study))


@query
def program_user_metrics(study: Study) -> DataFrame:
    """Compute the program's buyer mix, new-buyer retention and repeat purchase metrics."""
    return roll_up_users(
        retention_by_segment.of(study),
        repeat_purchase.of(study),
        study.settings.return_benchmark_pct,
    )


@query
def program_waterfall(study: Study) -> DataFrame:
    """Build the waterfall from promo-day GMV through discount and post-promo dip to net GMV.

    NET is measured independently over 61 days, so it may differ from the sum of the other steps.
    """
    steps = {
        "GMV": total("gmv"),
        "DISCOUNT": f"0 - {total('discount')}",
        "POST_DIP": f"0 - {total('post_dip')}",
        "NET": total("net_gmv"),
    }
    step_structs = ", ".join(
        f"struct({step_no} AS step_no, '{step}' AS step, double({amount}) AS amount)"
        for step_no, (step, amount) in enumerate(steps.items(), start=1)
    )
    waterfall_df = executive_campaigns.of(study).agg(
        *named_columns(steps=f"array({step_structs})")
    )
    return waterfall_df.selectExpr("inline(steps)")
