"""Campaign leaderboards and the program's ROI trend."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from dayzero.catalog.campaigns import sheet_positions
from dayzero.functions.arithmetic import ratio
from dayzero.functions.dates import PROMO_MONTH
from dayzero.functions.expressions import distinct_count, mean, named_columns, total
from dayzero.operators.joins import join_campaign_sections
from dayzero.operators.ranking import top_per_group
from dayzero.program.scorecards import executive_campaigns
from dayzero.study import Study, query

TREND_CAMPAIGNS = 10
PROJECTED_MONTHS = 3
ASCENDING, DESCENDING = 1, -1
# Sort by date, then by sheet position; reversed if the row's `direction` is descending.
DATE_SORT_ORDER = "direction * unix_date(promo_date), direction * line_no"


class Leaderboard(NamedTuple):
    """A leaderboard definition: ranking metric, sort order, size and tie-break direction."""

    metric: str
    order: int
    size: int
    ties: int = ASCENDING


LEADERBOARDS = {
    "TOP_NET": Leaderboard("net_gmv", DESCENDING, 15),
    "BOTTOM_NET": Leaderboard("net_gmv", ASCENDING, 5, ties=DESCENDING),
    "TOP_UNITS_PCT": Leaderboard("net_units_pct", DESCENDING, 20),
    "BEST_ROI": Leaderboard("roi", DESCENDING, 3),
    "WORST_ROI": Leaderboard("roi", ASCENDING, 3),
}


@query
def campaign_ranking(study: Study) -> DataFrame:
    """Rank the best and worst campaigns by net GMV, net units and ROI.

    Only campaigns with a positive discount are ranked. Ties go to the earlier campaign, except in
    BOTTOM_NET, which uses the exact reverse of TOP_NET's sort order.
    """
    leaderboard_structs = ", ".join(
        f"""struct('{name}' AS ranking, double({leaderboard.metric}) AS metric, {leaderboard.order} AS sign,
                   {leaderboard.size} AS places, {leaderboard.ties} AS direction)"""
        for name, leaderboard in LEADERBOARDS.items()
    )
    candidates_df = (
        _scorecard_with_position(study)
        .filter("discount > 0")
        .selectExpr(
            "campaign_id",
            "promo_date",
            "line_no",
            f"inline(array({leaderboard_structs}))",
        )
    )
    max_size = max(leaderboard.size for leaderboard in LEADERBOARDS.values())
    return (
        top_per_group(
            candidates_df, "ranking", f"sign * metric, {DATE_SORT_ORDER}", max_size
        )
        .filter("rank_no <= places")
        .select("ranking", "rank_no", "campaign_id", "metric")
    )


@query
def program_outlook(study: Study) -> DataFrame:
    """Compute the ROI trend and project the next three months at the current run rate.

    The trend compares the mean ROI of the last ten and the first ten campaigns with a positive ROI.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY direction, roi > 0 ORDER BY {DATE_SORT_ORDER})"
    ranked_df = (
        _scorecard_with_position(study)
        .select(
            "*", *named_columns(direction=f"explode(array({ASCENDING}, {DESCENDING}))")
        )
        .select("*", *named_columns(place=row_number_expr))
    )
    early_roi, recent_roi = (
        mean(
            "roi", f"direction = {direction} AND roi > 0 AND place <= {TREND_CAMPAIGNS}"
        )
        for direction in (ASCENDING, DESCENDING)
    )
    dedup_filter = f"direction = {ASCENDING}"
    sums = {name: total(name, dedup_filter) for name in ("gmv", "discount", "net_gmv")}
    month_count = distinct_count(PROMO_MONTH)
    return ranked_df.agg(
        *named_columns(
            early_roi=early_roi,
            recent_roi=recent_roi,
            roi_trend=f"{recent_roi} - {early_roi}",
            months=month_count,
            **{
                f"projected_{name}": ratio(
                    f"{PROJECTED_MONTHS} * {amount}", month_count
                )
                for name, amount in sums.items()
            },
            breaks_even=f"{sums['discount']} > 0 AND {sums['gmv']} >= {sums['discount']}",
        )
    )


def _scorecard_with_position(study: Study) -> DataFrame:
    return join_campaign_sections(executive_campaigns.of(study), sheet_positions(study))
