"""Promo sales by weekday and hour."""

from pyspark.sql import DataFrame

from dayzero.functions.arithmetic import pct, ratio
from dayzero.functions.expressions import named_columns, total
from dayzero.impact.base import promo_orders
from dayzero.study import Study, query

ISO_WEEKDAY = "weekday(promo_date) + 1"


@query
def promo_timing(study: Study) -> DataFrame:
    """Aggregate promo sales by ISO weekday (1 is Monday) and order hour to guide scheduling.

    `gmv_per_campaign` is normalised by the total number of campaigns on that weekday, to avoid a
    bias towards weekdays that were used more often.
    """
    campaigns = study.campaigns
    weekday_counts = campaigns.calendar.groupBy(
        *named_columns(iso_weekday=ISO_WEEKDAY)
    ).agg(*named_columns(campaigns="count(*)"))
    hourly_df = (
        promo_orders(study)
        .filter("order_hour IS NOT NULL")
        .groupBy(*named_columns(iso_weekday=ISO_WEEKDAY), "order_hour")
        .agg(*named_columns(gmv=total("gmv"), orders="count(*)"))
        .join(campaigns.lookup(weekday_counts), "iso_weekday")
    )
    # A week has only 168 hours, so it is safe to collect them into one row with the grand total.
    weekly_df = hourly_df.agg(
        *named_columns(hours="collect_list(struct(*))", week_gmv="sum(gmv)")
    )
    return weekly_df.selectExpr("inline(hours)", "week_gmv").select(
        *hourly_df.columns,
        *named_columns(
            gmv_per_campaign=ratio("gmv", "campaigns"), share_pct=pct("gmv", "week_gmv")
        ),
    )
