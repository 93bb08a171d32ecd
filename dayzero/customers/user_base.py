"""Point-in-time user segments and daily user base metrics, computed from the activity index."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayzero.customers.segments import ACTIVE_DAYS, classify_segment
from dayzero.functions.dates import date_literal
from dayzero.functions.expressions import named_columns, value_if
from dayzero.operators.joins import left_join_where, union_by_name
from dayzero.operators.narrowing import bloom_filter_by_key
from dayzero.operators.skew import salted_join
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.sources.workspace import fresh_path, pinned
from dayzero.stores.activity import ActivityIndex
from dayzero.study import Study

SEGMENT_BY_COLUMN = {
    "new_users": "NEW",
    "existing_users": "EXISTING",
    "reactivated_users": "REACTIVATED",
}


def user_activity_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update the activity index through the as-of date and return daily user base metrics.

    The first run backfills the full history. Daily runs read only the last few days of orders.
    The segment and retention jobs use the index once `Settings.activity_index` points to it.
    """
    study = Study.open(spark, data_dir, settings)
    index = ActivityIndex(spark, output_dir or fresh_path(spark, "activity"), settings)
    index.catch_up(study, settings.as_of - timedelta(1))
    index.add_day(study, settings.as_of)
    return user_base(index, settings.as_of)


def segments_as_of(
    index: ActivityIndex, cohort: DataFrame, date_col: str = "as_of_date"
) -> DataFrame:
    """Add the order history and `segment` of each row's `user_id` as of the date in `date_col`.

    `first_order_date` may be that date itself, and `last_before_date` is the last active day before
    it. Each is null if no such day exists. Users without prior activity and null users are NEW.
    Dates may vary by row, but the index must cover the latest one.
    """
    cohort = pinned(cohort)
    lookup_keys = cohort.select("user_id", date_col).distinct()
    (max_date,) = cohort.agg(F.max(date_col)).collect()[0]
    active_days = bloom_filter_by_key(index.active_days(max_date), cohort, "user_id")
    last_prior_date = f"max({value_if('order_day', f'order_day < `{date_col}`')})"
    history = (
        left_join_where(
            lookup_keys, active_days, ["user_id"], f"order_day <= `{date_col}`"
        )
        .groupBy("user_id", date_col)
        .agg(
            *named_columns(
                first_order_date="min(order_day)", last_before_date=last_prior_date
            )
        )
    )
    return salted_join(cohort, history, ["user_id", date_col], "left").select(
        *cohort.columns,
        "first_order_date",
        "last_before_date",
        *named_columns(segment=classify_segment("last_before_date", f"`{date_col}`")),
    )


def user_base(index: ActivityIndex, end_date: date) -> DataFrame:
    """Count recent users, lapsed users and active users by segment for each day of the index.

    At the start of a day, a user is recent if their last order was within 30 days and lapsed if it
    was older. Users who order that day are new, existing (recent) or reactivated (lapsed).

    To avoid classifying every user on every day, each active day emits one activity event and at
    most one later lapse event. The recent and lapsed counts are running totals of those events.
    """
    user_window = "OVER (PARTITION BY user_id ORDER BY order_day)"
    adjacent_days = {
        "last_day": f"lag(order_day) {user_window}",
        "next_day": f"lead(order_day) {user_window}",
    }
    segment = classify_segment("last_day", "order_day")
    inactivity_cutoff = f"date_add(order_day, {ACTIVE_DAYS + 1})"
    lapse_date = value_if(
        inactivity_cutoff, f"next_day IS NULL OR next_day >= {inactivity_cutoff}"
    )
    events = (
        index.active_days(end_date)
        .select("order_day", *named_columns(**adjacent_days))
        .selectExpr(
            f"stack(2, order_day, {segment}, {lapse_date}, 'LAPSE') AS (as_of_date, event)"
        )
        .filter(f"as_of_date <= {date_literal(end_date)}")
    )
    date_spine = index.spark.range(
        (end_date - index.first_day).days + 1, numPartitions=1
    ).select(
        *named_columns(as_of_date=f"date_add({date_literal(index.first_day)}, int(id))")
    )
    segment_aggs = {
        name: f"count_if(event = '{event}')"
        for name, event in SEGMENT_BY_COLUMN.items()
    }
    # An unpartitioned window is safe here: only one row per calendar day remains.
    running_window = "OVER (ORDER BY as_of_date)"
    lapsed_count = (
        f"sum(lapses - reactivated_users) {running_window} + reactivated_users"
    )
    recent_count = f"sum(new_users) {running_window} - new_users - ({lapsed_count})"
    return (
        union_by_name(events, date_spine)
        .groupBy("as_of_date")
        .agg(*named_columns(**segment_aggs, lapses="count_if(event = 'LAPSE')"))
        .select(
            "as_of_date",
            *named_columns(recent_base=recent_count, lapsed_base=lapsed_count),
            *SEGMENT_BY_COLUMN,
        )
    )
