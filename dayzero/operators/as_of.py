"""As-of join: match each left row to the latest right row at or before its time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct

from dayzero.operators.joins import union_by_name


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before `left_time_col`.

    The added columns are null if there is no match, or if the left row's key or time is null. Ties
    on time go to the right row with the largest values.

    A range join would pair each left row with all earlier right rows. Instead, both sides are
    unioned and sorted once, and the right values are forward-filled. A key's rows go to one task,
    so aggregate `right` to its time grain first, and keep the number of left rows per key small.
    """
    value_cols = [name for name in right.columns if name not in keys]
    timeline = union_by_name(
        right.dropna(subset=[*keys, right_time_col]).select(
            *keys,
            col(right_time_col).alias("_time"),
            struct(*value_cols).alias("_reading")
        ),
        left.withColumn("_time", col(left_time_col)),
    )
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy("_time", col("_reading").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_latest", last("_reading", ignorenulls=True).over(fill_window)
        )
        .filter("_reading IS NULL")
        .select(*left.columns, "_latest.*")
    )
