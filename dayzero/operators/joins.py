"""Join and union helpers shared by the analyses."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dayzero.functions.expressions import Sql


def left_join_where(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: Sql
) -> DataFrame:
    """Left join on equal keys and an additional condition, such as a date range.

    The condition is part of the join predicate, so unmatched left rows are kept.
    """
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    keys_equal = " AND ".join(
        f"{key} = {alias}" for key, alias in right_key_aliases.items()
    )
    on = expr(f"{keys_equal} AND ({condition})")
    return left.join(right.withColumnsRenamed(right_key_aliases), on, "left").drop(
        *right_key_aliases.values()
    )


def join_campaign_sections(*sections: DataFrame) -> DataFrame:
    """Join tables that each have exactly one row per campaign."""
    return reduce(lambda left, right: left.join(right, "campaign_id"), sections)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Aggregating the union by key replaces a full outer join with a single shuffle, and hot keys
    are partially aggregated on the map side.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
