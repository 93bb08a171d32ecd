"""Top-N and sampling per group, without sorting a whole group in one task."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from dayzero.functions.expressions import Sql, named_columns, value_if


def top_per_group(
    df: DataFrame, group_key: str, order_by: Sql, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group with a one-based `rank_no`.

    Spark applies a small limit in every task before the shuffle, so each task shuffles at most
    `limit` rows per group.
    """
    rank = f"row_number() OVER (PARTITION BY {group_key} ORDER BY {order_by})"
    return df.select("*", *named_columns(rank_no=rank)).filter(f"rank_no <= {limit}")


def sample_per_group(
    df: DataFrame,
    group_key: str,
    member_col: str,
    sample_size: int,
    lookup: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Take a deterministic uniform sample of up to `sample_size` members per group, with `group_size`.

    Members are ranked by the MD5 hash of "group|member". Samples are too large for Spark's window
    limit pushdown, so a first pass counts hashes per bucket, defined by the prefix through the first
    non-zero digit. This identifies the exact bucket in which each group's sample ends. Only hashes
    up to that bucket are ranked: about one to two times `sample_size`, however large the group is.

    `lookup` may broadcast a DataFrame with one row per group.
    """
    hashed = df.select(
        group_key,
        member_col,
        *named_columns(ticket=f"md5(concat({group_key}, '|', string({member_col})))"),
    ).select(
        "*",
        *named_columns(
            band="left(ticket, length(ticket) - length(ltrim('0', ticket)) + 1)"
        ),
    )
    preceding_count = (
        f"sum(tickets) OVER (PARTITION BY {group_key} ORDER BY band) - tickets"
    )
    candidate_bucket = value_if("band", f"earlier < {sample_size}")
    cutoffs = (
        hashed.groupBy(group_key, "band")
        .agg(*named_columns(tickets="count(*)"))
        .select("*", *named_columns(earlier=preceding_count))
        .groupBy(group_key)
        .agg(
            *named_columns(
                last_band=f"max({candidate_bucket})", group_size="sum(tickets)"
            )
        )
    )
    candidates = hashed.join(lookup(cutoffs), group_key).filter("band <= last_band")
    sampled = top_per_group(candidates, group_key, f"ticket, {member_col}", sample_size)
    return sampled.select(group_key, member_col, "group_size")
