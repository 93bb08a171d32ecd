"""Skew handling for hot keys whose rows can't be aggregated before the shuffle."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from dayzero.functions.expressions import Sql, named_columns

# A key is hot if it has more than HOT_KEY_ROWS rows and more than 1 / HOT_KEY_PARTS of all rows.
HOT_KEY_ROWS = 10_000
HOT_KEY_PARTS = 100_000
# Salt buckets that a hot key gets per multiple of that threshold.
SALTS_PER_SHARE = 8
# A task needs at most a few hundred megabytes to sort or group this many rows.
ROWS_PER_TASK = 500_000


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_size(rows: DataFrame, size: int, *keys: str | Column) -> DataFrame:
    """Repartition by `keys` into enough partitions for `size` rows, with at least one per core.

    By default, Spark sizes partitions by compressed bytes and never exceeds the configured count.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(math.ceil(size / ROWS_PER_TASK), cores), *keys)


def find_hot_keys(facts: DataFrame, key: Column, rows: Sql = "1") -> DataFrame:
    """Return each hot `_key` with `_salts` proportional to its row count. `rows` weights each fact.

    The result is small at any scale, since fewer than `HOT_KEY_PARTS` keys can each have more than
    1 / `HOT_KEY_PARTS` of the rows.
    """
    counts = facts.groupBy(key.alias("_key")).agg(*named_columns(count=f"sum({rows})"))
    threshold = expr(f"greatest(sum(count) DIV {HOT_KEY_PARTS}, {HOT_KEY_ROWS})")
    threshold_ratio = col("count") / counts.agg(threshold).scalar()
    return (
        counts.select("_key", threshold_ratio.alias("shares"))
        .filter("shares > 1")
        .select("_key", *named_columns(_salts=f"ceil(shares * {SALTS_PER_SHARE})"))
    )


def salted_join(
    facts: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread their facts across tasks.

    A counting pass assigns each hot key salts in proportion to its row count, and the matching
    `right` rows are replicated per salt. Only the few key hashes from `find_hot_keys` are broadcast.
    """
    key_hash = xxhash64(*keys)
    hot_keys = broadcast(find_hot_keys(facts, key_hash))

    def with_salt_count(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("_key", key_hash)
            .join(hot_keys, "_key", "left")
            .fillna({"_salts": 1})
        )

    # The partition ID spreads duplicates from different tasks and keeps salts stable on task retry.
    salted = with_salt_count(facts).select(
        "*",
        *named_columns(_salt="pmod(xxhash64(struct(*), spark_partition_id()), _salts)"),
    )
    replicated = with_salt_count(right).select(
        "*", *named_columns(_salt="explode(sequence(0L, _salts - 1))")
    )
    return (
        salted.drop("_key", "_salts")
        .join(replicated.drop("_key", "_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_group_min(rows: DataFrame, group_key: str, value: str, name: str) -> DataFrame:
    """Add the minimum `value` of each row's group as `name`. The group key must not be null.

    A window over the input would send a whole group to one task. Instead, its rows are salted
    across all tasks, and only the partial minima are combined.
    """
    salt = f"pmod(xxhash64(struct(*)), {shuffle_partitions(rows)})"
    salted = rows.select("*", *named_columns(_salt=salt))
    minima = salted.groupBy(group_key, "_salt").agg(
        *named_columns(**{name: f"min(min({value})) OVER (PARTITION BY {group_key})"})
    )
    return salted.join(minima, [group_key, "_salt"]).drop("_salt")


def deduplicate_stream(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row ever received for each key.

    Unlike an aggregation, streaming deduplication has no map-side step, so a burst of duplicates
    would go to one task. Identical rows are therefore deduplicated within each Arrow batch first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates(list(keys))
