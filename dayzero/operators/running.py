"""Running totals over a whole table, without sorting it in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id, zeroifnull

from dayzero.functions.expressions import Sql, named_columns, total
from dayzero.sources.workspace import fresh_path, written


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Sql
) -> DataFrame:
    """Add a column for each named amount with its exclusive prefix sum, ordered by `order_by`.

    The rows are range-partitioned and materialized. Each partition computes its own prefix sums and
    adds the total of the preceding partitions, from an offset table with one row per partition.
    """
    partitioned = written(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        fresh_path(df.sparkSession, "ranges"),
    )
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_ranges = Window.orderBy("_range").rowsBetween(*frame_bounds)
    preceding_rows = (
        Window.partitionBy("_range").orderBy(*order_by).rowsBetween(*frame_bounds)
    )

    def sum_over(amount: Sql, window) -> Column:
        return zeroifnull(F.sum(expr(amount)).over(window))

    offsets = (
        partitioned.groupBy("_range")
        .agg(
            *named_columns(**{name: total(amount) for name, amount in amounts.items()})
        )
        .withColumns({name: sum_over(name, preceding_ranges) for name in amounts})
    )
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumns(
            {
                name: col(name) + sum_over(sql, preceding_rows)
                for name, sql in amounts.items()
            }
        )
        .drop("_range")
    )
