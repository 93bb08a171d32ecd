"""Mix sources to target weights by upsampling and downsampling their documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    least,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from dayzero.functions.expressions import Sql, named_columns, total
from dayzero.operators.joins import union_by_name
from dayzero.operators.running import with_prefix_sums
from dayzero.operators.skew import salted_join
from dayzero.sources.workspace import fresh_path, written

WORD_COUNT = r"regexp_count(text, r'[^\x20\x09-\x0D]+')"
# Fixed-width join key. A null source gets a non-null key too.
SOURCE_KEY = "coalesce(sha2(string(source), 256), '')"
MAX_BROADCAST_SOURCES = 100_000


def source_sizes(docs: DataFrame, size: Sql = WORD_COUNT) -> DataFrame:
    """Sum document sizes into a `source_size` per `source`, treating null as its own source.

    `size` defaults to the word count but can be any SQL expression, such as a token count column.
    Null sizes count as 0.
    """
    sizes = docs.groupBy("source").agg(*named_columns(source_size=total(size)))
    return written(sizes, fresh_path(docs.sparkSession, "source-sizes"))


def plan_mix(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Return each source's `source_size`, `target` size in the mix and sampling `rate`.

    The budget is `share` times the total size of all sources, allocated by the `weight` of each
    `source` in `weights`. Targets are capped at `max_repeats` times the source size. The excess is
    redistributed to the other sources, and the mix falls short of the budget if all are capped. A
    source without a positive weight gets a target of 0, and multiple weights for a source are summed.
    """
    spark = sizes.sparkSession
    sources = written(
        union_by_name(
            sizes.select("source", "source_size"), weights.select("source", "weight")
        )
        .groupBy("source")
        .agg(
            *named_columns(
                source_size="sum(source_size)",
                weight=f"greatest({total('weight')}, 0D)",
            )
        )
        .filter("source_size IS NOT NULL")
        .withColumn("most", col("source_size") * float(max_repeats)),
        fresh_path(spark, "sources"),
    )
    budget = share * sources.select(expr(total("source_size"))).first()[0]
    target = least("most", col("weight") * _solve_size_per_weight(sources, budget))
    return sources.select("source", "source_size", target.alias("target")).withColumn(
        "rate", expr("coalesce(try_divide(target, source_size), 0D)")
    )


def mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row floor(rate) times, plus once more with probability rate - floor(rate).

    Sampling uses a hash of `seed` and `doc_id`, so it is deterministic across reruns and task
    retries. Rows with the same id, including null, get the same random value. All columns are
    preserved, and empty texts are sampled like any other. Sources missing from the plan are
    dropped, and empty input gives empty output.
    """
    keyed_docs = docs.select(
        struct("*").alias("row"),
        xxhash64(lit(seed), "doc_id").alias("hash"),
        *named_columns(source_key=SOURCE_KEY),
    )
    random_value = "shiftrightunsigned(hash, 11) / power(2, 53)"
    num_copies = f"int(floor(rate)) + int({random_value} < rate - floor(rate))"
    return (
        with_plan(keyed_docs, plan.select("source", "rate"))
        .select(*named_columns(row=f"explode(array_repeat(row, {num_copies}))"))
        .select("row.*")
    )


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the plan's columns to `rows` on `source_key`.

    The plan is counted and, if small enough, broadcast to avoid shuffling the documents.
    Otherwise a salted join handles the skew from large sources.
    """
    keyed_plan = plan.select("*", *named_columns(source_key=SOURCE_KEY)).drop("source")
    if plan.count() <= MAX_BROADCAST_SOURCES:
        return rows.join(broadcast(keyed_plan), "source_key")
    return salted_join(rows, keyed_plan, ["source_key"])


def _solve_size_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the size allocated per unit of weight after redistributing excess (water-filling).

    Sources hit their caps in order of cap / weight. Assuming that only the sources before a given
    one are capped yields a lower bound, and the correct cutoff yields the largest bound.
    """
    weighted_df = sources.filter("weight > 0").select(
        "*", *named_columns(level="most / weight")
    )
    total_weight = weighted_df.select(expr(total("weight"))).first()[0]
    cumulative_df = with_prefix_sums(
        weighted_df, ["level", "source"], spent="most", served="weight"
    )
    lower_bound = try_divide(float(budget) - col("spent"), total_weight - col("served"))
    return cumulative_df.agg(F.max(lower_bound)).first()[0] or 0.0
