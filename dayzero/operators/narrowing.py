"""Bloom filters that drop non-matching rows before a join shuffles them.

The build-side keys are broadcast as a split-block Bloom filter (Putze, Sanders and Singler, "Cache-,
Hash- and Space-Efficient Bloom Filters", 2007): a key sets one bit in each word of one block.
Spark injects its own runtime filter only from a filtered scan of a few megabytes and exposes none
to call directly, so this one is implemented with an aggregation and a broadcast join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, expr

from dayzero.functions.dates import Span
from dayzero.functions.expressions import Sql, named_columns

FALSE_POSITIVE_RATE = 0.01
BLOCK_WORDS = 8
# At most 2^21 blocks of 64 bytes (128 MB), enough to meet the target rate up to 100 million keys.
MAX_BLOCK_BITS = 21
# A filter with a higher false positive rate than this is not worth broadcasting.
MAX_FALSE_POSITIVE_RATE = 0.5
# Relative standard error of the key count. Filters are sized with a margin of three times this.
APPROX_COUNT_ERROR = 0.05
# Date filters bucket days into this many periods per span and add a key per overlapping period.
PERIODS_PER_SPAN = 4


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over integer keys: false positives are possible, false negatives are not.

    Attributes:
        blocks: The words of each non-empty `_block`, or None if no useful filter fits the size limit.
        block_count: The number of blocks, which bounds the rows that are broadcast.
        error_rate: An upper bound on the expected false positive rate.
    """

    blocks: DataFrame | None
    block_count: int
    error_rate: float

    @classmethod
    def of(
        cls, build_df: DataFrame, key: str, error_rate: float = FALSE_POSITIVE_RATE
    ) -> "KeyFilter":
        """Build the smallest filter on `key` that meets `error_rate`, or else the largest allowed.

        `build_df` is scanned to count the keys and again to set their bits, so materialize it first.
        """
        (approx_count,) = build_df.agg(
            approx_count_distinct(key, APPROX_COUNT_ERROR)
        ).collect()[0]
        return cls.sized(
            build_df, key, approx_count * (1 + 3 * APPROX_COUNT_ERROR), error_rate
        )

    @classmethod
    def sized(
        cls,
        build_df: DataFrame,
        key: str,
        max_keys: float,
        error_rate: float = FALSE_POSITIVE_RATE,
    ) -> "KeyFilter":
        """Build a filter like `of`, for a column known to have at most `max_keys` distinct keys."""
        sizes = [2**bits for bits in range(MAX_BLOCK_BITS + 1)]
        block_count = next(
            (
                size
                for size in sizes
                if estimate_false_positive_rate(max_keys, size) <= error_rate
            ),
            sizes[-1],
        )
        if (
            estimate_false_positive_rate(max_keys, block_count)
            > MAX_FALSE_POSITIVE_RATE
        ):
            return cls(None, 0, 1.0)
        words = {
            f"_word{n}": f"bit_or({_bloom_bit_mask(n)})" for n in range(BLOCK_WORDS)
        }
        blocks = (
            build_df.select(*_bloom_hash_columns(key, block_count))
            .groupBy("_block")
            .agg(*named_columns(**words))
        )
        return cls(
            blocks, block_count, estimate_false_positive_rate(max_keys, block_count)
        )

    def narrow(self, facts: DataFrame, key: str) -> DataFrame:
        """Keep facts whose `key` may be in the set. An exact join must remove the false positives."""
        return facts if self.blocks is None else self._joined(facts, key, "left_semi")

    def strangers(self, facts: DataFrame, key: str) -> DataFrame:
        """Return the facts that `narrow` drops, whose `key` is definitely not in the set."""
        return (
            facts.limit(0)
            if self.blocks is None
            else self._joined(facts, key, "left_anti")
        )

    def _joined(self, facts: DataFrame, key: str, how: str) -> DataFrame:
        all_bits_set = " AND ".join(
            f"_word{n} & {_bloom_bit_mask(n)} != 0" for n in range(BLOCK_WORDS)
        )
        blocks = broadcast(self.blocks.withColumnRenamed("_block", "_number"))
        return (
            facts.select("*", *_bloom_hash_columns(key, self.block_count))
            .join(blocks, expr(f"_block = _number AND {all_bits_set}"), how)
            .drop("_block", "_bits")
        )


def bloom_filter_by_key(facts: DataFrame, build_df: DataFrame, key: str) -> DataFrame:
    """Keep facts whose `key` is in the materialized `build_df`, at a false positive rate of about 1%."""
    return KeyFilter.of(build_df, key).narrow(facts, key)


def bloom_filter_by_key_and_span(
    facts: DataFrame, build_df: DataFrame, key: str, span: Span, day: str
) -> DataFrame:
    """Keep facts whose `day` is in the span of a `promo_date` that their `key` has in `build_df`.

    A key's facts less than one period outside the span may also pass, as do about 1% of the rest.
    """
    period_days = math.ceil(len(span) / PERIODS_PER_SPAN)
    first, last = (
        f"(unix_date(promo_date) + {n}) DIV {period_days}"
        for n in (span.first, span.last)
    )
    periods = build_df.select(
        key, *named_columns(_period=f"explode(sequence({first}, {last}))")
    )

    def with_period_key(df: DataFrame, period: Sql) -> DataFrame:
        return df.select(
            "*", *named_columns(_near=f"xxhash64(bigint({key}), {period})")
        )

    facts = with_period_key(facts, f"unix_date({day}) DIV {period_days}")
    return bloom_filter_by_key(
        facts, with_period_key(periods, "_period"), "_near"
    ).drop("_near")


def estimate_false_positive_rate(key_count: float, blocks: int) -> float:
    """Estimate the false positive rate, assuming a Poisson-distributed number of keys per block."""
    return sum(
        (-1) ** unset_bits
        * math.comb(BLOCK_WORDS, unset_bits)
        * math.exp(key_count / blocks * ((63 / 64) ** unset_bits - 1))
        for unset_bits in range(BLOCK_WORDS + 1)
    )


def _bloom_hash_columns(key: str, block_count: int) -> list:
    value = f"bigint({key})"
    return named_columns(
        _block=f"hash({value}) & {block_count - 1}", _bits=f"xxhash64({value})"
    )


def _bloom_bit_mask(word: int) -> Sql:
    return f"shiftleft(1L, int(shiftright(_bits, {6 * word}) & 63))"
