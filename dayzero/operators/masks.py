"""Sets of promo days or of campaigns as bit masks.

Joining facts to every span that contains them would duplicate each row dozens of times, and a
campaign self-join would grow quadratically. Instead, each promo day or campaign is assigned one
`bit` of a 64-bit `word`, and a row stores a whole set of them as a mask. Masks are partially
aggregated with `bit_or` before the shuffle, like any other aggregate.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from dayzero.functions.dates import Span
from dayzero.functions.expressions import Sql, named_columns, value_if
from dayzero.operators.campaign_set import CAMPAIGN_KEYS, CampaignSet

WORD_BITS = 64
WORD_INDEX = f"position DIV {WORD_BITS}"
BIT_MASK = f"shiftleft(1L, position % {WORD_BITS})"


def build_day_masks(
    campaigns: CampaignSet, span: Span, day_col: str = "day"
) -> DataFrame:
    """Map each day and `word` to `<day_col>_mask`: the promo days whose span contains the day."""
    masks = (
        campaigns.span_days(span, day_col)
        .groupBy(day_col, *named_columns(word=WORD_INDEX))
        .agg(*named_columns(**{f"{day_col}_mask": f"bit_or({BIT_MASK})"}))
    )
    return campaigns.day_lookup(masks, span)


def build_promo_date_bits(campaigns: CampaignSet) -> DataFrame:
    """Build a lookup of each `promo_date`'s `word` and `bit`."""
    return campaigns.lookup(
        campaigns.dates.select(
            "promo_date", *named_columns(word=WORD_INDEX, bit=BIT_MASK)
        )
    )


def build_campaign_bits(campaigns: CampaignSet) -> DataFrame:
    """Build a lookup of each campaign's `word` and `bit`. Same-day campaigns get different words."""
    rank_in_day = "row_number() OVER (PARTITION BY promo_date ORDER BY campaign_id)"
    bits = campaigns.calendar.join(
        build_promo_date_bits(campaigns), "promo_date"
    ).select(
        *CAMPAIGN_KEYS,
        *named_columns(word=f"{rank_in_day} * {len(campaigns.promo_days)}L + word"),
        "bit",
    )
    return campaigns.lookup(bits)


def bit_counts(mask: Sql) -> Sql:
    """Build an aggregate that counts, for each bit position, the rows whose mask has that bit set."""
    counts = (f"sum(getbit({mask}, {position}))" for position in range(WORD_BITS))
    return f"array({', '.join(counts)})"


def count_distinct_per_promo_date(
    facts: DataFrame,
    campaigns: CampaignSet,
    span: Span,
    entity_col: str,
    *,
    by: Sequence[str] = (),
    name: str,
) -> DataFrame:
    """Compute the exact distinct count of `entity_col` per `by` group in each promo day's span.

    Daily counts aren't additive, since an entity may appear on several days. Instead, each entity's
    masks are merged, entities are counted per mask, and only those few counts are joined to the
    promo days.

    Returns `promo_date`, the `by` columns and the count as `name`, for groups that have facts.
    """
    return count_distinct_per_span(facts, campaigns, {name: span}, entity_col, by=by)


def count_distinct_per_span(
    facts: DataFrame,
    campaigns: CampaignSet,
    spans: Mapping[str, Span],
    entity_col: str,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `count_distinct_per_promo_date` for named spans in one pass; null if a span has no facts."""
    covering_span = Span.covering(*spans.values())
    mask_aggs = {
        f"{name}_mask": f"bit_or(IF({span.holds()}, {BIT_MASK}, 0))"
        for name, span in spans.items()
    }
    masks = (
        campaigns.span_days(covering_span)
        .groupBy("day", *named_columns(word=WORD_INDEX))
        .agg(*named_columns(**mask_aggs))
    )
    in_span = {name: f"{name}_mask & bit != 0" for name in spans}
    return (
        facts.join(campaigns.day_lookup(masks, covering_span), "day")
        .groupBy(*by, entity_col, "word")
        .agg(*named_columns(**{mask: f"bit_or({mask})" for mask in mask_aggs}))
        .groupBy(*by, "word", *mask_aggs)
        .agg(*named_columns(entities=f"count({entity_col})"))
        .join(build_promo_date_bits(campaigns), "word")
        .filter(" OR ".join(in_span.values()))
        .groupBy("promo_date", *by)
        .agg(
            *named_columns(
                **{
                    name: f"sum({value_if('entities', in_span[name])})"
                    for name in spans
                }
            )
        )
    )
