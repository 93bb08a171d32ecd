"""Buyer overlap between campaigns."""

from pyspark.sql import DataFrame

from dayzero.customers.segments import with_segment
from dayzero.functions.expressions import named_columns, value_if, total
from dayzero.impact.base import buyers
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.operators.masks import bit_counts, build_campaign_bits
from dayzero.study import Study, query


@query
def campaign_buyer_overlap(study: Study) -> DataFrame:
    """Count shared buyers per campaign pair, and how many were new in the earlier campaign.

    To avoid generating campaign pairs per user, each buyer's campaigns are encoded as a bitmask.
    Counting how often each bit is set among a campaign's buyers gives that campaign's row of the
    overlap matrix.
    """
    campaign_bits = build_campaign_bits(study.campaigns)
    user_masks = (
        buyers(study)
        .join(campaign_bits, list(CAMPAIGN_KEYS))
        .groupBy("user_id", "word")
        .agg(*named_columns(mask="bit_or(bit)"))
    )
    second_campaigns = campaign_bits.select(
        "word", "bit", *named_columns(second_id="campaign_id", second_date="promo_date")
    )
    pair_counts = (
        with_segment(study, buyers(study))
        .join(user_masks, "user_id")
        .groupBy(
            *named_columns(first_id="campaign_id", was_new="segment = 'NEW'"),
            "promo_date",
            "word",
        )
        .agg(*named_columns(counts=bit_counts("mask")))
        .selectExpr("*", "posexplode(counts) AS (position, users)")
        .filter("users > 0")
        .select("*", *named_columns(bit="shiftleft(1L, position)"))
        .join(second_campaigns, ["word", "bit"])
        .filter(
            "promo_date < second_date OR (promo_date = second_date AND first_id <= second_id)"
        )
        .groupBy("first_id", "second_id")
        .agg(
            *named_columns(
                shared_buyers="sum(users)", won_by_first=total("users", "was_new")
            )
        )
    )
    # The matrix diagonal holds each campaign's total buyer count.
    buyer_count = f"max({value_if('shared_buyers', 'first_id = second_id')})"
    buyer_count_sum = f"{buyer_count} OVER (PARTITION BY first_id) + {buyer_count} OVER (PARTITION BY second_id)"
    return pair_counts.select(
        "first_id",
        "second_id",
        "shared_buyers",
        *named_columns(jaccard=f"shared_buyers / ({buyer_count_sum} - shared_buyers)"),
        "won_by_first",
    ).filter("first_id != second_id")
