"""Approximate audience size per warehouse in the 180 days before a campaign."""

from pyspark.sql import DataFrame

from dayzero.catalog.geography import active_warehouse_ids
from dayzero.functions.dates import Span
from dayzero.functions.expressions import named_columns
from dayzero.operators.joins import union_by_name
from dayzero.operators.narrowing import KeyFilter
from dayzero.sources.workspace import pinned
from dayzero.study import Study, query

AUDIENCE_DAYS = Span(-180, -1)
# 2^13 registers: at most 8 KB per sketch and a standard error of 1.1%.
REGISTER_BITS = 13
SKETCH_MERGE_AGGS = {
    "sale_days": "sum(sale_days)",
    "orders": "hll_union_agg(orders)",
    "users": "hll_union_agg(users)",
}


@query
def approx_warehouse_audience(study: Study) -> DataFrame:
    """Estimate each active warehouse's orders and customers in the 180 days before a campaign.

    HLL sketches are built once per warehouse and day. The calendar is then split into 180-day
    blocks, so any span is a suffix of one block plus a prefix of the next. With cumulative unions
    from both ends of each block, a campaign merges two sketches instead of 180.

    With a fact store, neither order lines nor orders are shuffled. With raw tables, orders with
    sales are identified first, so that all other order headers are filtered out at the scan.
    """
    campaigns = study.campaigns
    active_warehouses = active_warehouse_ids(study)
    warehouse_filter = KeyFilter.of(active_warehouses, "warehouse_id")
    scan_days = campaigns.days(AUDIENCE_DAYS)

    def get_orders_with_sales(study_part: Study) -> DataFrame:
        sales_by_order = (
            warehouse_filter.narrow(
                study_part.sales().filter(scan_days.on_date("created_date")),
                "warehouse_id",
            )
            .groupBy("order_id")
            .agg(*named_columns(places="collect_set(struct(warehouse_id, day))"))
        )
        if study.settings.fact_store:
            return sales_by_order.join(
                study.orders(where="user_id IS NOT NULL"), "order_id", "left"
            )
        sales_by_order = pinned(sales_by_order)
        return sales_by_order.join(
            study.orders_among(sales_by_order, "order_id"), "order_id", "left"
        )

    daily_sketches = (
        union_by_name(*map(get_orders_with_sales, study.line_parts()))
        .selectExpr("order_id", "user_id", "inline(places)")
        .groupBy("warehouse_id", "day")
        .agg(
            *named_columns(
                sale_days="1L",
                orders=f"hll_sketch_agg(order_id, {REGISTER_BITS})",
                users=f"hll_sketch_agg(user_id, {REGISTER_BITS})",
            )
        )
    )
    promo_date_sketches = (
        _merge_sketches_by_block(daily_sketches)
        .join(campaigns.lookup(campaigns.dates), "promo_date")
        .groupBy("promo_date", "warehouse_id")
        .agg(*named_columns(**SKETCH_MERGE_AGGS))
        .join(active_warehouses, "warehouse_id")
    )
    return campaigns.per_campaign(promo_date_sketches).select(
        "campaign_id",
        "warehouse_id",
        "sale_days",
        *named_columns(
            orders_180d="hll_sketch_estimate(orders)",
            users_180d="hll_sketch_estimate(users)",
        ),
    )


def _merge_sketches_by_block(daily_sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches in the span of every possible `promo_date`, separately per block."""
    block_size = len(AUDIENCE_DAYS)
    # `step` is 1 for a prefix, which accumulates forward from the block start, and -1 for a suffix.
    partition_clause = (
        f"PARTITION BY warehouse_id, floor(unix_date(day) / {block_size}), step"
    )
    window = f"OVER ({partition_clause} ORDER BY step * unix_date(day))"
    offset = f"pmod(unix_date(day), {block_size})"
    block_boundary = (
        f"date_add(day, IF(step = 1, {block_size} - {offset}, -1 - {offset}))"
    )
    # A cumulative union is valid until the day before the next day with sales, or the block's end.
    valid_to = f"date_sub(coalesce(lead(day) {window}, {block_boundary}), step)"
    span_boundary = f"IF(step = 1, {AUDIENCE_DAYS.last}, {AUDIENCE_DAYS.first})"
    return (
        daily_sketches.select("*", *named_columns(step="explode(array(1, -1))"))
        .select(
            "warehouse_id",
            "step",
            *named_columns(
                **{
                    name: f"{merge_expr} {window}"
                    for name, merge_expr in SKETCH_MERGE_AGGS.items()
                },
                first_date=f"date_sub(day, {span_boundary})",
                last_date=f"date_sub({valid_to}, {span_boundary})",
            ),
        )
        .select(
            "*", *named_columns(promo_date="explode(sequence(first_date, last_date))")
        )
        # Avoid counting a span that is exactly one block as both a prefix and a suffix.
        .filter(
            f"step = 1 OR pmod(unix_date(promo_date) + {AUDIENCE_DAYS.first}, {block_size}) > 0"
        )
    )
