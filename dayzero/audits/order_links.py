"""Audit the join from sales to orders and their users."""

from pyspark.sql import DataFrame

from dayzero.functions.expressions import named_columns, totals
from dayzero.operators.joins import union_by_name
from dayzero.study import Study, query

LATE_AFTER_DAYS = 1
# Each sold order is assigned the first class whose condition matches.
LINK_CLASSES = {
    "no_order": "order_day IS NULL",
    "other_day": "order_day != day",
    "no_user": "user_id IS NULL",
    "other_channel": "is_channel IS NOT TRUE",
    "linked": "true",
}


@query
def order_link_audit(study: Study) -> DataFrame:
    """Count daily sold orders that match a channel buyer, and unmatched orders by reason.

    All buyer metrics depend on this join, so a drop in `linked` explains a drop in buyers.
    `late_lines` counts lines that arrived more than a day after booking, which an earlier export
    would have missed.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in LINK_CLASSES.items()
    )
    is_late = f"datediff(date(synced_at), day) > {LATE_AFTER_DAYS}"
    sold_orders = (
        part.sales()
        .groupBy("order_id", "day")
        .agg(*named_columns(lines="count(*)", late_lines=f"count_if({is_late})"))
        .join(study.orders(), "order_id", "left")
        for part in study.line_parts()
    )
    return (
        union_by_name(*sold_orders)
        .select("*", *named_columns(link=f"CASE {when_clauses} END"))
        .groupBy(*named_columns(sale_date="day"))
        .agg(
            *named_columns(
                orders="count(*)",
                **{name: f"count_if(link = '{name}')" for name in LINK_CLASSES},
                **totals("lines", "late_lines"),
            )
        )
    )
