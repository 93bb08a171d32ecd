"""Aggregate the manually maintained sheet from campaign-product grain to one row per campaign."""

from pyspark.sql import DataFrame

from dayzero.functions.expressions import Sql, named_columns, value_if
from dayzero.functions.text import decimal_amount, whole_amount
from dayzero.study import Study, query

STATUS_EXECUTED = "Ejecutado"
STATUS_PENDING = "Pendiente"


def first_non_null(value: Sql) -> Sql:
    """Build a SQL aggregate for the campaign's first non-null value in sheet order."""
    return f"min_by({value}, {value_if('line_no', f'{value} IS NOT NULL')})"


def distinct_in_order(value_col: str, order_col: str) -> Sql:
    """Build a SQL aggregate for a column's distinct non-null values, in first-seen order."""
    entries = value_if(f"struct({order_col}, {value_col})", f"{value_col} IS NOT NULL")
    return f"array_distinct(sort_array(collect_list({entries})).{value_col})"


@query
def campaign_catalog(study: Study) -> DataFrame:
    """Return the campaigns that have already run, with their products, city cell and budgets.

    Planners repeat a campaign's budgets on each of its rows and sometimes correct only one, so
    the maximum whole amount is used as the budget.
    """
    group_keys = ("campaign_id", "campaign_name", "promo_date")
    # Deduplicate first so that repeated rows do not inflate the collected lists.
    dedup_columns = study.sheet.drop("line_no", "status").columns
    return (
        study.sheet.groupBy(dedup_columns)
        .agg(*named_columns(line_no="min(line_no)"))
        .groupBy(*group_keys)
        .agg(
            *named_columns(
                product_ids=distinct_in_order("product_id", "line_no"),
                product_names=distinct_in_order("product_name", "line_no"),
                city=f"coalesce({first_non_null('city')}, '')",
                budget_maker=f"greatest(max({whole_amount('budget_maker')}), 0)",
                budget_growth=f"greatest(max({whole_amount('budget_growth')}), 0)",
            )
        )
    )


@query
def campaign_status(study: Study) -> DataFrame:
    """Return all campaigns, including planned ones, with status and first-entered budgets.

    This is the planners' view. The status column is often stale, so a campaign counts as executed
    once its promo date is reached.
    """
    return (
        study.with_planned.sheet.select(
            "*",
            *named_columns(
                is_done=f"{study.has_taken_place} OR status <=> '{STATUS_EXECUTED}'",
                maker_amount=f"nullif({decimal_amount('budget_maker')}, 0)",
                growth_amount=f"nullif({decimal_amount('budget_growth')}, 0)",
            ),
        )
        .groupBy("campaign_id", "promo_date")
        .agg(
            *named_columns(
                products="count(DISTINCT product_id)",
                status=f"IF(every(is_done), '{STATUS_EXECUTED}', '{STATUS_PENDING}')",
                city=f"coalesce({first_non_null('city')}, '')",
                budget_maker=f"coalesce({first_non_null('maker_amount')}, 0)",
                budget_growth=f"coalesce({first_non_null('growth_amount')}, 0)",
            )
        )
    )


def sheet_positions(study: Study) -> DataFrame:
    """Return each campaign's first `line_no`, used to order campaigns on the same day."""
    return study.sheet.groupBy("campaign_id").agg(
        *named_columns(line_no="min(line_no)")
    )
