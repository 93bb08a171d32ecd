"""Reconcile the funding ledger against order line discounts."""

from pyspark.sql import DataFrame, SparkSession

from dayzero.functions.expressions import (
    named_columns,
    value_if,
    totals,
    cast_decimals_to_double,
)
from dayzero.operators.joins import union_by_name
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.sources.stored_table import StoredTable
from dayzero.sources.workspace import fresh_path, written
from dayzero.study import Study

RECONCILIATION_KEY = ("order_id", "reference_id")
AMOUNTS = totals("line_discount", "ledger_value")


def reconcile_discounts(study: Study) -> DataFrame:
    """Return both amounts and the `outcome` per order-product pair with a discount or ledger entry.

    Ledger entries can arrive days late, so the two sides are matched across all dates. The booking
    date is the date of the pair's first sale, falling back to its first ledger entry.
    """
    sales = study.sales().select(
        *RECONCILIATION_KEY, *named_columns(sale_day="day", line_discount="discount")
    )
    ledger_entries = (
        study.ledger_entries()
        .filter("discount_at IS NOT NULL")
        .select(
            *RECONCILIATION_KEY,
            *named_columns(entry_day="day", ledger_value="discount_value"),
        )
    )
    outcome = """
        CASE WHEN entry_day IS NULL THEN 'NO_ENTRY'
             WHEN sale_day IS NULL THEN 'NO_SALE'
             WHEN line_discount = ledger_value THEN 'MATCHED'
             ELSE 'DIFFERENT' END
    """
    return (
        union_by_name(sales, ledger_entries)
        .filter("order_id IS NOT NULL AND reference_id IS NOT NULL")
        .groupBy(*RECONCILIATION_KEY)
        .agg(
            *named_columns(
                sale_day="min(sale_day)", entry_day="min(entry_day)", **AMOUNTS
            )
        )
        .filter("entry_day IS NOT NULL OR line_discount != 0")
        .select(
            "*",
            *named_columns(
                booking_date="coalesce(sale_day, entry_day)", outcome=outcome
            ),
        )
        .drop("sale_day", "entry_day")
    )


def funding_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reconcile all sales discounts against the ledger and return totals by day and outcome.

    Pairs that are not MATCHED are published to the `exceptions` table for finance to review.
    """
    output_dir = output_dir or fresh_path(spark, "reconciliation")
    # Null out the keys of matched pairs so they collapse into totals. The single scan of the fact
    # tables then writes little more than the exceptions.
    exception_keys = {
        column: value_if(column, "outcome != 'MATCHED'")
        for column in RECONCILIATION_KEY
    }
    reconciled = written(
        reconcile_discounts(Study.open(spark, data_dir, settings))
        .groupBy("booking_date", "outcome", *named_columns(**exception_keys))
        .agg(*named_columns(pairs="count(*)", **AMOUNTS)),
        fresh_path(spark, "findings"),
    )
    exceptions = reconciled.filter("outcome != 'MATCHED'").drop("pairs")
    StoredTable.publish(exceptions, f"{output_dir}/exceptions")
    return cast_decimals_to_double(
        reconciled.groupBy("booking_date", "outcome").agg(
            *named_columns(**totals("pairs"), **AMOUNTS)
        )
    )
