"""Parser for the campaign sheet CSV files written by planners."""

import logging

from pyspark.sql import DataFrame, SparkSession

from dayzero.functions.expressions import Sql, named_columns, value_if
from dayzero.functions.text import csv_fields, iso_date, leading_integer, non_blank

log = logging.getLogger(__name__)

# Field order for each layout. The legacy layout has no city or budget fields.
CURRENT_LAYOUT = (
    "product_name",
    "product_id",
    "campaign_name",
    "city",
    "budget_maker",
    "budget_growth",
    "promo_date",
    "status",
)
LEGACY_LAYOUT = ("product_name", "product_id", "campaign_name", "promo_date", "status")


class UnusableSheet(ValueError):
    """Raised when a sheet has data lines but all of them are rejected."""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into sheet columns or a `reject_reason`, skipping headers and blank lines.

    `lines` must have `line_no` and `line_text`. The layout is detected per line from the field
    count, since planners mix both layouts in one file. Budgets remain strings, as in the sheet.
    """
    typed_exprs = {name: name for name in CURRENT_LAYOUT}
    typed_exprs |= {
        "product_id": leading_integer("product_id"),
        "promo_date": iso_date("promo_date"),
    }
    reject_reason = f"""
        CASE WHEN size(fields) < {len(LEGACY_LAYOUT)} THEN 'FEW_FIELDS'
             WHEN product_id IS NULL THEN 'BAD_ID'
             WHEN campaign_name = '' THEN 'NO_NAME'
             WHEN promo_date IS NULL THEN 'BAD_DATE' END
    """
    output_exprs = {
        name: value_if(name, "reject_reason IS NULL") for name in CURRENT_LAYOUT
    }
    return (
        lines.filter(f"line_no != 1 AND {non_blank('line_text')} IS NOT NULL")
        # explode() blocks predicate pushdown, which would split the line again for every field.
        .select(
            "*", *named_columns(fields=f"explode(array({csv_fields('line_text')}))")
        )
        .select(
            "*",
            *named_columns(**{name: _extract_field(name) for name in CURRENT_LAYOUT}),
        )
        .select(*lines.columns, "fields", *named_columns(**typed_exprs))
        .select("*", *named_columns(reject_reason=reject_reason))
        .select(*lines.columns, "reject_reason", *named_columns(**output_exprs))
    )


def read_sheet_csv(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, int]]:
    """Read a CSV file and return its `campaign_skus` rows and rejected line counts by reason.

    The file is read whole to preserve line order. Invalid lines are skipped with a warning.
    Raises `UnusableSheet` if every line is rejected, since an empty result would look like a
    program with no campaigns.
    """
    lines = parse_lines(
        spark.read.text(path, wholetext=True)
        .selectExpr(r"posexplode(split(value, '\n')) AS (position, line_text)")
        .select("line_text", *named_columns(line_no="position + 1L"))
    )
    rejected_counts = dict(lines.groupBy("reject_reason").count().collect())
    accepted_count = rejected_counts.pop(None, 0)
    if rejected_counts and not accepted_count:
        raise UnusableSheet(f"Every line of {path} was rejected: {rejected_counts}")
    if rejected_counts:
        log.warning("Some lines of %s were rejected: %s", path, rejected_counts)
    return (
        lines.filter("reject_reason IS NULL").select("line_no", *CURRENT_LAYOUT),
        rejected_counts,
    )


def _extract_field(name: str) -> Sql:
    legacy_expr = (
        f"get(fields, {LEGACY_LAYOUT.index(name)})" if name in LEGACY_LAYOUT else "''"
    )
    current_expr = f"get(fields, {CURRENT_LAYOUT.index(name)})"
    return f"IF(size(fields) >= {len(CURRENT_LAYOUT)}, {current_expr}, {legacy_expr})"
