"""Parse CSV uploads of new or changed rows and upsert them into the stored campaign sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dayzero.concurrency import map_concurrently
from dayzero.functions.expressions import named_columns
from dayzero.functions.text import decimal_amount
from dayzero.operators.joins import union_by_name
from dayzero.sources import records
from dayzero.sources.sheet_csv import CURRENT_LAYOUT, parse_lines
from dayzero.sources.stored_table import StoredTable
from dayzero.sources.tables import Tables
from dayzero.sources.workspace import fresh_path, pinned

BUDGET_COLUMNS = ("budget_maker", "budget_growth")
SHEET_KEY = ("campaign_name", "promo_date", "product_id")
SHEET_TEXT_COLUMNS = ("product_name", "city", "status", *BUDGET_COLUMNS)
STORED_SHEET_SCHEMA = """
    campaign_name STRING, promo_date DATE, product_id BIGINT, product_name STRING, city STRING,
    status STRING, budget_maker STRING, budget_growth STRING, line_no BIGINT,
    source_line_id BIGINT, merge_action STRING
"""
# Line number offset that sorts inserted rows after all manually maintained rows.
FIRST_INSERTED_LINE = 2**40


def catalog_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid upload lines to the typed `accepted` table and invalid ones to `quarantine`.

    Quarantined rows keep the file, line number, text and reject reason so planners can fix them.
    Returns the outcome of every line, read back from the two tables.
    """
    output_dir = output_dir or fresh_path(spark, "uploads")
    uploads = Tables(spark, data_dir)["catalog_uploads"]
    budget_exprs = {column: expr(decimal_amount(column)) for column in BUDGET_COLUMNS}
    parsed = pinned(parse_lines(uploads).withColumns(budget_exprs))
    outputs = {
        "accepted": parsed.filter("reject_reason IS NULL").select(
            "line_id", *CURRENT_LAYOUT
        ),
        "quarantine": parsed.filter("reject_reason IS NOT NULL").drop(*CURRENT_LAYOUT),
    }
    published = map_concurrently(
        spark,
        lambda name: StoredTable.publish(outputs[name], f"{output_dir}/{name}"),
        outputs,
    )
    return union_by_name(*published).select("line_id", "reject_reason", *CURRENT_LAYOUT)


def build_initial_sheet(campaign_skus: DataFrame) -> DataFrame:
    """Deduplicate the sheet for storage, keeping each key's last values and first line number."""
    last_value_exprs = {
        column: f"max_by(coalesce({column}, ''), line_no)"
        for column in SHEET_TEXT_COLUMNS
    }
    return (
        records.clean_sheet_rows(campaign_skus)
        .groupBy(*SHEET_KEY)
        .agg(*named_columns(**last_value_exprs, line_no="min(line_no)"))
        .select(
            "*", *named_columns(source_line_id="bigint(NULL)", merge_action="'KEPT'")
        )
    )


def upsert_uploads(sheet: StoredTable, uploads: DataFrame) -> None:
    """Upsert the accepted lines into the stored sheet.

    The highest `line_id` per key takes precedence, including previously applied lines, so the
    upsert is idempotent and independent of file order. Only keys with a newer line are written.
    """
    accepted = (
        parse_lines(uploads)
        .filter("reject_reason IS NULL")
        .select(*SHEET_KEY, *SHEET_TEXT_COLUMNS, "line_id")
    )
    existing = sheet.read().drop(*SHEET_TEXT_COLUMNS)
    changes = (
        union_by_name(accepted, existing)
        .groupBy(*SHEET_KEY)
        .agg(
            *named_columns(
                winner=f"max_by(struct({', '.join(SHEET_TEXT_COLUMNS)}), line_id)",
                new_line_id="max(line_id)",
                applied_line_id="max(source_line_id)",
                sheet_line="max(IF(merge_action != 'INSERTED', line_no, NULL))",
            )
        )
        .filter("coalesce(new_line_id > applied_line_id, new_line_id IS NOT NULL)")
        .select(
            *SHEET_KEY,
            "winner.*",
            *named_columns(
                source_line_id="new_line_id",
                line_no=f"coalesce(sheet_line, try_add(new_line_id, {FIRST_INSERTED_LINE}))",
                merge_action="IF(sheet_line IS NULL, 'INSERTED', 'UPDATED')",
            ),
        )
    )
    sheet.upsert(changes)


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert uploaded campaigns and status changes into the stored sheet and return it.

    The first run initializes the `sheet` table from the manually maintained sheet. Rows are never
    deleted; `merge_action` records whether a row was KEPT, or UPDATED or INSERTED by an upload.
    The stored table also has budgets and line numbers, so it can serve as `campaign_skus`.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or fresh_path(spark, "uploads")
    sheet = StoredTable(spark, f"{output_dir}/sheet", STORED_SHEET_SCHEMA, SHEET_KEY)
    if not sheet.exists():
        sheet.replace(build_initial_sheet(tables["campaign_skus"]))
    upsert_uploads(sheet, tables["catalog_uploads"])
    return sheet.read().drop(*BUDGET_COLUMNS, "line_no")
