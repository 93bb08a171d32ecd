"""A self-contained JSON document per campaign."""

from pyspark.sql import DataFrame, SparkSession

from dayzero.basket.companions import top_companion_categories
from dayzero.demand.timeline import observed_days
from dayzero.functions.dates import DAY_INDEX, PROMO_DAY
from dayzero.functions.expressions import named_columns, total
from dayzero.operators.joins import union_by_name
from dayzero.operators.nesting import collect_sorted, sortable_struct
from dayzero.products.performance import product_performance
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.sources.stored_table import StoredTable
from dayzero.sources.workspace import fresh_path
from dayzero.study import Study

DOCUMENT_SCHEMA = """
    campaign_id STRING,
    promo_date DATE,
    product_ids ARRAY<BIGINT>,
    impact STRUCT<gmv: DOUBLE, units: BIGINT, discount: DOUBLE, orders: BIGINT>,
    timeline ARRAY<STRUCT<day_index: INT, gmv: DOUBLE, units: BIGINT, orders: BIGINT>>,
    top_categories ARRAY<STRUCT<category: STRING, orders: BIGINT, gmv: DOUBLE>>,
    products ARRAY<STRUCT<product_id: BIGINT, product_name: STRING, gmv: DOUBLE, units: BIGINT>>
"""


def build_documents(study: Study) -> DataFrame:
    """Build one nested row per campaign. Rows hold only aggregates, so they don't grow with sales."""
    gmv_expr = "double(gmv) AS gmv"
    day_struct = sortable_struct(
        "day", [f"{DAY_INDEX} AS day_index", gmv_expr, "units", "orders"]
    )
    category_struct = sortable_struct("rank_no", ["category", "orders", gmv_expr])
    product_struct = sortable_struct(
        "-gmv, product_id", ["product_id", "product_name", gmv_expr, "units"]
    )
    combined_df = union_by_name(
        study.campaigns.products,
        observed_days(study).select("*", *named_columns(timeline=day_struct)),
        top_companion_categories.of(study).select(
            "campaign_id", *named_columns(categories=category_struct)
        ),
        product_performance.of(study).select(
            "campaign_id", *named_columns(products=product_struct)
        ),
    )
    impact_struct = f"""
        struct(
            double({total("gmv", PROMO_DAY.holds())}) AS gmv,
            {total("units", PROMO_DAY.holds())} AS units,
            double({total("discount", PROMO_DAY.holds())}) AS discount,
            {total("orders", PROMO_DAY.holds())} AS orders
        )
    """
    return study.campaigns.summarise(
        combined_df,
        promo_date="max(promo_date)",
        product_ids="sort_array(collect_list(product_id))",
        impact=impact_struct,
        timeline=collect_sorted("timeline"),
        top_categories=collect_sorted("categories"),
        products=collect_sorted("products"),
    )


def campaign_document(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export each campaign's impact, timeline, companion categories and products as JSON.

    Overwrites the `documents` table with one document per line. Returns the documents read back
    with the declared schema, as a consumer would see them.
    """
    output_dir = output_dir or fresh_path(spark, "documents")
    documents = StoredTable(
        spark, f"{output_dir}/documents", DOCUMENT_SCHEMA, file_format="json"
    )
    documents.replace(build_documents(Study.open(spark, data_dir, settings)))
    return documents.read()
