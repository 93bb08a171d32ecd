"""Explicit schemas for the input tables. Schema inference is not used."""

MONEY_TYPE = "DECIMAL(18,4)"

# The accounting buckets into which an order line's discount is booked.
BUCKETS = (
    "disc_platform",
    "disc_makers",
    "disc_commercial",
    "disc_partners",
    "disc_shrinkage",
    "disc_blackbox",
    "disc_monetization",
)

SCHEMAS = {
    "campaign_skus": """
        line_no BIGINT, product_name STRING, product_id BIGINT, campaign_name STRING, city STRING,
        budget_maker STRING, budget_growth STRING, promo_date DATE, status STRING
    """,
    "order_lines": f"""
        order_id BIGINT, product_id BIGINT, reference_id BIGINT, warehouse_id BIGINT,
        country STRING, created_date DATE, count_to_gmv BOOLEAN, gmv {MONEY_TYPE}, units BIGINT,
        product_name STRING, brand STRING, category STRING,
        {", ".join(f"{bucket} {MONEY_TYPE}" for bucket in BUCKETS)}, synced_at TIMESTAMP_NTZ
    """,
    "app_orders": """
        order_id BIGINT, country STRING, user_id BIGINT, created_at TIMESTAMP_NTZ,
        store_type STRING
    """,
    "funding_ledger": f"""
        entry_id BIGINT, order_id BIGINT, reference_id BIGINT, discount_value {MONEY_TYPE},
        list_allies STRING, discount_at TIMESTAMP_LTZ
    """,
    "inventory_snapshots": """
        warehouse_id BIGINT, product_id BIGINT, country STRING, snapshot_date DATE, units BIGINT
    """,
    "stock_lots": """
        lot_id BIGINT, product_id BIGINT, warehouse_id BIGINT, stock BIGINT, reserved BIGINT,
        expiration_at TIMESTAMP_NTZ, deleted BOOLEAN
    """,
    "warehouse_versions": """
        warehouse_id BIGINT, warehouse_name STRING, city STRING, country STRING, is_cedi BOOLEAN,
        synced_at TIMESTAMP_NTZ
    """,
    "city_aliases": "city_alias STRING, city STRING",
    "catalog_uploads": "line_id BIGINT, file_name STRING, line_no BIGINT, line_text STRING",
    "analysis_requests": "request_id BIGINT, product_ids ARRAY<BIGINT>, date_text STRING",
}
