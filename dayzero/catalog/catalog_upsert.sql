-- uses: sheet_rows, catalog_csv_ingest
WITH stored AS (
    SELECT * FROM sheet_rows
    QUALIFY line_no = max(line_no) OVER (PARTITION BY campaign_name, promo_date, product_id)
), uploaded AS (
    SELECT * FROM catalog_csv_ingest
    WHERE reject_reason IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY campaign_name, promo_date, product_id)
)
SELECT campaign_name, promo_date, product_id,
       coalesce(u.product_name, s.product_name, '') AS product_name,
       coalesce(u.city, s.city, '') AS city,
       coalesce(u.status, s.status, '') AS status,
       u.line_id AS source_line_id,
       CASE WHEN u.line_id IS NULL THEN 'KEPT' WHEN s.line_no IS NULL THEN 'INSERTED'
            ELSE 'UPDATED' END AS merge_action
FROM stored s
FULL JOIN uploaded u USING (campaign_name, promo_date, product_id)
