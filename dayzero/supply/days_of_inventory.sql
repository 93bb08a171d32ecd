-- uses: all_campaigns, product_snapshots, product_sales, active_versions
WITH stock AS (
    SELECT campaign_id, (sum(units) FILTER (day_index = -1))::BIGINT AS stock_pre,
           (sum(units) FILTER (day_index = 7))::BIGINT AS stock_post
    FROM product_snapshots SEMI JOIN active_versions USING (warehouse_id)
    GROUP BY ALL
), pace AS (
    SELECT campaign_id, round(10 * sum(units) / count(DISTINCT created_date)) AS tenths
    FROM product_sales
    WHERE day_index BETWEEN -14 AND -2 AND units IS NOT NULL
    GROUP BY ALL
)
SELECT campaign_id, stock_pre, stock_post, tenths / 10 AS avg_daily_units,
       round(100 * stock_pre / nullif(tenths, 0)) / 10 AS doi_pre,
       round(100 * stock_post / nullif(tenths, 0)) / 10 AS doi_post
FROM all_campaigns LEFT JOIN stock USING (campaign_id) LEFT JOIN pace USING (campaign_id)
