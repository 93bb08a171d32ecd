-- uses: product_snapshots, campaign_warehouses
WITH daily AS (
    SELECT campaign_id, warehouse_id, product_id, snapshot_date, day_index,
           sum(units)::BIGINT AS stock
    FROM product_snapshots JOIN campaign_warehouses USING (campaign_id, warehouse_id)
    GROUP BY ALL
)
SELECT campaign_id, warehouse_id, product_id, max(stock) FILTER (day_index = -1) AS opening_stock,
       max(stock) FILTER (day_index = 0) AS closing_stock,
       min(snapshot_date) FILTER (day_index BETWEEN 1 AND 7 AND stock > 0) AS restocked_date
FROM daily
GROUP BY ALL
HAVING opening_stock > 0 AND closing_stock <= 0
