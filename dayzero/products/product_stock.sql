-- uses: product_snapshots, campaign_warehouses
SELECT campaign_id, product_id,
       coalesce(sum(units) FILTER (day_index = -1), 0)::BIGINT AS opening_stock,
       coalesce(sum(units) FILTER (day_index = 0), 0)::BIGINT AS closing_stock,
       count(DISTINCT warehouse_id) FILTER (day_index = -1 AND units > 0) AS warehouses_with_stock
FROM product_snapshots JOIN campaign_warehouses USING (campaign_id, warehouse_id)
WHERE day_index IN (-1, 0)
GROUP BY ALL
