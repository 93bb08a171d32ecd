-- uses: product_snapshots, campaign_warehouses
SELECT campaign_id, warehouse_id, product_id,
       coalesce(sum(units) FILTER (day_index = -1), 0)::BIGINT AS opening_stock,
       coalesce(sum(units) FILTER (day_index = 0), 0)::BIGINT AS closing_stock,
       coalesce(sum(units) FILTER (day_index = 1), 0)::BIGINT AS next_day_stock,
       max(day_index) = 1 AS has_next_day_snapshot
FROM product_snapshots JOIN campaign_warehouses USING (campaign_id, warehouse_id)
WHERE day_index BETWEEN -1 AND 1
GROUP BY ALL
