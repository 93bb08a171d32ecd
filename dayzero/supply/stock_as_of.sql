-- uses: product_snapshots, campaign_warehouses
WITH readings AS (
    SELECT campaign_id, warehouse_id, product_id, day_index, sum(units)::BIGINT AS stock
    FROM product_snapshots JOIN campaign_warehouses USING (campaign_id, warehouse_id)
    WHERE units IS NOT NULL AND day_index <= 1
    GROUP BY ALL
), latest AS (
    SELECT campaign_id, warehouse_id, product_id,
           arg_max(stock, day_index) FILTER (day_index <= -1) AS opening_stock,
           arg_max(stock, day_index) FILTER (day_index <= 0) AS closing_stock,
           arg_max(stock, day_index) AS next_day_stock,
           (-1 - max(day_index) FILTER (day_index <= -1))::INT AS opening_age,
           (0 - max(day_index) FILTER (day_index <= 0))::INT AS closing_age,
           (1 - max(day_index))::INT AS next_day_age
    FROM readings
    GROUP BY ALL
)
SELECT *,
       CASE WHEN (opening_stock > 0) IS NOT TRUE THEN 'UNSTOCKED' WHEN closing_age > 0 THEN 'GAP'
            WHEN closing_stock <= 0 THEN 'SOLD_OUT' ELSE 'IN_STOCK' END AS closing_state,
       CASE WHEN (opening_stock > 0) IS NOT TRUE THEN 'UNSTOCKED' WHEN next_day_age > 0 THEN 'GAP'
            WHEN next_day_stock <= 0 THEN 'SOLD_OUT' ELSE 'IN_STOCK' END AS next_day_state
FROM latest
