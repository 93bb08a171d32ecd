-- uses: product_snapshots, campaign_warehouses
WITH cities AS (
    SELECT campaign_id, coalesce(city, '') AS city, count(DISTINCT warehouse_id) AS warehouses,
           coalesce(sum(units) FILTER (day_index = -1), 0)::BIGINT AS opening_stock,
           coalesce(sum(units) FILTER (day_index = 0), 0)::BIGINT AS closing_stock,
           coalesce(sum(units) FILTER (day_index = 1), 0)::BIGINT AS next_day_stock
    FROM product_snapshots JOIN campaign_warehouses USING (campaign_id, warehouse_id)
    WHERE day_index BETWEEN -1 AND 1
    GROUP BY 1, 2
)
SELECT campaign_id,
       row_number() OVER (PARTITION BY campaign_id ORDER BY opening_stock DESC, city)::INT
           AS rank_no,
       * EXCLUDE (campaign_id), 100 * (closing_stock - opening_stock) / opening_stock AS change_pct
FROM cities
WHERE opening_stock > 0
QUALIFY rank_no <= 10
