-- Each warehouse's orders in the 30 days before a campaign, and whether it had the products.
-- uses: all_campaigns, sales, product_snapshots, active_versions
SELECT campaign_id, warehouse_id, capacity, coalesce(is_stocked, false) AS is_stocked
FROM (
    SELECT campaign_id, warehouse_id, count(DISTINCT order_id) AS capacity
    FROM all_campaigns JOIN sales ON created_date BETWEEN t - 30 AND t - 1
    GROUP BY ALL
)
LEFT JOIN (
    SELECT DISTINCT campaign_id, warehouse_id, true AS is_stocked
    FROM product_snapshots SEMI JOIN active_versions USING (warehouse_id)
    WHERE day_index = -1 AND units > 0
) USING (campaign_id, warehouse_id)
