-- The true counts behind the estimated audience.
-- uses: campaigns, sales, market_orders, active_versions
SELECT campaign_id, warehouse_id, count(DISTINCT created_date) AS sale_days,
       count(DISTINCT order_id) AS orders_180d, count(DISTINCT user_id) AS users_180d
FROM sales
SEMI JOIN active_versions USING (warehouse_id)
LEFT JOIN market_orders USING (order_id)
JOIN campaigns ON created_date BETWEEN t - 180 AND t - 1
GROUP BY ALL
