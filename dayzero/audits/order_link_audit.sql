-- uses: sales, market_orders
SELECT created_date AS sale_date, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (order_day IS NULL) AS no_order,
       count(DISTINCT order_id) FILTER (order_day <> created_date) AS other_day,
       count(DISTINCT order_id) FILTER (order_day = created_date AND user_id IS NULL) AS no_user,
       count(DISTINCT order_id)
           FILTER (order_day = created_date AND user_id IS NOT NULL AND NOT is_channel)
           AS other_channel,
       count(DISTINCT order_id)
           FILTER (order_day = created_date AND user_id IS NOT NULL AND is_channel) AS linked,
       count(*) AS lines, count(*) FILTER (synced_at::DATE > created_date + 1) AS late_lines
FROM sales LEFT JOIN market_orders USING (order_id)
GROUP BY created_date
