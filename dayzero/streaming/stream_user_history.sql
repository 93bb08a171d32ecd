-- uses: market_orders
SELECT user_id, min(order_day) AS first_order_date, max(order_day) AS last_order_date,
       count(*) AS orders,
       CASE WHEN DATE '2026-06-30' - last_order_date <= 30 THEN 'EXISTING'
            WHEN DATE '2026-06-30' - last_order_date <= 120 THEN 'REACTIVATED'
            ELSE 'NEW' END AS segment
FROM market_orders
WHERE is_channel AND user_id IS NOT NULL AND order_day < DATE '2026-06-30'
GROUP BY user_id
