-- uses: buyers, market_orders
SELECT campaign_id, b.user_id, min(order_day) AS first_order_date,
       max(order_day) AS last_order_date,
       CASE WHEN count(order_day) = 0 THEN 'NEW' WHEN max(order_day) >= t - 30 THEN 'EXISTING'
            ELSE 'REACTIVATED' END AS segment
FROM buyers b
LEFT JOIN (FROM market_orders WHERE is_channel) o
    ON o.user_id = b.user_id AND order_day BETWEEN t - 120 AND t - 1
GROUP BY campaign_id, t, b.user_id
