-- uses: buyers, market_orders
SELECT campaign_id, b.user_id, min(order_day) AS first_order_date,
       max(order_day) FILTER (order_day < t) AS last_before_date,
       CASE WHEN last_before_date IS NULL THEN 'NEW' WHEN last_before_date >= t - 30 THEN 'EXISTING'
            ELSE 'REACTIVATED' END AS segment
FROM buyers b
LEFT JOIN (FROM market_orders WHERE is_channel AND order_day >= DATE '2023-01-01') o
    ON o.user_id = b.user_id AND order_day <= t
GROUP BY campaign_id, t, b.user_id
