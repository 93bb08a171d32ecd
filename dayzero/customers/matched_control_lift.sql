-- uses: campaigns, buyers, market_orders
WITH users AS (
    SELECT campaign_id, user_id, least(count(*) FILTER (order_day < t), 5) AS tier,
           count(*) FILTER (order_day > t) AS outcome
    FROM campaigns JOIN market_orders ON order_day BETWEEN t - 30 AND t + 30
    WHERE is_channel AND user_id IS NOT NULL
    GROUP BY ALL
    HAVING tier > 0
), controls AS (
    SELECT campaign_id, tier, avg(outcome) AS control_outcome
    FROM users ANTI JOIN buyers USING (campaign_id, user_id)
    GROUP BY ALL
), paired AS (
    FROM users SEMI JOIN buyers USING (campaign_id, user_id) JOIN controls USING (campaign_id, tier)
)
SELECT campaign_id, count(user_id) AS matched_buyers, avg(outcome) AS buyer_avg_orders,
       avg(control_outcome) AS control_avg_orders,
       buyer_avg_orders - control_avg_orders AS extra_orders_per_buyer
FROM campaigns LEFT JOIN paired USING (campaign_id)
GROUP BY campaign_id
