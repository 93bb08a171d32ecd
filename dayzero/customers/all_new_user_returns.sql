-- Long-history segments and the 30-day return of new users, planned campaigns too.
-- uses: all_campaigns, product_sales, market_orders
WITH users AS (
    SELECT DISTINCT campaign_id, t, user_id
    FROM product_sales JOIN market_orders USING (order_id)
    WHERE day_index = 0 AND user_id IS NOT NULL
), histories AS (
    SELECT campaign_id, user_id,
           min(t - order_day) FILTER (order_day BETWEEN DATE '2023-01-01' AND t - 1) AS days_away,
           bool_or(order_day BETWEEN t + 1 AND t + 30) AS came_back
    FROM users LEFT JOIN (FROM market_orders WHERE is_channel) USING (user_id)
    GROUP BY ALL
)
SELECT campaign_id, count(user_id) FILTER (days_away IS NULL) AS new_buyers,
       count(user_id) FILTER (days_away > 30) AS reactivated_buyers,
       count(user_id) FILTER (days_away <= 30) AS existing_buyers,
       count(user_id) FILTER (days_away IS NULL AND came_back) AS new_returned,
       100 * new_returned / greatest(new_buyers, 1) AS new_return_pct
FROM all_campaigns LEFT JOIN histories USING (campaign_id)
GROUP BY campaign_id
