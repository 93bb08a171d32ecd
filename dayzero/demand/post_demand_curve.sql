-- uses: campaigns, product_sales, market_orders
WITH daily AS (
    SELECT campaign_id, day_index, coalesce(sum(gmv), 0) AS sold,
           coalesce(sum(units), 0)::BIGINT AS units, count(DISTINCT order_id) AS orders,
           count(DISTINCT user_id) FILTER (order_day BETWEEN t - 14 AND t + 14) AS users
    FROM product_sales
    SEMI JOIN campaigns USING (campaign_id)
    LEFT JOIN market_orders USING (order_id)
    WHERE day_index BETWEEN -14 AND 14
    GROUP BY ALL
), baselines AS (
    SELECT campaign_id, avg(sold)::DOUBLE AS usual_gmv, avg(users) AS usual_users
    FROM daily
    WHERE day_index <= -2
    GROUP BY ALL
)
SELECT campaign_id, day_index, sold::DOUBLE AS gmv, units, orders, users,
       if(usual_gmv > 0, 100 * sold / usual_gmv, 0) AS gmv_pct,
       if(usual_users > 0, 100 * users / usual_users, 0) AS users_pct
FROM daily LEFT JOIN baselines USING (campaign_id)
