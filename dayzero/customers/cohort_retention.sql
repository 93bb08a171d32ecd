-- Returns per segment of both cohorts: the buyers with 120 days of history ('recent') and all users
-- of promo orders with history since 2023 ('long').
-- uses: campaigns, promo_sales, market_orders, buyer_segments
WITH channel AS (
    FROM market_orders WHERE is_channel
), users AS (
    SELECT DISTINCT campaign_id, t, o.user_id
    FROM promo_sales JOIN market_orders o USING (order_id)
    WHERE o.user_id IS NOT NULL
), members AS (
    SELECT 'recent' AS cohort, campaign_id, t, user_id, segment
    FROM buyer_segments JOIN campaigns USING (campaign_id)
    UNION ALL
    SELECT 'long', campaign_id, t, u.user_id,
           CASE WHEN count(order_day) = 0 THEN 'NEW' WHEN max(order_day) >= t - 30 THEN 'EXISTING'
                ELSE 'REACTIVATED' END
    FROM users u
    LEFT JOIN (FROM channel WHERE order_day >= DATE '2023-01-01') o
        ON o.user_id = u.user_id AND order_day < t
    GROUP BY campaign_id, t, u.user_id
)
SELECT cohort, campaign_id, segment, count(DISTINCT m.user_id) AS cohort_size,
       count(DISTINCT o.user_id) FILTER (order_day <= t + 15) AS returned_15d,
       count(DISTINCT o.user_id) FILTER (order_day <= t + 30) AS returned_30d,
       count(DISTINCT o.user_id) FILTER (order_day <= t + 45) AS returned_45d,
       count(DISTINCT o.user_id) AS returned_60d,
       100 * returned_15d / cohort_size AS pct_15d, 100 * returned_30d / cohort_size AS pct_30d,
       100 * returned_45d / cohort_size AS pct_45d, 100 * returned_60d / cohort_size AS pct_60d,
       round(10 * count(order_id) / cohort_size) / 10 AS avg_orders_60d
FROM members m
LEFT JOIN channel o ON o.user_id = m.user_id AND order_day BETWEEN t + 1 AND t + 60
GROUP BY cohort, campaign_id, segment
