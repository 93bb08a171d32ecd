-- uses: promo_sales
SELECT campaign_id, hour(created_at)::INT AS order_hour, coalesce(sum(gmv), 0)::DOUBLE AS gmv,
       sum(discount)::DOUBLE AS discount, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (created_at = first_seen) AS first_seen_buyers
FROM (
    SELECT *, min(created_at) OVER (PARTITION BY campaign_id, user_id) AS first_seen
    FROM promo_sales
    WHERE created_at IS NOT NULL
)
GROUP BY ALL
