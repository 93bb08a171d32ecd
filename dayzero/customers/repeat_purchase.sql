-- uses: impact_core, buyers, product_sales, market_orders
WITH repeats AS (
    SELECT campaign_id, user_id, order_id, gmv AS amount, discount > 0 AS is_discounted
    FROM product_sales
    JOIN market_orders USING (order_id)
    SEMI JOIN buyers USING (campaign_id, user_id)
    WHERE day_index BETWEEN 1 AND 60 AND created_at > t::TIMESTAMP AND order_day < t + 61
)
SELECT campaign_id, buyers, count(DISTINCT user_id) AS repeat_buyers,
       count(DISTINCT order_id) AS repeat_orders, coalesce(sum(amount), 0)::DOUBLE AS repeat_gmv,
       count(DISTINCT order_id) FILTER (NOT is_discounted) AS full_price_orders,
       count(DISTINCT order_id) FILTER (is_discounted) AS discounted_orders,
       coalesce(sum(amount) FILTER (NOT is_discounted), 0)::DOUBLE AS full_price_gmv,
       coalesce(sum(amount) FILTER (is_discounted), 0)::DOUBLE AS discounted_gmv,
       100 * repeat_buyers / greatest(buyers, 1) AS repeat_rate_pct,
       100 * full_price_orders / greatest(repeat_orders, 1) AS full_price_pct
FROM impact_core LEFT JOIN repeats USING (campaign_id)
GROUP BY campaign_id, buyers
