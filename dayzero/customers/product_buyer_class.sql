-- uses: campaigns, buyers, product_sales, market_orders
WITH earlier AS (
    SELECT campaign_id, user_id, count(DISTINCT order_id) AS n
    FROM product_sales JOIN market_orders USING (order_id)
    WHERE day_index BETWEEN -120 AND -1 AND order_day BETWEEN t - 120 AND t - 1
    GROUP BY ALL
)
SELECT campaign_id, count(user_id) AS buyers,
       count(user_id) FILTER (n IS NULL) AS new_to_product,
       count(user_id) FILTER (n <= 2) AS occasional,
       count(user_id) FILTER (n >= 3) AS frequent,
       100 * new_to_product / greatest(count(user_id), 1) AS new_to_product_pct,
       100 * occasional / greatest(count(user_id), 1) AS occasional_pct,
       100 * frequent / greatest(count(user_id), 1) AS frequent_pct
FROM campaigns
LEFT JOIN buyers USING (campaign_id)
LEFT JOIN earlier USING (campaign_id, user_id)
GROUP BY campaign_id
