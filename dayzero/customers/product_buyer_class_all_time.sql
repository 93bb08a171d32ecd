-- uses: campaigns, buyers, market_orders
WITH earlier AS (
    SELECT campaign_id, user_id, count(DISTINCT order_id) AS n
    FROM (SELECT campaign_id, t, unnest(product_ids) AS product_id FROM campaigns)
    JOIN order_lines USING (product_id)
    JOIN market_orders USING (order_id)
    WHERE country = 'MX' AND order_day < t
    GROUP BY ALL
)
SELECT campaign_id, count(user_id) AS buyers,
       count(user_id) FILTER (n IS NULL) AS new_to_product,
       count(user_id) FILTER (n <= 2) AS occasional,
       count(user_id) FILTER (n >= 3) AS frequent
FROM campaigns
LEFT JOIN buyers USING (campaign_id)
LEFT JOIN earlier USING (campaign_id, user_id)
GROUP BY campaign_id
