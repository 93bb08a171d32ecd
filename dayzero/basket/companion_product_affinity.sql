-- uses: campaigns, sales, basket_sales, companion_basket
WITH leaders AS (
    SELECT campaign_id, t, product_id, count(DISTINCT order_id) AS n,
           row_number() OVER (PARTITION BY campaign_id ORDER BY n DESC, product_id)::INT AS rank_no
    FROM basket_sales
    WHERE is_companion
    GROUP BY campaign_id, t, product_id
    QUALIFY rank_no <= 10
), with_product AS (
    SELECT campaign_id, product_id, count(DISTINCT order_id) AS holding
    FROM leaders JOIN sales USING (product_id)
    WHERE created_date BETWEEN t - 28 AND t - 8
    GROUP BY ALL
), with_anything AS (
    SELECT campaign_id, count(DISTINCT order_id) AS placed
    FROM campaigns JOIN sales ON created_date BETWEEN t - 28 AND t - 8
    GROUP BY ALL
)
SELECT campaign_id, rank_no, product_id, n AS orders, 100 * n / b.orders AS attach_pct,
       coalesce(100 * holding / placed, 0) AS usual_pct, attach_pct / nullif(usual_pct, 0) AS lift
FROM leaders
JOIN companion_basket b USING (campaign_id)
LEFT JOIN with_product USING (campaign_id, product_id)
LEFT JOIN with_anything USING (campaign_id)
