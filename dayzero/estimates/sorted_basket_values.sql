-- All basket values behind the estimated quantiles.
-- uses: campaigns, product_sales, sales
SELECT campaign_id, period, list(amount::DOUBLE ORDER BY amount) AS amounts
FROM (
    SELECT DISTINCT campaign_id, if(day_index = 0, 'PROMO', 'BASELINE') AS period, order_id,
           created_date
    FROM product_sales SEMI JOIN campaigns USING (campaign_id)
    WHERE day_index = 0 OR day_index BETWEEN -28 AND -8
)
JOIN (SELECT order_id, created_date, coalesce(sum(gmv), 0) AS amount FROM sales GROUP BY ALL)
    USING (order_id, created_date)
GROUP BY ALL
