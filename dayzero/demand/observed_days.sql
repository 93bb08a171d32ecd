-- Daily totals of each campaign's products, planned campaigns too.
-- uses: product_sales
SELECT campaign_id, created_date AS sale_date, day_index, coalesce(sum(gmv), 0) AS gmv,
       coalesce(sum(units), 0)::BIGINT AS units, sum(discount) AS discount,
       count(DISTINCT order_id) AS orders
FROM product_sales
WHERE day_index BETWEEN -30 AND 30
GROUP BY ALL
