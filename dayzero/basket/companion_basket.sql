-- uses: campaigns, basket_sales
SELECT campaign_id, count(DISTINCT order_id) AS orders, coalesce(sum(gmv), 0)::DOUBLE AS basket_gmv,
       coalesce(sum(gmv) FILTER (is_companion), 0)::DOUBLE AS companion_gmv,
       count(DISTINCT order_id) FILTER (is_companion) AS orders_with_companion
FROM campaigns LEFT JOIN basket_sales USING (campaign_id)
GROUP BY ALL
