-- uses: promo_sales
SELECT campaign_id, product_id, coalesce(max(product_name), '') AS product_name,
       coalesce(max(brand), '') AS brand, coalesce(max(category), '') AS category,
       coalesce(sum(gmv), 0)::DOUBLE AS gmv, coalesce(sum(units), 0)::BIGINT AS units,
       sum(discount)::DOUBLE AS discount, count(DISTINCT order_id) AS orders,
       count(DISTINCT warehouse_id) AS warehouses_sold,
       coalesce(round((10000 * sum(gmv))::DOUBLE / nullif(100 * sum(units), 0)) / 100, 0)
           AS avg_price,
       if(sum(gmv) > 0, 100 * sum(discount)::DOUBLE / sum(gmv), 0) AS discount_pct
FROM promo_sales
GROUP BY campaign_id, product_id
