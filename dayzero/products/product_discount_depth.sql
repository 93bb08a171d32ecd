-- uses: promo_sales
SELECT campaign_id, product_id, given::DOUBLE AS discount, reduced::DOUBLE AS discounted_gmv,
       if(reduced = 0, 0, round((10000000 * given)::DOUBLE / (10000 * reduced)::DOUBLE) / 10)
           AS depth_pct,
       orders, orders_with_discount
FROM (
    SELECT campaign_id, product_id, sum(discount) AS given,
           coalesce(sum(gmv) FILTER (discount > 0), 0) AS reduced,
           count(DISTINCT order_id) AS orders,
           count(DISTINCT order_id) FILTER (discount > 0) AS orders_with_discount
    FROM promo_sales
    GROUP BY ALL
)
