-- uses: promo_sales
SELECT campaign_id, order_id, product_id, reference_id, warehouse_id, gmv::DOUBLE AS gmv, units,
       discount::DOUBLE AS discount, user_id
FROM promo_sales
