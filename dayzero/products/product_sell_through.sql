-- uses: product_performance, product_stock
SELECT *,
       CASE WHEN opening_stock > 0 THEN 100 * units / opening_stock
            WHEN units > 0 THEN 100 ELSE 0 END AS sell_through_pct,
       CASE WHEN sell_through_pct > 80 THEN 'RISK' WHEN sell_through_pct > 40 THEN 'MEDIUM'
            ELSE 'SURPLUS' END AS band
FROM (
    SELECT campaign_id, product_id, product_name, gmv, units, discount, warehouses_sold,
           coalesce(COLUMNS('_stock$'), 0)
    FROM product_performance LEFT JOIN product_stock USING (campaign_id, product_id)
)
