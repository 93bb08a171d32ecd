-- uses: impact_core, stockout_summary, product_performance
SELECT campaign_id, units, opening_stock,
       if(opening_stock > 0, 100 * units / opening_stock, 0) AS sell_through_pct,
       CASE WHEN sell_through_pct > 50 THEN 'HIGH' WHEN sell_through_pct > 25 THEN 'MODERATE'
            ELSE 'LOW' END AS band,
       warehouses_with_stock, coalesce(widest, 0) AS warehouses_sold,
       if(warehouses_with_stock > 0, 100 * warehouses_sold / warehouses_with_stock, 0)
           AS coverage_pct,
       if(stocked_pairs > 0, 100 * products_out_next_day / stocked_pairs, 0) AS soldout_pct
FROM impact_core
JOIN stockout_summary USING (campaign_id)
LEFT JOIN (SELECT campaign_id, max(warehouses_sold) AS widest FROM product_performance GROUP BY ALL)
    USING (campaign_id)
