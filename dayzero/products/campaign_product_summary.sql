-- uses: impact_core, product_performance
SELECT campaign_id, count(product_id) AS products_sold, i.gmv, i.units,
       if(i.gmv > 0, coalesce(sum(p.discount_pct * p.gmv), 0) / i.gmv, 0) AS weighted_discount_pct
FROM impact_core i LEFT JOIN product_performance p USING (campaign_id)
GROUP BY campaign_id, i.gmv, i.units
