-- uses: impact_core, impact_user_mix, funding_split, companion_basket, product_buyer_class
SELECT campaign_id, gmv, units, discount, i.orders, i.buyers,
       new_buyers, reactivated_buyers, existing_buyers, growth_spend, maker_spend,
       companion_gmv, basket_gmv, orders_with_companion, new_to_product, occasional, frequent,
       cac, roi,
       if(discount > 0, basket_gmv / discount, 0) AS basket_roi,
       if(gmv > 0, 100 * companion_gmv / gmv, 0) AS basket_uplift_pct,
       if(i.orders > 0, 100 * orders_with_companion / i.orders, 0) AS companion_pct,
       if(basket_roi > roi AND roi > 0, 100 * (basket_roi - roi) / roi, 0) AS roi_gain_pct
FROM impact_core i
JOIN impact_user_mix USING (campaign_id)
JOIN funding_split USING (campaign_id)
JOIN companion_basket USING (campaign_id)
JOIN product_buyer_class USING (campaign_id)
WHERE lookback = '120d'
