-- uses: campaigns, impact_core, funding_split, cannibalization, demand_shift, post_demand
-- uses: retention_by_segment, repeat_purchase, cross_basket, product_sell_through, stockout_summary
SELECT campaign_id, t AS promo_date, gmv, discount, i.buyers, growth_spend, maker_spend, multiplier,
       net_gmv, verdict, sustained_uplift_pct,
       (SELECT coalesce(sum(returned_30d), 0)::BIGINT FROM retention_by_segment r
        WHERE r.campaign_id = i.campaign_id) AS returned_30d,
       repeat_buyers, new_category_gmv,
       (SELECT count(*) FROM product_sell_through p WHERE p.campaign_id = i.campaign_id)
           AS products_sold,
       sold_out_pairs
FROM impact_core i
JOIN campaigns USING (campaign_id)
JOIN funding_split USING (campaign_id)
JOIN cannibalization USING (campaign_id)
JOIN demand_shift USING (campaign_id)
JOIN post_demand USING (campaign_id)
JOIN repeat_purchase USING (campaign_id)
JOIN cross_basket USING (campaign_id)
JOIN stockout_summary USING (campaign_id)
