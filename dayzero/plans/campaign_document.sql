-- uses: campaigns, impact_core, daily_timeline, top_companion_categories, product_performance
SELECT campaign_id, t AS promo_date, list_sort(product_ids) AS product_ids,
       struct_pack(gmv, units, discount, orders) AS impact, coalesce(timeline, []) AS timeline,
       coalesce(top_categories, []) AS top_categories, coalesce(products, []) AS products
FROM campaigns
JOIN impact_core USING (campaign_id)
LEFT JOIN (
    SELECT campaign_id,
           list(struct_pack(day_index, gmv, units, orders) ORDER BY day_index) AS timeline
    FROM daily_timeline
    GROUP BY ALL
) USING (campaign_id)
LEFT JOIN (
    SELECT campaign_id, list(struct_pack(category, orders, gmv) ORDER BY rank_no) AS top_categories
    FROM top_companion_categories
    GROUP BY ALL
) USING (campaign_id)
LEFT JOIN (
    SELECT campaign_id,
           list(struct_pack(product_id, product_name, gmv, units) ORDER BY gmv DESC, product_id)
               AS products
    FROM product_performance
    GROUP BY ALL
) USING (campaign_id)
