-- uses: campaigns, impact_core, cannibalization, demand_shift, observed_days
SELECT campaign_id, t AS promo_date, gmv, discount, roi, baseline_gmv, incremental_gmv, multiplier,
       net_gmv, net_units, net_units_pct, post_change_pct, verdict,
       coalesce(later_gmv, 0)::DOUBLE AS post_avg_gmv,
       if(post_change_pct < 0, -post_change_pct / 100 * baseline_gmv * 7, 0) AS post_dip,
       net_units > 0 AS is_net_positive
FROM campaigns
JOIN impact_core USING (campaign_id)
JOIN cannibalization USING (campaign_id)
JOIN demand_shift USING (campaign_id)
LEFT JOIN (
    SELECT campaign_id, avg(gmv) AS later_gmv FROM observed_days WHERE day_index > 0 GROUP BY ALL
) USING (campaign_id)
