-- uses: campaigns, observed_days
SELECT campaign_id,
       coalesce(avg(gmv) FILTER (day_index BETWEEN -28 AND -8), 0)::DOUBLE AS baseline_gmv,
       coalesce(avg(units) FILTER (day_index BETWEEN -28 AND -8), 0) AS baseline_units,
       coalesce(sum(gmv) FILTER (day_index = 0), 0)::DOUBLE AS promo_gmv,
       coalesce(avg(gmv) FILTER (day_index BETWEEN 1 AND 6), 0)::DOUBLE AS post_avg_gmv,
       promo_gmv - baseline_gmv AS incremental_gmv,
       if(baseline_gmv > 0, promo_gmv / baseline_gmv, 0) AS multiplier,
       if(baseline_gmv > 0, 100 * (post_avg_gmv - baseline_gmv) / baseline_gmv, 0)
           AS post_vs_baseline_pct,
       round(post_vs_baseline_pct, 10) < -5 AS is_cannibalized
FROM campaigns LEFT JOIN observed_days USING (campaign_id)
GROUP BY campaign_id
