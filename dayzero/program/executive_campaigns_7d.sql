-- uses: all_campaigns, observed_days
WITH marked AS (
    SELECT *, day_index BETWEEN -14 AND -2 AS is_pre, day_index BETWEEN 1 AND 7 AS is_post
    FROM observed_days
    WHERE is_pre OR is_post OR day_index = 0
), periods AS (
    SELECT campaign_id,
           coalesce(nullif(count(*) FILTER (is_pre), 0), 13) AS pre_days,
           coalesce(nullif(count(*) FILTER (is_post), 0), 7) AS post_days,
           coalesce(sum(gmv) FILTER (is_pre), 0) AS pre_gmv,
           coalesce(sum(units) FILTER (is_pre), 0) AS pre_units,
           coalesce(sum(gmv) FILTER (is_post), 0)::DOUBLE AS post_gmv,
           coalesce(sum(gmv) FILTER (day_index = 0), 0)::DOUBLE AS promo_gmv,
           coalesce(sum(discount) FILTER (day_index = 0), 0)::DOUBLE AS promo_discount,
           coalesce(sum(gmv), 0) AS all_gmv, coalesce(sum(units), 0) AS all_units,
           floor(pre_units * (pre_days + post_days + 1) / pre_days + 0.5) AS expected_units,
           floor((pre_gmv * (pre_days + post_days + 1))::DOUBLE / pre_days + 0.5) AS expected_gmv
    FROM all_campaigns LEFT JOIN marked USING (campaign_id)
    GROUP BY campaign_id
)
SELECT campaign_id, promo_gmv AS gmv, promo_discount AS discount,
       if(discount > 0, gmv / discount, 0) AS roi,
       pre_gmv::DOUBLE / pre_days AS baseline_gmv, post_gmv / post_days AS post_avg_gmv,
       if(baseline_gmv > 0, gmv / baseline_gmv, 0) AS multiplier,
       greatest((baseline_gmv - post_avg_gmv) * post_days, 0) AS post_dip,
       gmv - baseline_gmv - post_dip AS net_incremental,
       round(net_incremental, 7) > 0 AS is_net_positive,
       (all_units - expected_units)::BIGINT AS net_units, all_gmv - expected_gmv AS net_gmv,
       if(expected_units > 0, 100 * net_units / expected_units, 0) AS net_units_pct,
       CASE WHEN net_units_pct > 5 THEN 'GENERATION' WHEN net_units_pct < -5 THEN 'DESTRUCTION'
            ELSE 'NEUTRAL' END AS verdict
FROM periods
