-- uses: campaigns, observed_days
WITH periods AS (
    SELECT campaign_id,
           coalesce(nullif(count(*) FILTER (day_index < 0), 0), 30)::INT AS pre_days,
           coalesce(nullif(count(*) FILTER (day_index > 0), 0), 30)::INT AS post_days,
           coalesce(sum(units), 0)::BIGINT AS actual_units,
           coalesce(sum(gmv), 0)::DOUBLE AS actual_gmv,
           coalesce(sum(units) FILTER (day_index < 0), 0) AS pre_units,
           coalesce(sum(gmv) FILTER (day_index < 0), 0) AS pre_gmv,
           coalesce(sum(units) FILTER (day_index > 0), 0) AS post_units,
           coalesce(sum(discount) FILTER (day_index = 0), 0) AS discount
    FROM campaigns LEFT JOIN observed_days USING (campaign_id)
    GROUP BY ALL
)
SELECT campaign_id, pre_days, post_days, actual_units, actual_gmv,
       floor(pre_units * (pre_days + 1 + post_days) / pre_days + 0.5)::BIGINT AS expected_units,
       floor((pre_gmv * (pre_days + 1 + post_days))::DOUBLE / pre_days + 0.5) AS expected_gmv,
       actual_units - expected_units AS net_units, actual_gmv - expected_gmv AS net_gmv,
       if(expected_units > 0, 100 * net_units / expected_units, 0) AS net_units_pct,
       if(expected_gmv > 0, 100 * net_gmv / expected_gmv, 0) AS net_gmv_pct,
       if(pre_units > 0, 100 * ((post_units / post_days) / (pre_units / pre_days) - 1), 0)
           AS post_change_pct,
       CASE WHEN net_units > 0.05 * expected_units THEN 'GENERATION'
            WHEN net_units < -0.05 * expected_units THEN 'DESTRUCTION'
            ELSE 'NEUTRAL' END AS verdict,
       net_units <= 0 AND discount > 0 AS discount_wasted
FROM periods
