-- uses: daily_timeline, cannibalization
SELECT campaign_id, day_index, gmv, baseline_gmv,
       if(baseline_gmv > 0, 100 * gmv / baseline_gmv, 0) AS gmv_pct
FROM daily_timeline JOIN cannibalization USING (campaign_id)
WHERE day_index BETWEEN -28 AND 6
