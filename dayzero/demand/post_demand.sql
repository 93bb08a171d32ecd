-- uses: campaigns, observed_days
WITH means AS (
    SELECT campaign_id,
           coalesce(avg(gmv) FILTER (day_index BETWEEN -14 AND -2), 0)::DOUBLE AS baseline_gmv,
           coalesce(avg(units) FILTER (day_index BETWEEN -14 AND -2), 0) AS baseline_units,
           coalesce(avg(gmv) FILTER (day_index BETWEEN 1 AND 14), 0)::DOUBLE AS post_avg_gmv,
           coalesce(avg(units) FILTER (day_index BETWEEN 1 AND 14), 0) AS post_avg_units,
           coalesce(sum(gmv) FILTER (day_index = 0), 0) - baseline_gmv AS incremental_gmv,
           if(baseline_gmv > 0, 100 * (post_avg_gmv / baseline_gmv - 1), 0) AS sustained_uplift_pct,
           round(sustained_uplift_pct, 10) < 5 AS is_just_a_peak
    FROM campaigns LEFT JOIN observed_days USING (campaign_id)
    GROUP BY campaign_id
), later AS (
    SELECT campaign_id, gmv,
           row_number() OVER (PARTITION BY campaign_id ORDER BY day_index) AS place
    FROM observed_days
    WHERE day_index BETWEEN 1 AND 14
)
SELECT *,
       (SELECT min(place)::INT FROM later l
        WHERE l.campaign_id = m.campaign_id AND round(l.gmv - 1.2 * m.baseline_gmv, 7) <= 0)
           AS days_to_normalize
FROM means m
