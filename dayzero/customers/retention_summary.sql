-- uses: campaigns, impact_core, retention_by_segment
WITH counts AS (
    SELECT campaign_id, buyers, discount, (DATE '2026-06-30' - t)::INT AS days_since,
           coalesce(max(cohort_size) FILTER (segment = 'NEW'), 0) AS new_buyers,
           coalesce(max(cohort_size) FILTER (segment = 'EXISTING'), 0) AS existing,
           coalesce(max(returned_30d) FILTER (segment = 'NEW'), 0) AS new_returned
    FROM campaigns
    JOIN impact_core USING (campaign_id)
    LEFT JOIN retention_by_segment USING (campaign_id)
    GROUP BY ALL
)
SELECT campaign_id, buyers, new_buyers, if(buyers > 0, 100 * existing / buyers, 0) AS existing_pct,
       new_returned, if(new_buyers > 0, 100 * new_returned / new_buyers, 0) - 20 AS quality_gap,
       if(discount > 0 AND new_returned > 0, discount / new_returned, 0) AS true_cac, days_since,
       days_since >= 15 AS mature_15d, days_since >= 30 AS mature_30d,
       days_since >= 45 AS mature_45d, days_since >= 60 AS mature_60d
FROM counts
