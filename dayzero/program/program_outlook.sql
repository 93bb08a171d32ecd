-- uses: campaigns, executive_campaigns
WITH program AS (
    SELECT list(roi ORDER BY t, first_line) FILTER (roi > 0) AS rois,
           count(DISTINCT date_trunc('month', t)) AS months,
           coalesce(sum(COLUMNS('^(gmv|discount|net_gmv)$')), 0)
    FROM executive_campaigns JOIN campaigns USING (campaign_id)
)
SELECT coalesce(list_avg(rois[:10]), 0) AS early_roi,
       coalesce(list_avg(list_reverse(rois)[:10]), 0) AS recent_roi,
       recent_roi - early_roi AS roi_trend, months,
       3 * gmv / greatest(months, 1) AS projected_gmv,
       3 * discount / greatest(months, 1) AS projected_discount,
       3 * net_gmv / greatest(months, 1) AS projected_net_gmv,
       discount > 0 AND gmv >= discount AS breaks_even
FROM program
