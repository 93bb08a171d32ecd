-- uses: campaigns, executive_campaigns
WITH contenders AS (
    SELECT *, row_number() OVER (ORDER BY t, first_line) AS seniority
    FROM executive_campaigns JOIN campaigns USING (campaign_id)
    WHERE discount > 0
), lists (ranking, places, campaign_id, metric, sort_key, tie_key) AS (
    SELECT 'TOP_NET', 15, campaign_id, net_gmv, -net_gmv, seniority FROM contenders
    UNION ALL
    SELECT 'BOTTOM_NET', 5, campaign_id, net_gmv, net_gmv, -seniority FROM contenders
    UNION ALL
    SELECT 'TOP_UNITS_PCT', 20, campaign_id, net_units_pct, -net_units_pct, seniority
    FROM contenders
    UNION ALL
    SELECT 'BEST_ROI', 3, campaign_id, roi, -roi, seniority FROM contenders
    UNION ALL
    SELECT 'WORST_ROI', 3, campaign_id, roi, roi, seniority FROM contenders
)
SELECT ranking,
       row_number() OVER (PARTITION BY ranking ORDER BY round(sort_key, 8), tie_key)::INT
           AS rank_no,
       campaign_id, metric
FROM lists
QUALIFY rank_no <= places
