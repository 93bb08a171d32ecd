-- uses: executive_campaigns
SELECT *, count(*) OVER (PARTITION BY quadrant) AS quadrant_campaigns
FROM (
    SELECT campaign_id, multiplier, 100 * (post_avg_gmv / baseline_gmv - 1) AS post_vs_baseline_pct,
           CASE WHEN round(multiplier, 12) <= 3 THEN 'LOW_IMPACT'
                WHEN round(post_vs_baseline_pct, 10) >= -10 THEN 'PURE_GENERATION'
                ELSE 'MIXED' END AS quadrant
    FROM executive_campaigns
    WHERE baseline_gmv > 0
)
