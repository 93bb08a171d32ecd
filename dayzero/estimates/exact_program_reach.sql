-- The true counts behind the estimated reach.
-- uses: campaigns, buyers
SELECT level, label, count(DISTINCT campaign_id) AS campaigns, count(DISTINCT user_id) AS reach
FROM (
    SELECT campaign_id, user_id, unnest(['CAMPAIGN', 'MONTH', 'PROGRAM']) AS level,
           unnest([campaign_id, strftime(t, '%Y-%m'), 'ALL']) AS label
    FROM campaigns LEFT JOIN buyers USING (campaign_id, t)
)
GROUP BY ALL
