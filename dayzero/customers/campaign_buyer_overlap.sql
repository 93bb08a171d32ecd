-- uses: campaigns, buyer_segments
WITH members AS (
    SELECT campaign_id, t, user_id, segment, count(*) OVER (PARTITION BY campaign_id) AS n
    FROM buyer_segments JOIN campaigns USING (campaign_id)
)
SELECT a.campaign_id AS first_id, b.campaign_id AS second_id, count(*) AS shared_buyers,
       count(*) / (a.n + b.n - count(*)) AS jaccard,
       count(*) FILTER (a.segment = 'NEW') AS won_by_first
FROM members a JOIN members b USING (user_id)
WHERE a.t < b.t OR (a.t = b.t AND a.campaign_id < b.campaign_id)
GROUP BY a.campaign_id, b.campaign_id, a.n, b.n
