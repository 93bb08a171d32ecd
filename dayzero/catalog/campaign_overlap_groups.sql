-- uses: campaigns, sales
WITH RECURSIVE linked AS (
    SELECT a.campaign_id, b.campaign_id AS other
    FROM campaigns a
    JOIN campaigns b ON list_has_any(a.product_ids, b.product_ids) AND abs(a.t - b.t) <= 30
), reachable AS (
    SELECT * FROM linked
    UNION
    SELECT r.campaign_id, l.other FROM reachable r JOIN linked l ON l.campaign_id = r.other
), members AS (
    SELECT campaign_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
), covered AS (
    SELECT DISTINCT group_id, product_id, t + unnest(range(-30, 31))::INT AS created_date
    FROM (SELECT group_id, t, unnest(product_ids) AS product_id
          FROM members JOIN campaigns USING (campaign_id))
), sold AS (
    SELECT group_id, sum(gmv) AS gmv
    FROM covered JOIN sales USING (product_id, created_date)
    GROUP BY ALL
)
SELECT campaign_id, group_id, group_size,
       (SELECT count(*) - 1 FROM linked l WHERE l.campaign_id = m.campaign_id) AS links,
       coalesce(gmv, 0)::DOUBLE AS group_gmv
FROM members m
LEFT JOIN sold USING (group_id)
