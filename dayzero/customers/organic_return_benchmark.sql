-- uses: campaigns, buyers, market_orders
WITH newcomers AS (
    SELECT campaign_id, t, user_id, max(order_day) > t AS came_back
    FROM campaigns JOIN market_orders ON order_day BETWEEN t - 120 AND t + 30
    WHERE is_channel AND user_id IS NOT NULL
    GROUP BY campaign_id, t, user_id
    HAVING min(order_day) = t
), labelled AS (
    SELECT *, true AS is_promoted FROM newcomers SEMI JOIN buyers USING (campaign_id, user_id)
    UNION ALL
    SELECT *, false FROM newcomers ANTI JOIN buyers USING (t, user_id)
), pool AS (
    SELECT count(*) AS pooled_organic_new, 100 * avg(came_back::INT) AS pooled_organic_pct
    FROM (SELECT DISTINCT t, user_id, came_back FROM labelled
          WHERE NOT is_promoted AND t + 30 <= DATE '2026-06-30')
)
SELECT campaign_id, least(DATE '2026-06-30' - c.t, 30)::INT AS days_observed,
       days_observed = 30 AS mature_30d,
       count(*) FILTER (is_promoted) AS promoted_new,
       count(*) FILTER (is_promoted AND came_back) AS promoted_returned,
       count(*) FILTER (NOT is_promoted) AS organic_new,
       count(*) FILTER (NOT is_promoted AND came_back) AS organic_returned,
       if(mature_30d, 100 * promoted_returned / nullif(promoted_new, 0), NULL)
           AS promoted_return_pct,
       if(mature_30d, 100 * organic_returned / nullif(organic_new, 0), NULL) AS organic_return_pct,
       promoted_return_pct - organic_return_pct AS measured_gap,
       pooled_organic_new, pooled_organic_pct,
       promoted_return_pct - pooled_organic_pct AS pooled_gap
FROM campaigns c LEFT JOIN labelled USING (campaign_id), pool
GROUP BY campaign_id, c.t, pooled_organic_new, pooled_organic_pct
