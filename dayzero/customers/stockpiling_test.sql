-- uses: campaigns, buyers, control_users, market_orders
WITH members AS (
    SELECT campaign_id, is_buyer, user_id,
           count(*) FILTER (order_day BETWEEN t - 7 AND t - 1) AS earlier,
           count(*) FILTER (order_day BETWEEN t + 1 AND t + 7) AS later
    FROM (SELECT *, true AS is_buyer FROM buyers UNION ALL SELECT *, false FROM control_users)
    JOIN market_orders USING (user_id)
    GROUP BY ALL
), counts AS (
    SELECT campaign_id, count(*) FILTER (is_buyer) AS buyers,
           count(*) FILTER (NOT is_buyer) AS controls,
           coalesce(sum(earlier) FILTER (is_buyer), 0)::BIGINT AS buyer_before,
           coalesce(sum(later) FILTER (is_buyer), 0)::BIGINT AS buyer_after,
           coalesce(sum(earlier) FILTER (NOT is_buyer), 0)::BIGINT AS control_before,
           coalesce(sum(later) FILTER (NOT is_buyer), 0)::BIGINT AS control_after
    FROM campaigns LEFT JOIN members USING (campaign_id)
    GROUP BY ALL
)
SELECT *,
       if(buyer_before > 0, 100 * (buyer_after - buyer_before) / buyer_before, 0)
           AS buyer_change_pct,
       if(control_before > 0, 100 * (control_after - control_before) / control_before, 0)
           AS control_change_pct,
       round(buyer_change_pct - control_change_pct, 10) < -10 AS is_stockpiling
FROM counts
