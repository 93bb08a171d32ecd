-- uses: campaigns, post_demand_curve
SELECT campaign_id, coalesce(avg(users) FILTER (day_index <= -2), 0) AS baseline_users,
       coalesce(max(users) FILTER (day_index = 0), 0) AS promo_users,
       coalesce(avg(users) FILTER (day_index >= 1), 0) AS post_avg_users
FROM campaigns LEFT JOIN post_demand_curve USING (campaign_id)
GROUP BY ALL
