-- uses: all_campaigns, executive_campaigns_7d
WITH aged AS (
    SELECT campaign_id, t, DATE '2026-06-30' - t AS age FROM all_campaigns
)
SELECT strftime(t, '%Y-%m') AS promo_month, count(*) FILTER (age >= 7) AS finished_campaigns,
       count(*) FILTER (age BETWEEN 0 AND 6) AS unfinished_campaigns,
       count(*) FILTER (age < 0) AS planned_campaigns,
       min(age) >= 7 AND last_day(max(t)) <= DATE '2026-06-30' AS is_final,
       sum(gmv) AS gmv, sum(discount) AS discount, sum(net_incremental) AS net_incremental,
       if(sum(discount) <= 0, 0, sum(gmv) / sum(discount)) AS roi,
       100 * avg(is_net_positive::INT) AS net_positive_pct
FROM aged LEFT JOIN executive_campaigns_7d s ON s.campaign_id = aged.campaign_id AND age >= 7
GROUP BY promo_month
