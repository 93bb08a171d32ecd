-- uses: campaigns, promo_sales, sales
WITH hosts AS (
    SELECT DISTINCT campaign_id, category FROM promo_sales WHERE category IS NOT NULL
), rival_days AS (
    SELECT campaign_id, category, created_date - t AS day_index, coalesce(sum(gmv), 0) AS gmv
    FROM hosts JOIN campaigns USING (campaign_id) JOIN sales USING (category)
    WHERE created_date BETWEEN t - 28 AND t + 6
      AND product_id IS NOT NULL AND NOT list_contains(product_ids, product_id)
    GROUP BY ALL
)
SELECT campaign_id, category,
       coalesce(avg(gmv) FILTER (day_index <= -8), 0)::DOUBLE AS baseline_gmv,
       coalesce(sum(gmv) FILTER (day_index = 0), 0)::DOUBLE AS promo_day_gmv,
       coalesce(avg(gmv) FILTER (day_index >= 1), 0)::DOUBLE AS post_avg_gmv,
       if(baseline_gmv > 0, 100 * (promo_day_gmv / baseline_gmv - 1), 0) AS promo_day_change_pct,
       if(baseline_gmv > 0, 100 * (post_avg_gmv / baseline_gmv - 1), 0) AS post_change_pct
FROM hosts LEFT JOIN rival_days USING (campaign_id, category)
GROUP BY campaign_id, category
