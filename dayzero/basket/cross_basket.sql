-- uses: impact_core, buyers, basket_sales, market_orders
WITH habits AS (
    SELECT DISTINCT campaign_id, user_id, category, true AS is_habit
    FROM buyers JOIN market_orders USING (user_id) JOIN order_lines USING (order_id)
    WHERE country = 'MX' AND order_day BETWEEN t - 60 AND t - 1
      AND created_date BETWEEN t - 60 AND t - 1
), judged AS (
    SELECT campaign_id, user_id, category, gmv AS amount, is_habit IS NULL AS is_new
    FROM basket_sales LEFT JOIN habits USING (campaign_id, user_id, category)
    WHERE is_companion AND category IS NOT NULL AND user_id IS NOT NULL
)
SELECT campaign_id, buyers, count(DISTINCT user_id) AS users_with_companion,
       coalesce(sum(amount), 0)::DOUBLE AS companion_gmv,
       coalesce(sum(amount) FILTER (NOT is_new), 0)::DOUBLE AS habitual_gmv,
       coalesce(sum(amount) FILTER (is_new), 0)::DOUBLE AS new_category_gmv,
       count(DISTINCT category) AS categories,
       count(DISTINCT category) FILTER (is_new) AS new_categories,
       if(buyers > 0, 100 * users_with_companion / buyers, 0) AS penetration_pct,
       if(companion_gmv > 0, 100 * habitual_gmv / companion_gmv, 0) AS habitual_pct,
       if(companion_gmv > 0, 100 * new_category_gmv / companion_gmv, 0) AS cross_sell_pct
FROM impact_core LEFT JOIN judged USING (campaign_id)
GROUP BY campaign_id, buyers
