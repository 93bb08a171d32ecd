-- uses: promo_sales, buyers, buyer_segments, market_orders, sales
WITH given AS (
    SELECT campaign_id, t, user_id, sum(discount) AS given FROM promo_sales GROUP BY ALL
), later AS (
    SELECT campaign_id, user_id, sum(gmv) AS gmv, sum(discount) AS discount
    FROM buyers JOIN market_orders USING (user_id) JOIN sales USING (order_id)
    WHERE is_channel AND order_day BETWEEN t + 1 AND t + 60
    GROUP BY ALL
)
SELECT campaign_id, segment, count(*) AS cohort_size, sum(given)::DOUBLE AS promo_discount,
       count(later.user_id) AS spenders, coalesce(sum(gmv), 0)::DOUBLE AS gmv_60d,
       coalesce(sum(discount), 0)::DOUBLE AS discount_60d,
       t + 60 <= DATE '2026-06-30' AS mature_60d,
       if(mature_60d, gmv_60d / cohort_size, NULL) AS avg_ltv_60d,
       if(mature_60d AND promo_discount > 0, gmv_60d / promo_discount, NULL) AS ltv_to_discount
FROM buyer_segments
JOIN given USING (campaign_id, user_id)
LEFT JOIN later USING (campaign_id, user_id)
GROUP BY campaign_id, t, segment
