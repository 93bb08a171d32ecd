-- uses: campaigns, promo_sales
SELECT *, if(buyers > 0, discount / buyers, 0) AS cac, if(discount > 0, gmv / discount, 0) AS roi
FROM (
    SELECT campaign_id, coalesce(sum(gmv), 0)::DOUBLE AS gmv,
           coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(discount), 0)::DOUBLE AS discount,
           count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers
    FROM campaigns LEFT JOIN promo_sales USING (campaign_id)
    GROUP BY ALL
)
