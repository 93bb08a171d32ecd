-- uses: basket_sales
SELECT campaign_id,
       row_number() OVER (PARTITION BY campaign_id ORDER BY gmv DESC, category)::INT AS rank_no,
       category, orders, gmv
FROM (
    SELECT campaign_id, category, count(DISTINCT order_id) AS orders,
           round(coalesce(sum(gmv), 0))::DOUBLE AS gmv
    FROM basket_sales
    WHERE is_companion AND category IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank_no <= 8
