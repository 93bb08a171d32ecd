-- uses: campaigns, product_sales
SELECT *, units / observed_days AS daily_avg_units, gmv / observed_days AS daily_avg_gmv
FROM (
    SELECT campaign_id, ['PRE', 'PROMO', 'POST'][sign(day_index) + 2] AS period,
           coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(gmv), 0)::DOUBLE AS gmv,
           count(DISTINCT created_date)::INT AS observed_days
    FROM product_sales SEMI JOIN campaigns USING (campaign_id)
    WHERE day_index BETWEEN -30 AND 30
    GROUP BY ALL
)
