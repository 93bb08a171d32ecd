-- uses: campaigns, promo_sales
SELECT campaign_id, COLUMNS('^disc_')::DOUBLE,
       (disc_platform + disc_shrinkage)::DOUBLE AS growth_discount,
       (discount - disc_platform - disc_shrinkage)::DOUBLE AS maker_discount,
       discount::DOUBLE AS discount
FROM (
    SELECT campaign_id, sum(coalesce(COLUMNS('^disc'), 0))
    FROM campaigns LEFT JOIN promo_sales USING (campaign_id)
    GROUP BY campaign_id
)
