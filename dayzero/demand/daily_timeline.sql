-- uses: campaigns, observed_days
SELECT campaign_id, sale_date, day_index, gmv::DOUBLE AS gmv, units, orders
FROM observed_days SEMI JOIN campaigns USING (campaign_id)
