-- uses: campaigns, observed_days
SELECT * REPLACE (gmv::DOUBLE AS gmv, discount::DOUBLE AS discount)
FROM observed_days SEMI JOIN campaigns USING (campaign_id)
