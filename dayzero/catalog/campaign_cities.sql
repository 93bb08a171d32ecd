-- uses: all_campaign_cities, campaigns
SELECT * FROM all_campaign_cities SEMI JOIN campaigns USING (campaign_id)
