-- uses: campaigns, impact_core, demand_shift
SELECT campaign_id, t AS promo_date, 'NEW' AS refresh_action,
       'runs/00000001/1/pages/page=' || sha1(campaign_id) AS page_folder, gmv, buyers, verdict
FROM campaigns JOIN impact_core USING (campaign_id) JOIN demand_shift USING (campaign_id)
