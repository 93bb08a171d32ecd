-- Every snapshot of a campaign's products, planned campaigns too.
-- uses: all_campaigns
SELECT c.campaign_id, c.t, (s.snapshot_date - c.t)::INT AS day_index, s.*
FROM (SELECT campaign_id, t, unnest(product_ids) AS product_id FROM all_campaigns) c
JOIN inventory_snapshots s USING (product_id)
WHERE s.country = 'MX'
