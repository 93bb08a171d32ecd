-- Every sale of a campaign's products, planned campaigns too, with its distance from the promo day.
-- uses: all_campaigns, sales
SELECT c.campaign_id, c.t, (s.created_date - c.t)::INT AS day_index, s.*
FROM (SELECT campaign_id, t, unnest(product_ids) AS product_id FROM all_campaigns) c
JOIN sales s USING (product_id)
