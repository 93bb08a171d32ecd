-- uses: campaigns, campaign_entries
SELECT campaign_id,
       coalesce(sum(discount_value) FILTER (funder = 'GROWTH'), 0)::DOUBLE AS growth_spend,
       coalesce(sum(discount_value) FILTER (funder = 'MAKER'), 0)::DOUBLE AS maker_spend,
       coalesce(sum(discount_value) FILTER (funder IS NULL), 0)::DOUBLE AS unassigned_spend,
       count(entry_id) AS entries
FROM campaigns LEFT JOIN campaign_entries USING (campaign_id)
GROUP BY ALL
