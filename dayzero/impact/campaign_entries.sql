-- The ledger entries that belong to each campaign, with their funder.
-- uses: promo_sales
SELECT campaign_id, entry_id, discount_value, epoch_us(discount_at) - epoch_us(t) AS micros,
       CASE WHEN list_allies ILIKE '%house fund%' THEN 'GROWTH'
            WHEN list_allies IS NOT NULL THEN 'MAKER' END AS funder
FROM (SELECT DISTINCT campaign_id, t, order_id, reference_id FROM promo_sales)
JOIN funding_ledger USING (order_id, reference_id)
WHERE make_timestamp(epoch_us(discount_at))::DATE = t
