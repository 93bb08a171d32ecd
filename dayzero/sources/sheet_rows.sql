-- The sheet rows that name a campaign, a day and a product, with their text trimmed.
SELECT *, campaign_name || '_' || strftime(promo_date, '%Y-%m-%d') AS campaign_id
FROM (
    SELECT line_no, product_id, promo_date, budget_maker, budget_growth,
           regexp_replace(
               COLUMNS('^(campaign_name|product_name|city|status)$'),
               '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM campaign_skus
)
WHERE campaign_name <> '' AND promo_date IS NOT NULL AND product_id IS NOT NULL
