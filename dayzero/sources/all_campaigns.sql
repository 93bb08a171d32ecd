-- Every campaign, planned ones too, with its promo day t and its products.
-- uses: sheet_rows
SELECT campaign_id, promo_date AS t, list(DISTINCT product_id) AS product_ids,
       min(line_no) AS first_line
FROM sheet_rows
GROUP BY ALL
