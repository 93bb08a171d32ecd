-- uses: sheet_rows, campaigns
WITH cells AS (
    SELECT * EXCLUDE (budget_maker, budget_growth),
           coalesce(try_cast(regexp_extract(
               regexp_replace(COLUMNS('^budget_'), '[$,]', '', 'g'),
               '^[\t-\r\x85\pZ]*([+-]?[0-9]+)', 1) AS BIGINT), 0),
           line_no = min(line_no) OVER (PARTITION BY campaign_id, product_id) AS is_first_id,
           line_no = min(line_no) OVER (PARTITION BY campaign_id, product_name) AS is_first_name
    FROM sheet_rows
    SEMI JOIN campaigns USING (campaign_id)
)
SELECT campaign_id, campaign_name, promo_date,
       list(product_id ORDER BY line_no) FILTER (is_first_id) AS product_ids,
       coalesce(list(product_name ORDER BY line_no)
           FILTER (is_first_name AND product_name <> ''), [])
           AS product_names,
       coalesce(first(city ORDER BY line_no) FILTER (city <> ''), '') AS city,
       greatest(max(budget_maker), 0) AS budget_maker,
       greatest(max(budget_growth), 0) AS budget_growth
FROM cells
GROUP BY campaign_id, campaign_name, promo_date
