-- A field is a run of quoted stretches and other characters up to a comma. An unclosed quote runs
-- to the end of the line.
WITH split AS (
    SELECT line_id,
           [regexp_replace(replace(field[2:], '"', ''),
               '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            FOR field IN regexp_extract_all(',' || line_text, ',(?:"[^"]*"?|[^",])*')] AS f
    FROM catalog_uploads
    WHERE line_no <> 1 AND regexp_matches(line_text, '[^\t-\r\x85\pZ]')
), laid_out AS (
    SELECT line_id, len(f) AS width,
           CASE WHEN len(f) >= 8 THEN f ELSE [f[1], f[2], f[3], '', '', '', f[4], f[5]] END AS c
    FROM split
), typed AS (
    SELECT line_id, width, c[1] AS product_name,
           try_cast(regexp_extract(c[2], '^[+-]?[0-9]+') AS BIGINT) AS product_id,
           c[3] AS campaign_name, c[4] AS city,
           [coalesce(try_cast(regexp_extract(
                regexp_replace(cell, '[$,\t-\r\x85\pZ]', '', 'g'),
                '^[+-]?[0-9]*\.?[0-9]+') AS DOUBLE), 0) FOR cell IN c[5:6]] AS budgets,
           CASE WHEN regexp_full_match(c[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND c[7] >= '0001'
                THEN try_cast(c[7] AS DATE) END AS promo_date,
           c[8] AS status
    FROM laid_out
), judged AS (
    SELECT line_id,
           CASE WHEN width < 5 THEN 'FEW_FIELDS' WHEN product_id IS NULL THEN 'BAD_ID'
                WHEN campaign_name = '' THEN 'NO_NAME' WHEN promo_date IS NULL THEN 'BAD_DATE'
           END AS reject_reason
    FROM typed
)
SELECT j.line_id, reject_reason, product_name, product_id, campaign_name, city,
       budgets[1] AS budget_maker, budgets[2] AS budget_growth, promo_date, status
FROM judged j
LEFT JOIN typed t ON t.line_id = CASE WHEN reject_reason IS NULL THEN j.line_id END
