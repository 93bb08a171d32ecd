-- uses: sheet_rows
WITH cells AS (
    SELECT * EXCLUDE (budget_maker, budget_growth),
           try_cast(regexp_extract(
               regexp_replace(COLUMNS('^budget_'), '[$,\t-\r\x85\pZ]', '', 'g'),
               '^[+-]?[0-9]*\.?[0-9]+') AS DOUBLE)
    FROM sheet_rows
)
SELECT campaign_id, promo_date, count(DISTINCT product_id) AS products,
       CASE WHEN promo_date <= DATE '2026-06-30'
                 OR count(*) FILTER (status = 'Ejecutado') = count(*)
            THEN 'Ejecutado' ELSE 'Pendiente' END AS status,
       coalesce(first(city ORDER BY line_no) FILTER (city <> ''), '') AS city,
       coalesce(first(budget_maker ORDER BY line_no) FILTER (budget_maker <> 0), 0) AS budget_maker,
       coalesce(first(budget_growth ORDER BY line_no) FILTER (budget_growth <> 0), 0)
           AS budget_growth
FROM cells
GROUP BY campaign_id, promo_date
