-- uses: sales
WITH observations AS (
    SELECT category, product_id, sum(discount)::DOUBLE / sum(gmv) AS x, ln(sum(units)) AS y
    FROM sales
    WHERE category IS NOT NULL AND product_id IS NOT NULL AND gmv > 0 AND units > 0
    GROUP BY category, product_id, created_date
), centred AS (
    SELECT category, product_id, x - avg(x) OVER product AS dx, y - avg(y) OVER product AS dy
    FROM observations
    WINDOW product AS (PARTITION BY category, product_id)
)
SELECT category, count(*) AS observations, count(DISTINCT product_id) AS products,
       CASE WHEN sum(dx * dx) >= 0.001 THEN sum(dx * dy) / sum(dx * dx) END AS slope,
       100 * (exp(slope / 10) - 1) AS uplift_10pt_pct
FROM centred
GROUP BY category
