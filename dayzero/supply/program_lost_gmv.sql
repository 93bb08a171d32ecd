-- uses: warehouse_capacities, product_sales
WITH sold AS (
    SELECT campaign_id, sum(gmv) AS amount FROM product_sales WHERE day_index = 0 GROUP BY ALL
), losses AS (
    SELECT amount,
           nullif(amount, 0)::DOUBLE * sum(capacity) FILTER (NOT is_stocked)
               / sum(capacity) FILTER (is_stocked) AS lost
    FROM sold LEFT JOIN warehouse_capacities USING (campaign_id)
    GROUP BY campaign_id, amount
)
SELECT count(lost) AS campaigns_counted, coalesce(sum(lost), 0) AS lost_gmv,
       coalesce(sum(amount), 0)::DOUBLE AS gmv, if(gmv > 0, 100 * lost_gmv / gmv, 0) AS lost_gmv_pct
FROM losses
