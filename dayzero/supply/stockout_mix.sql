-- uses: campaigns, product_snapshots, active_versions, sales
WITH levels AS (
    SELECT campaign_id, warehouse_id, product_id,
           coalesce(max(units) FILTER (day_index = -1), 0) AS opening,
           coalesce(max(units) FILTER (day_index = 0), 0) AS closing
    FROM product_snapshots SEMI JOIN active_versions USING (warehouse_id)
    WHERE day_index IN (-1, 0)
    GROUP BY ALL
), weights AS (
    SELECT campaign_id, warehouse_id, count(DISTINCT order_id) AS weight
    FROM campaigns JOIN sales ON created_date BETWEEN t - 180 AND t - 1
    GROUP BY ALL
), sites AS (
    SELECT campaign_id, warehouse_id, weight, bool_or(opening > 0 AND closing <= 0) AS ran_out
    FROM levels LEFT JOIN weights USING (campaign_id, warehouse_id)
    GROUP BY ALL
)
SELECT campaign_id, count(warehouse_id) AS warehouses,
       count(*) FILTER (ran_out) AS warehouses_with_stockout,
       coalesce(whole, 0)::BIGINT AS total_weight,
       coalesce(round(10000 * sum(weight) FILTER (ran_out) / whole) / 100, 0) AS mix_affected_pct,
       coalesce(round(10000 * sum(weight) FILTER (NOT ran_out) / whole) / 100, 0) AS mix_covered_pct
FROM campaigns
LEFT JOIN sites USING (campaign_id)
LEFT JOIN (SELECT campaign_id, sum(weight) AS whole FROM weights GROUP BY ALL) USING (campaign_id)
GROUP BY campaign_id, whole
