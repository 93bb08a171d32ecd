-- uses: campaigns, warehouse_capacities, active_versions, promo_sales
WITH sites AS (
    FROM warehouse_capacities
    SEMI JOIN active_versions USING (warehouse_id)
    LEFT JOIN (
        SELECT campaign_id, warehouse_id, sum(gmv) AS gmv, count(DISTINCT order_id) AS orders
        FROM promo_sales
        GROUP BY ALL
    ) USING (campaign_id, warehouse_id)
)
SELECT campaign_id, count(*) FILTER (is_stocked) AS stocked_warehouses,
       count(*) FILTER (NOT is_stocked) AS unstocked_warehouses,
       coalesce(sum(capacity) FILTER (is_stocked), 1)::BIGINT AS stocked_capacity,
       coalesce(sum(capacity) FILTER (NOT is_stocked), 0)::BIGINT AS unstocked_capacity,
       coalesce(sum(gmv), 0)::DOUBLE AS promo_gmv, coalesce(sum(orders), 0)::BIGINT AS promo_orders,
       100 * promo_orders / stocked_capacity AS conversion_pct,
       unstocked_capacity * promo_gmv / stocked_capacity AS lost_gmv
FROM campaigns LEFT JOIN sites USING (campaign_id)
GROUP BY campaign_id
