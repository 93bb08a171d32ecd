-- uses: all_campaigns, all_campaign_cities, sales, active_versions
WITH planned AS (
    SELECT campaign_id, t, unnest(product_ids) AS product_id
    FROM all_campaigns
    WHERE t > DATE '2026-06-30'
), sites AS (
    SELECT campaign_id, warehouse_id
    FROM all_campaign_cities JOIN active_versions ON cities IS NULL OR list_contains(cities, city)
), sold AS (
    SELECT campaign_id, warehouse_id, product_id, sum(units) AS sold
    FROM planned JOIN sales USING (product_id)
    WHERE DATE '2026-06-30' - created_date BETWEEN 1 AND 28
    GROUP BY ALL
    HAVING sold > 0
), live AS (
    SELECT campaign_id, warehouse_id, product_id,
           sum(coalesce(stock, 0) - coalesce(reserved, 0)) AS live
    FROM planned JOIN stock_lots USING (product_id)
    WHERE NOT coalesce(deleted, false) AND coalesce(expiration_at >= t + 1, true)
    GROUP BY ALL
    HAVING live > 0
), shelves AS (
    FROM (FROM sold FULL JOIN live USING (campaign_id, warehouse_id, product_id))
    SEMI JOIN sites USING (campaign_id, warehouse_id)
)
SELECT campaign_id, (t - DATE '2026-06-30')::INT AS days_ahead, count(sold) AS selling_shelves,
       count(sold) FILTER (live IS NULL) AS empty_selling_shelves,
       coalesce(sum(sold), 0)::BIGINT AS recent_units, coalesce(sum(live), 0)::BIGINT AS live_units,
       coalesce(100 * sum(sold) FILTER (live > 0) / recent_units, 0) AS covered_pct,
       live_units / (sum(sold) / 28) AS cover_days
FROM planned LEFT JOIN shelves USING (campaign_id, product_id)
GROUP BY campaign_id, t
