-- uses: campaign_cities, active_versions
SELECT campaign_id, warehouse_id, warehouse_name, city
FROM campaign_cities
JOIN active_versions ON cities IS NULL OR list_contains(cities, city)
QUALIFY row_number() OVER (
    PARTITION BY campaign_id, warehouse_id
    ORDER BY synced_at DESC NULLS LAST, city NULLS LAST, warehouse_name) = 1
