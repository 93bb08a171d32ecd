-- uses: active_versions
SELECT warehouse_id, warehouse_name, city, synced_at::DATE AS synced_date
FROM active_versions
QUALIFY row_number() OVER (
    PARTITION BY warehouse_id
    ORDER BY synced_at DESC NULLS LAST, city NULLS LAST, warehouse_name) = 1
