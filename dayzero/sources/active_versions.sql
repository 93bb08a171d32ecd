-- The versions in which a warehouse served the market's customers.
SELECT *
FROM warehouse_versions
WHERE country = 'MX' AND is_cedi = false AND warehouse_name NOT LIKE '%INACTIVE%'
