-- The cities of every campaign, planned ones too.
-- uses: sheet_rows
WITH cells AS (
    SELECT campaign_id, coalesce(first(city ORDER BY line_no) FILTER (city <> ''), '') AS city
    FROM sheet_rows
    GROUP BY ALL
), pieces AS (
    SELECT campaign_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT campaign_id, regexp_split_to_array(city, '[,·/]') AS parts
          FROM cells
          WHERE city NOT ILIKE '%nacional%')
), mentions AS (
    SELECT campaign_id, city, min(place) AS place
    FROM pieces
    JOIN city_aliases ON city_alias = lower(regexp_replace(
        regexp_replace(piece, 'solo pro users', '', 'gi'),
        '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
    GROUP BY ALL
)
SELECT campaign_id,
       CASE WHEN c.city = '' OR c.city ILIKE '%nacional%' THEN 'NATIONAL'
            WHEN cities IS NULL THEN 'UNRESOLVED' ELSE 'CITIES' END AS scope,
       cities
FROM cells c
LEFT JOIN (SELECT campaign_id, list(city ORDER BY place) AS cities FROM mentions GROUP BY ALL)
    USING (campaign_id)
