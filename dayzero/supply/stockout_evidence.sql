-- uses: campaigns, stock_as_of
SELECT campaign_id, count(opening_stock) AS stocked_pairs,
       count(*) FILTER (closing_state = 'SOLD_OUT') AS sold_out_pairs,
       count(*) FILTER (closing_state = 'GAP') AS gap_pairs,
       count(*) FILTER (opening_age > 0) AS carried_openings,
       max(opening_age) AS oldest_opening_age,
       if(stocked_pairs > 0, 100 * sold_out_pairs / stocked_pairs, 0) AS sold_out_min_pct,
       if(stocked_pairs > 0, 100 * (sold_out_pairs + gap_pairs) / stocked_pairs, 0)
           AS sold_out_max_pct
FROM campaigns LEFT JOIN (FROM stock_as_of WHERE opening_stock > 0) USING (campaign_id)
GROUP BY campaign_id
