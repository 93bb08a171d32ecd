-- uses: campaigns, buyer_segments, buyer_segments_since
WITH labelled AS (
    SELECT campaign_id, '120d' AS lookback, segment
    FROM campaigns LEFT JOIN buyer_segments USING (campaign_id)
    UNION ALL
    SELECT campaign_id, 'since_2023', segment
    FROM campaigns LEFT JOIN buyer_segments_since USING (campaign_id)
)
SELECT campaign_id, lookback, count(segment) AS buyers,
       count(*) FILTER (segment = 'NEW') AS new_buyers,
       count(*) FILTER (segment = 'REACTIVATED') AS reactivated_buyers,
       count(*) FILTER (segment = 'EXISTING') AS existing_buyers,
       100 * new_buyers / greatest(buyers, 1) AS new_pct,
       100 * reactivated_buyers / greatest(buyers, 1) AS reactivated_pct,
       100 * existing_buyers / greatest(buyers, 1) AS existing_pct
FROM labelled
GROUP BY campaign_id, lookback
