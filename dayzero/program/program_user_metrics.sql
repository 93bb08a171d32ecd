-- uses: impact_user_mix, retention_summary, repeat_purchase
WITH sums AS (
    SELECT coalesce(sum(COLUMNS(*)), 0)::BIGINT
    FROM (
        SELECT m.buyers, m.new_buyers, reactivated_buyers, existing_buyers, new_returned,
               repeat_buyers, repeat_orders, full_price_orders
        FROM impact_user_mix m
        JOIN retention_summary USING (campaign_id)
        JOIN repeat_purchase USING (campaign_id)
        WHERE lookback = '120d'
    )
)
SELECT new_buyers, reactivated_buyers, existing_buyers,
       100 * new_buyers / greatest(buyers, 1) AS new_pct,
       100 * reactivated_buyers / greatest(buyers, 1) AS reactivated_pct,
       100 * existing_buyers / greatest(buyers, 1) AS existing_pct,
       new_returned, 100 * new_returned / greatest(new_buyers, 1) AS new_return_pct,
       new_return_pct - 20 AS quality_gap,
       100 * repeat_buyers / greatest(buyers, 1) AS repeat_rate_pct,
       100 * full_price_orders / greatest(repeat_orders, 1) AS full_price_pct
FROM sums
