-- uses: campaigns
SELECT campaign_id, count(lot_id) AS lots,
       sum(coalesce(stock, 0) - coalesce(reserved, 0))::BIGINT AS live_units
FROM (SELECT campaign_id, unnest(product_ids) AS product_id FROM campaigns)
LEFT JOIN (
    FROM stock_lots
    WHERE NOT coalesce(deleted, false)
      AND coalesce(expiration_at > TIMESTAMP '2026-06-30 00:00:00', true)
) USING (product_id)
GROUP BY ALL
