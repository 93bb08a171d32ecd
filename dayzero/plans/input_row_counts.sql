-- How many rows of each input a campaign's results are computed from.
-- uses: campaigns, campaign_warehouses, campaign_entries, product_sales, product_snapshots
-- uses: promo_sales, buyers, sales, market_orders
WITH inputs AS (
    SELECT campaign_id, 'products' AS input FROM campaigns, unnest(product_ids)
    UNION ALL
    SELECT campaign_id, 'warehouses' FROM campaign_warehouses
    UNION ALL
    SELECT campaign_id, 'product_lines' FROM product_sales WHERE day_index BETWEEN -120 AND 60
    UNION ALL
    SELECT campaign_id, 'basket_lines'
    FROM (SELECT DISTINCT campaign_id, t, order_id FROM promo_sales) JOIN sales USING (order_id)
    WHERE created_date = t
    UNION ALL
    SELECT campaign_id, 'promo_orders'
    FROM (SELECT DISTINCT campaign_id, order_id FROM promo_sales WHERE created_at IS NOT NULL)
    UNION ALL
    SELECT campaign_id, 'buyer_orders'
    FROM buyers JOIN market_orders USING (user_id)
    WHERE order_day BETWEEN t - 120 AND t + 60
    UNION ALL
    SELECT campaign_id, 'history_lines'
    FROM buyers JOIN market_orders USING (user_id) JOIN order_lines USING (order_id)
    WHERE country = 'MX' AND category IS NOT NULL
      AND order_day BETWEEN t - 60 AND t - 1 AND created_date BETWEEN t - 60 AND t - 1
    UNION ALL
    SELECT campaign_id, 'ledger' FROM campaign_entries
    UNION ALL
    SELECT campaign_id, 'stock'
    FROM product_snapshots JOIN campaign_warehouses USING (campaign_id, warehouse_id)
    WHERE day_index BETWEEN -1 AND 1
)
SELECT campaign_id, input, count(*) AS input_rows
FROM inputs SEMI JOIN campaigns USING (campaign_id)
GROUP BY ALL
