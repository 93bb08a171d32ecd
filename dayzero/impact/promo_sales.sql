-- Each campaign's promo-day sales, with the order's header if it was created that day.
-- uses: campaigns, product_sales, market_orders
SELECT s.*, o.user_id, o.created_at
FROM product_sales s
SEMI JOIN campaigns USING (campaign_id)
LEFT JOIN market_orders o ON o.order_id = s.order_id AND o.order_day = s.t
WHERE day_index = 0
