-- All promo-day sales of each campaign's promo orders, with the companions marked.
-- uses: campaigns, promo_sales, sales
SELECT campaign_id, t, user_id, s.*,
       s.product_id IS NOT NULL AND NOT list_contains(product_ids, s.product_id) AS is_companion
FROM (SELECT DISTINCT campaign_id, order_id, user_id FROM promo_sales) p
JOIN campaigns USING (campaign_id)
JOIN sales s ON s.order_id = p.order_id AND s.created_date = t
