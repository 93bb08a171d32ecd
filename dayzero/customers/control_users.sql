-- The users who ordered in the week before a campaign and are not among its buyers.
-- uses: campaigns, buyers, market_orders
SELECT campaign_id, t, user_id
FROM campaigns JOIN market_orders ON order_day BETWEEN t - 7 AND t - 1
WHERE user_id IS NOT NULL
EXCEPT
SELECT campaign_id, t, user_id FROM buyers
