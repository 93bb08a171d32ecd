-- uses: promo_sales
SELECT DISTINCT campaign_id, t, user_id FROM promo_sales WHERE user_id IS NOT NULL
