-- The market's orders, each once.
SELECT DISTINCT order_id, user_id, created_at, created_at::DATE AS order_day,
       coalesce(store_type ILIKE '%express%', false) AS is_channel
FROM app_orders
WHERE country = 'MX'
