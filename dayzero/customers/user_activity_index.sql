-- uses: market_orders
WITH active AS (
    SELECT DISTINCT user_id, order_day FROM market_orders
    WHERE is_channel AND user_id IS NOT NULL
      AND order_day BETWEEN DATE '2023-01-01' AND DATE '2026-06-30'
), calendar AS (
    SELECT DATE '2023-01-01' + n::INT AS as_of_date
    FROM range(DATE '2026-06-30' - DATE '2023-01-01' + 1) days(n)
), stretches AS (
    -- An active day is the user's latest on all later days up to their next one.
    SELECT order_day AS latest,
           lead(order_day, 1, DATE '9999-01-01') OVER (PARTITION BY user_id ORDER BY order_day)
               AS next_day
    FROM active
), known AS (
    SELECT as_of_date, latest >= as_of_date - 30 AS is_recent, next_day = as_of_date AS is_active
    FROM calendar JOIN stretches ON latest < as_of_date AND as_of_date <= next_day
), newcomers AS (
    SELECT as_of_date, count(*) AS users
    FROM (SELECT min(order_day) AS as_of_date FROM active GROUP BY user_id)
    GROUP BY ALL
)
SELECT as_of_date, count(*) FILTER (is_recent) AS recent_base,
       count(*) FILTER (NOT is_recent) AS lapsed_base, coalesce(users, 0) AS new_users,
       count(*) FILTER (is_active AND is_recent) AS existing_users,
       count(*) FILTER (is_active AND NOT is_recent) AS reactivated_users
FROM calendar LEFT JOIN newcomers USING (as_of_date) LEFT JOIN known USING (as_of_date)
GROUP BY as_of_date, users
