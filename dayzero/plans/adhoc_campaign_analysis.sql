-- uses: sales, market_orders
WITH checked AS (
    SELECT request_id, list_distinct(product_ids) AS ids,
           regexp_replace(date_text, '[^0-9-]', '', 'g') AS digits,
           CASE WHEN regexp_full_match(digits, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND digits >= '0001'
                THEN try_cast(digits AS DATE) END AS t,
           CASE WHEN coalesce(len(product_ids) = 0 OR date_text = '', true) THEN 'MISSING'
                WHEN len(ids) = 0 OR t IS NULL THEN 'INVALID' ELSE 'OK' END AS status
    FROM analysis_requests
), lines AS (
    SELECT *, created_date - t AS day_index,
           if(day_index = 0 AND order_day = t, user_id, NULL) AS buyer
    FROM (SELECT request_id, t, unnest(ids) AS product_id FROM checked WHERE status = 'OK')
    LEFT JOIN sales USING (product_id)
    LEFT JOIN market_orders USING (order_id)
), figures AS (
    SELECT request_id, t AS promo_date,
           coalesce(sum(gmv) FILTER (day_index = 0), 0)::DOUBLE AS promo_gmv,
           coalesce(sum(units) FILTER (day_index = 0), 0)::BIGINT AS promo_units,
           coalesce(sum(discount) FILTER (day_index = 0), 0)::DOUBLE AS promo_discount,
           count(DISTINCT order_id) FILTER (day_index = 0) AS orders,
           count(DISTINCT buyer) AS buyers,
           (sum(gmv) FILTER (day_index BETWEEN -28 AND -8))::DOUBLE
               / count(DISTINCT day_index) FILTER (day_index BETWEEN -28 AND -8) AS baseline,
           if(baseline > 0, promo_gmv / baseline, 0) AS multiplier,
           count(DISTINCT day_index) FILTER (day_index BETWEEN -30 AND -1) AS pre_days,
           count(DISTINCT day_index) FILTER (day_index BETWEEN 1 AND 30) AS post_days,
           coalesce(floor(sum(units) FILTER (day_index BETWEEN -30 AND -1)
               * (pre_days + 1 + if(post_days = 0, 30, post_days)) / pre_days + 0.5), 0)
                   AS expected,
           (coalesce(sum(units) FILTER (abs(day_index) <= 30), 0) - expected)::BIGINT AS net_units,
           CASE WHEN 20 * net_units > expected THEN 'GENERATION'
                WHEN 20 * net_units < -expected THEN 'DESTRUCTION' ELSE 'NEUTRAL' END AS verdict
    FROM lines
    GROUP BY request_id, t
), companions AS (
    SELECT request_id, sum(gmv) AS amount
    FROM (SELECT DISTINCT request_id, order_id, created_date FROM lines WHERE day_index = 0)
    JOIN sales USING (order_id, created_date)
    JOIN checked USING (request_id)
    WHERE NOT list_contains(ids, product_id)
    GROUP BY ALL
), repeats AS (
    SELECT request_id, count(DISTINCT user_id) AS users
    FROM lines
    SEMI JOIN (SELECT request_id, buyer AS user_id FROM lines) USING (request_id, user_id)
    WHERE day_index BETWEEN 1 AND 60 AND created_at > t::TIMESTAMP AND order_day < t + 61
    GROUP BY ALL
)
SELECT request_id, status, promo_date, promo_gmv AS gmv, promo_units AS units,
       promo_discount AS discount, orders, buyers,
       if(status = 'OK', coalesce(amount, 0)::DOUBLE, NULL) AS companion_gmv,
       multiplier, net_units, verdict, if(status = 'OK', coalesce(users, 0), NULL) AS repeat_buyers
FROM checked
LEFT JOIN figures USING (request_id)
LEFT JOIN companions USING (request_id)
LEFT JOIN repeats USING (request_id)
