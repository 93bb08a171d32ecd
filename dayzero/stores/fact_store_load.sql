-- uses: sales, market_orders
WITH booked AS (
    SELECT created_date AS fact_date, count(*) AS lines
    FROM order_lines WHERE country = 'MX' GROUP BY ALL
), sold AS (
    SELECT created_date AS fact_date, count(*) AS sales, sum(gmv) AS gmv, sum(units) AS units,
           sum(discount) AS discount, sum(gmv) FILTER (order_day IS NOT NULL) AS linked_gmv,
           sum(gmv) FILTER (is_channel) AS channel_gmv, count(DISTINCT user_id) AS users
    FROM sales LEFT JOIN market_orders USING (order_id)
    GROUP BY ALL
), created AS (
    SELECT order_day AS fact_date, count(*) AS orders,
           count(*) FILTER (order_id IN (SELECT order_id FROM sales)) AS orders_with_sales
    FROM market_orders
    GROUP BY order_day
)
SELECT fact_date, coalesce(lines, 0) AS lines, coalesce(sales, 0) AS sales,
       coalesce(gmv, 0)::DOUBLE AS gmv, coalesce(units, 0)::BIGINT AS units,
       coalesce(discount, 0)::DOUBLE AS discount, coalesce(linked_gmv, 0)::DOUBLE AS linked_gmv,
       coalesce(channel_gmv, 0)::DOUBLE AS channel_gmv, coalesce(users, 0) AS users,
       coalesce(orders, 0) AS orders, coalesce(orders_with_sales, 0) AS orders_with_sales
FROM booked LEFT JOIN sold USING (fact_date) FULL JOIN created USING (fact_date)
