-- uses: campaigns, promo_sales
WITH hours AS (
    SELECT isodow(t)::INT AS iso_weekday, hour(created_at)::INT AS order_hour,
           coalesce(sum(gmv), 0) AS sold, count(DISTINCT (campaign_id, order_id)) AS orders
    FROM promo_sales
    WHERE created_at IS NOT NULL
    GROUP BY ALL
), weekdays AS (
    SELECT isodow(t)::INT AS iso_weekday, count(*) AS held FROM campaigns GROUP BY ALL
)
SELECT iso_weekday, order_hour, sold::DOUBLE AS gmv, orders, held AS campaigns,
       sold::DOUBLE / held AS gmv_per_campaign,
       if(sum(sold) OVER () > 0, 100 * sold::DOUBLE / sum(sold) OVER (), 0) AS share_pct
FROM hours JOIN weekdays USING (iso_weekday)
