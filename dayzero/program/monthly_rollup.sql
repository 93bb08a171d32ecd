-- uses: executive_campaigns
SELECT strftime(promo_date, '%Y-%m') AS promo_month, count(*) AS campaigns, sum(gmv) AS gmv,
       sum(discount) AS discount, sum(net_gmv) AS net_gmv,
       if(sum(discount) > 0, sum(gmv) / sum(discount), 0) AS roi,
       100 * count(*) FILTER (net_units > 0) / count(*) AS net_positive_pct
FROM executive_campaigns
GROUP BY promo_month
