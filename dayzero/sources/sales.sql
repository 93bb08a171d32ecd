-- The market's order lines that were not cancelled, with their total discount.
SELECT *,
       coalesce(disc_platform, 0) + coalesce(disc_makers, 0) + coalesce(disc_commercial, 0)
       + coalesce(disc_partners, 0) + coalesce(disc_shrinkage, 0) + coalesce(disc_blackbox, 0)
       + coalesce(disc_monetization, 0) AS discount
FROM order_lines
WHERE country = 'MX' AND count_to_gmv
