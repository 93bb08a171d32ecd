-- uses: campaigns, stock_detail
SELECT campaign_id, count(DISTINCT warehouse_id) AS warehouses,
       count(DISTINCT product_id) AS products,
       coalesce(sum(d.opening_stock), 0)::BIGINT AS opening_stock,
       coalesce(sum(d.closing_stock), 0)::BIGINT AS closing_stock,
       count(*) FILTER (d.opening_stock > 0) AS stocked_pairs,
       count(DISTINCT warehouse_id) FILTER (d.opening_stock > 0) AS warehouses_with_stock,
       count(*) FILTER (d.opening_stock > 0 AND d.closing_stock <= 0) AS sold_out_pairs,
       count(DISTINCT product_id) FILTER (d.opening_stock > 0 AND next_day_stock <= 0)
           AS products_out_next_day
FROM campaigns LEFT JOIN stock_detail d USING (campaign_id)
GROUP BY ALL
