-- uses: promo_sales
WITH buckets AS (
    SELECT bucket[6:] AS bucket, amount, sum(amount) OVER () AS whole
    FROM (UNPIVOT (SELECT sum(COLUMNS('^disc_')) FROM promo_sales)
          ON * INTO NAME bucket VALUE amount)
)
SELECT bucket, amount::DOUBLE AS amount,
       if(whole > 0, 100 * amount::DOUBLE / whole, 0) AS share_pct,
       row_number() OVER (ORDER BY amount DESC, bucket)::INT AS rank_no
FROM buckets
WHERE amount > 0
