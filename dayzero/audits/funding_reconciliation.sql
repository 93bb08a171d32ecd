-- uses: sales
WITH sold AS (
    SELECT order_id, reference_id, min(created_date) AS booked, sum(discount) AS amount
    FROM sales
    WHERE reference_id IS NOT NULL
    GROUP BY ALL
), paid AS (
    SELECT order_id, reference_id, min(make_timestamp(epoch_us(discount_at)))::DATE AS booked,
           sum(coalesce(discount_value, 0)) AS amount
    FROM funding_ledger
    WHERE order_id IS NOT NULL AND reference_id IS NOT NULL AND discount_at IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(s.booked, p.booked) AS booking_date,
       CASE WHEN p.amount IS NULL THEN 'NO_ENTRY' WHEN s.amount IS NULL THEN 'NO_SALE'
            WHEN s.amount = p.amount THEN 'MATCHED' ELSE 'DIFFERENT' END AS outcome,
       count(*) AS pairs, coalesce(sum(s.amount), 0)::DOUBLE AS line_discount,
       coalesce(sum(p.amount), 0)::DOUBLE AS ledger_value
FROM sold s FULL JOIN paid p USING (order_id, reference_id)
WHERE p.amount IS NOT NULL OR s.amount <> 0
GROUP BY ALL
