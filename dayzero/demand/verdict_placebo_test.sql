-- uses: campaigns, product_sales, demand_shift
WITH daily AS (
    SELECT campaign_id, created_date, coalesce(sum(units), 0) AS units
    FROM product_sales GROUP BY ALL
), placebos AS (
    SELECT campaign_id, p
    FROM campaigns c, (
        SELECT DATE '2025-05-01' + n::INT AS p
        FROM range(30, DATE '2026-06-30' - DATE '2025-05-01' - 29) days(n)
    )
    WHERE NOT EXISTS (
        FROM campaigns o WHERE list_has_any(o.product_ids, c.product_ids) AND abs(o.t - p) <= 30
    )
), measured AS (
    SELECT placebos.campaign_id, p,
           coalesce(nullif(count(*) FILTER (created_date < p), 0), 30) AS pre_days,
           coalesce(nullif(count(*) FILTER (created_date > p), 0), 30) AS post_days,
           floor(coalesce(sum(units) FILTER (created_date < p), 0) * (pre_days + 1 + post_days)
                 / pre_days + 0.5)::HUGEINT AS expected,
           coalesce(sum(units), 0) - expected AS net
    FROM placebos
    LEFT JOIN daily ON daily.campaign_id = placebos.campaign_id AND abs(created_date - p) <= 30
    GROUP BY placebos.campaign_id, p
), compared AS (
    SELECT campaign_id, net_units_pct, verdict, p, net, expected,
           if(expected > 0, net, 0) * greatest(expected_units, 1)
           - if(expected_units > 0, net_units, 0) * greatest(expected, 1) AS lead
    FROM demand_shift LEFT JOIN measured USING (campaign_id)
)
SELECT campaign_id, net_units_pct, verdict, count(p) AS placebo_days,
       count(p) FILTER (20 * net > expected) AS false_generation,
       count(p) FILTER (20 * net <= expected AND 20 * net < -expected) AS false_destruction,
       count(p) FILTER (lead >= 0) AS as_high, count(p) FILTER (lead <= 0) AS as_low,
       least(as_high, as_low) / nullif(placebo_days, 0) AS tail_share
FROM compared
GROUP BY campaign_id, net_units_pct, verdict
