-- uses: campaign_catalog, campaign_entries
WITH budgets AS (
    SELECT campaign_id, unnest(['GROWTH', 'MAKER']) AS funder,
           unnest([budget_growth, budget_maker]) AS budget
    FROM campaign_catalog
), entries AS (
    SELECT *, sum(discount_value) OVER (PARTITION BY campaign_id, funder ORDER BY micros) AS so_far
    FROM campaign_entries
)
SELECT campaign_id, funder, budget, coalesce(sum(discount_value), 0)::DOUBLE AS spend,
       if(budget > 0, 100 * spend / budget, 0) AS burn_pct,
       (min(micros) FILTER (budget > 0 AND so_far >= budget) // 1000000)::INT AS exhausted_second
FROM budgets LEFT JOIN entries USING (campaign_id, funder)
GROUP BY campaign_id, funder, budget
