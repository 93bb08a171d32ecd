-- uses: days_of_inventory
SELECT count(*) AS campaigns_counted, coalesce(avg(doi_pre), 0) AS avg_doi_pre,
       coalesce(avg(doi_post), 0) AS avg_doi_post, avg_doi_post - avg_doi_pre AS doi_delta,
       count(*) FILTER (doi_post < 14) AS campaigns_at_risk
FROM days_of_inventory
WHERE doi_pre <> 0 AND doi_post <> 0
