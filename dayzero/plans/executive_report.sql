-- uses: executive_campaigns_7d, program_lost_gmv, program_doi, all_new_user_returns
WITH scorecard AS (
    SELECT count(*) AS campaigns, coalesce(sum(gmv), 0) AS gmv,
           coalesce(sum(discount), 0) AS discount,
           coalesce(sum(net_incremental), 0) AS net_incremental,
           coalesce(sum(net_units), 0)::BIGINT AS net_units, coalesce(sum(net_gmv), 0) AS net_gmv,
           if(sum(discount) > 0, sum(gmv) / sum(discount), 0) AS roi,
           coalesce(100 * avg(is_net_positive::INT), 0) AS net_positive_pct,
           coalesce(avg(multiplier), 0) AS avg_multiplier,
           count(*) FILTER (verdict = 'GENERATION') AS generation_count,
           count(*) FILTER (verdict = 'NEUTRAL') AS neutral_count,
           count(*) FILTER (verdict = 'DESTRUCTION') AS destruction_count
    FROM executive_campaigns_7d
), users AS (
    SELECT coalesce(sum(COLUMNS('_buyers$|^new_returned$')), 0)::BIGINT FROM all_new_user_returns
)
SELECT scorecard.*, lost_gmv, lost_gmv_pct, avg_doi_pre, avg_doi_post, campaigns_at_risk, users.*,
       100 * new_returned / greatest(new_buyers, 1) AS new_return_pct
FROM scorecard POSITIONAL JOIN program_lost_gmv POSITIONAL JOIN program_doi POSITIONAL JOIN users
