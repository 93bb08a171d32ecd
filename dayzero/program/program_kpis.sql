-- uses: executive_campaigns, sell_through_coverage, funding_split
SELECT count(*) AS campaigns, coalesce(sum(gmv), 0) AS gmv, coalesce(sum(discount), 0) AS discount,
       coalesce(sum(net_gmv), 0) AS net_gmv, coalesce(sum(net_units), 0)::BIGINT AS net_units,
       coalesce(sum(post_dip), 0) AS post_dip,
       if(sum(discount) > 0, sum(gmv) / sum(discount), 0) AS roi,
       if(sum(gmv) > 0, 100 * sum(post_dip) / sum(gmv), 0) AS post_dip_pct,
       count(*) FILTER (is_net_positive) AS net_positive_count,
       100 * net_positive_count / greatest(count(*), 1) AS net_positive_pct,
       coalesce(avg(multiplier), 0) AS avg_multiplier,
       count(*) FILTER (verdict = 'GENERATION') AS generation_count,
       count(*) FILTER (verdict = 'NEUTRAL') AS neutral_count,
       count(*) FILTER (verdict = 'DESTRUCTION') AS destruction_count,
       coalesce(avg(sell_through_pct) FILTER (sell_through_pct > 0), 0) AS avg_sell_through_pct,
       coalesce(avg(coverage_pct) FILTER (coverage_pct > 0), 0) AS avg_coverage_pct,
       coalesce(avg(soldout_pct) FILTER (soldout_pct > 0), 0) AS avg_soldout_pct,
       coalesce(sum(growth_spend), 0) AS growth_spend, coalesce(sum(maker_spend), 0) AS maker_spend,
       CASE WHEN net_positive_pct >= 70 THEN 'WORKS' WHEN net_positive_pct >= 40 THEN 'MIXED'
            ELSE 'FAILS' END AS program_verdict
FROM executive_campaigns
JOIN sell_through_coverage USING (campaign_id)
JOIN funding_split USING (campaign_id)
