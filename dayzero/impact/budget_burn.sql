-- uses: campaign_catalog, funding_split, impact_core
SELECT campaign_id, budget_growth, budget_maker, growth_spend, maker_spend, discount,
       if(budget_growth > 0, 100 * growth_spend / budget_growth, 0) AS growth_burn_pct,
       if(budget_maker > 0, 100 * maker_spend / budget_maker, 0) AS maker_burn_pct,
       if(discount > 0, 100 * growth_spend / discount, 0) AS growth_share_pct,
       if(discount > 0, 100 * maker_spend / discount, 0) AS maker_share_pct
FROM campaign_catalog
JOIN funding_split USING (campaign_id)
JOIN impact_core USING (campaign_id)
