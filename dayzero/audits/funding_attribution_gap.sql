-- uses: funding_split, discount_breakdown
SELECT campaign_id, discount, round(growth_spend + maker_spend, 4) AS assigned_spend,
       if(assigned_spend > 0, 100 * growth_spend / assigned_spend, NULL) AS ledger_growth_pct,
       if(discount > 0, 100 * growth_discount / discount, NULL) AS bucket_growth_pct,
       ledger_growth_pct - bucket_growth_pct AS gap_points,
       gap_points / 100 * assigned_spend AS gap_amount, unassigned_spend,
       round(discount - growth_spend - maker_spend - unassigned_spend, 4) AS unbooked,
       if(discount > 0, 100 * (discount - unbooked) / discount, 0) AS booked_pct
FROM funding_split JOIN discount_breakdown USING (campaign_id)
