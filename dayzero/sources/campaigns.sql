-- The campaigns that have taken place by the default reporting day.
-- uses: all_campaigns
SELECT * FROM all_campaigns WHERE t <= DATE '2026-06-30'
