-- uses: executive_campaigns
SELECT unnest([1, 2, 3, 4]) AS step_no, unnest(['GMV', 'DISCOUNT', 'POST_DIP', 'NET']) AS step,
       coalesce(unnest([sum(gmv), -sum(discount), -sum(post_dip), sum(net_gmv)]), 0) AS amount
FROM executive_campaigns
