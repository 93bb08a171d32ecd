-- uses: campaigns, all_new_user_returns
SELECT * FROM all_new_user_returns SEMI JOIN campaigns USING (campaign_id)
