-- uses: control_users
SELECT campaign_id, user_id, count(*) OVER (PARTITION BY campaign_id) AS eligible_users
FROM control_users
QUALIFY row_number() OVER (
    PARTITION BY campaign_id ORDER BY md5(campaign_id || '|' || user_id), user_id) <= 3000
