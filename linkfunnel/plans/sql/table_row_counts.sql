SELECT 'dealer_dim' AS table_name, count(*) AS rows FROM dealer_dim
UNION ALL
SELECT 'app_users' AS table_name, count(*) AS rows FROM app_users
UNION ALL
SELECT 'user_territory' AS table_name, count(*) AS rows FROM user_territory
UNION ALL
SELECT 'ip_ranges' AS table_name, count(*) AS rows FROM ip_ranges
UNION ALL
SELECT 'upload_rows' AS table_name, count(*) AS rows FROM upload_rows
UNION ALL
SELECT 'file_manifest' AS table_name, count(*) AS rows FROM file_manifest
UNION ALL
SELECT 'campaign_staging' AS table_name, count(*) AS rows FROM campaign_staging
UNION ALL
SELECT 'campaign_outbox' AS table_name, count(*) AS rows FROM campaign_outbox
UNION ALL
SELECT 'send_response' AS table_name, count(*) AS rows FROM send_response
UNION ALL
SELECT 'campaign_fact' AS table_name, count(*) AS rows FROM campaign_fact
UNION ALL
SELECT 'click_log' AS table_name, count(*) AS rows FROM click_log
UNION ALL
SELECT 'feedback_log' AS table_name, count(*) AS rows FROM feedback_log
