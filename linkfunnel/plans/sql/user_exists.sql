SELECT DISTINCT t.user_id, t.user_id IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL) AS known
FROM user_territory t
