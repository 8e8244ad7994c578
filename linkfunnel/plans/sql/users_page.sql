WITH u AS (SELECT id, user_id, name, email_id, department, user_status FROM app_users
           WHERE user_id IS NOT NULL AND user_id <> 'EMP01000')
SELECT u.*, (SELECT count(*) FROM u) AS total, CAST(ceil((SELECT count(*) FROM u) / 10.0) AS BIGINT) AS total_pages
FROM u ORDER BY id DESC LIMIT 10 OFFSET 10
