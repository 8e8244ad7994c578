WITH u AS (SELECT feedback_code AS code, 0 AS r, feedback_url AS target_url, id FROM campaign_fact
           UNION ALL SELECT video_code, 1, video_url, id FROM campaign_fact)
SELECT code, CASE WHEN r = 0 THEN 'feedback' ELSE 'video' END AS kind, target_url, id AS fact_id
FROM u WHERE code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY code ORDER BY r, id) = 1
