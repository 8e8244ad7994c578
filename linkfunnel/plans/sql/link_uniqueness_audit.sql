WITH u AS (
  SELECT feedback_code AS code FROM campaign_outbox UNION ALL SELECT video_code FROM campaign_outbox
  UNION ALL SELECT feedback_code FROM campaign_fact UNION ALL SELECT video_code FROM campaign_fact
)
SELECT code, count(*) AS uses FROM u WHERE code IS NOT NULL GROUP BY code HAVING count(*) >= 2
