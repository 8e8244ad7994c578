WITH codes AS (SELECT DISTINCT regexp_replace(code, '^\s+|\s+$', '', 'g') AS code FROM feedback_log),
m AS (
  SELECT DISTINCT c.code, f.id FROM codes c JOIN campaign_fact f ON c.code = f.feedback_code OR c.code = f.video_code
)
SELECT m.code, f.id, f.cust_name, f.mobile, f.frame_no, f.model_name, f.dealer_code, d.dealer_name
FROM m JOIN campaign_fact f ON m.id = f.id LEFT JOIN dealer_dim d ON d.dealer_code = f.dealer_code
