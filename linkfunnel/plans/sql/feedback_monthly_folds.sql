WITH posts AS (
  SELECT DISTINCT CAST(date_trunc('month', ts) AS DATE) AS run_month, regexp_replace(code, '^\s+|\s+$', '', 'g') AS code FROM feedback_log
),
dated AS (SELECT *, regexp_replace(cdate, '^\s+|\s+$', '', 'g') AS sent FROM campaign_fact),
fact AS (
  SELECT id, feedback_code, video_code,
    CAST(date_trunc('month', CASE WHEN regexp_full_match(sent, '\d{4}-\d\d-\d\d') THEN try_cast(sent AS DATE) END) AS DATE) AS send_month
  FROM dated
),
reached AS (
  SELECT run_month, send_month, id FROM fact JOIN posts ON code = feedback_code
  UNION
  SELECT run_month, send_month, id FROM fact JOIN posts ON code = video_code
)
SELECT run_month, send_month,
  (SELECT count(*) FROM fact f WHERE f.send_month IS NOT DISTINCT FROM reached.send_month) AS n_rows, count(*) AS changed_rows
FROM reached GROUP BY run_month, send_month
