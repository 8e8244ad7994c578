WITH posts AS (SELECT *, regexp_replace(code, '^\s+|\s+$', '', 'g') AS c FROM feedback_log),
m AS (
  SELECT f.id, p.* FROM campaign_fact f JOIN posts p ON p.c = f.feedback_code
  UNION ALL
  SELECT f.id, p.* FROM campaign_fact f JOIN posts p ON p.c = f.video_code
),
w AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, event_id DESC) = 1)
SELECT f.id,
  CASE WHEN w.id IS NULL THEN f.feedback_answer1 ELSE w.answer1 END AS feedback_answer1,
  CASE WHEN w.id IS NULL THEN f.feedback_answer2 ELSE w.answer2 END AS feedback_answer2,
  CASE WHEN w.id IS NULL THEN f.feedback_answer3 ELSE w.answer3 END AS feedback_answer3,
  CASE WHEN w.id IS NULL THEN f.feedback_answer4 ELSE w.answer4 END AS feedback_answer4,
  CASE WHEN w.id IS NULL THEN f.feedback_answer5 ELSE w.answer5 END AS feedback_answer5,
  CASE WHEN w.id IS NULL THEN f.feedback_date ELSE strftime(w.ts, '%Y-%m-%d') END AS feedback_date,
  CASE WHEN w.id IS NULL THEN f.feedback_time ELSE strftime(w.ts, '%H:%M:%S') END AS feedback_time
FROM campaign_fact f LEFT JOIN w ON f.id = w.id
