WITH ev AS (SELECT DISTINCT event_id, ts, nullif(regexp_extract(url, '^[^/]*/[^/]*/[^/]*/([^?#/]*)', 1), '') AS code FROM click_log),
t AS (SELECT id, regexp_replace(cdate, '^\s+|\s+$', '', 'g') AS d, regexp_replace(ctime, '^\s+|\s+$', '', 'g') AS c FROM campaign_fact),
e AS (
  SELECT id, 0 AS step, 'sent' AS event, CASE WHEN regexp_full_match(d, '\d{4}-\d\d-\d\d') THEN try_cast(d AS DATE) END
    + CAST(coalesce(try_strptime(CASE WHEN length(c) = 8 THEN c END, '%H:%M:%S'), try_strptime(c, '%I:%M:%S %p')) AS TIME) AS event_time, NULL::BIGINT AS event_id
  FROM t
  UNION ALL SELECT f.id, 1, 'video', ev.ts, ev.event_id FROM campaign_fact f JOIN ev ON ev.code = f.video_code WHERE f.video_code NOT IN (SELECT feedback_code FROM campaign_fact)
  UNION ALL SELECT f.id, 2, 'form', ev.ts, ev.event_id FROM campaign_fact f JOIN ev ON ev.code = f.feedback_code
  UNION ALL SELECT f.id, 3, 'answer', p.ts, p.event_id FROM campaign_fact f
    JOIN (SELECT event_id, ts, regexp_replace(code, '^\s+|\s+$', '', 'g') AS code FROM feedback_log) p ON p.code = f.feedback_code OR p.code = f.video_code
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY event_time NULLS FIRST, step, event_id NULLS FIRST) AS event_no, event, event_time, event_id FROM e
