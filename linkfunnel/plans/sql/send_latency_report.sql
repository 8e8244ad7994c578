WITH o AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(cdate, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(cdate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS day, feedback_code,
    CASE WHEN regexp_full_match(regexp_replace(ctime, '^\s+|\s+$', '', 'g'), '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime('1970-01-01 ' || regexp_replace(ctime, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S')
      ELSE try_strptime('1970-01-01 ' || regexp_replace(ctime, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %I:%M:%S %p') END AS sent_at
  FROM campaign_outbox
),
d AS (
  SELECT day, r.ts, epoch_us(CAST(r.ts AS TIMESTAMP)) - epoch_us(CAST(day AS TIMESTAMP)) - epoch_us(sent_at) AS delay
  FROM o LEFT JOIN (SELECT feedback_code, max(ts) AS ts FROM send_response GROUP BY 1) r ON r.feedback_code = o.feedback_code
  WHERE day IS NOT NULL
)
SELECT day, count(*) AS outbox_rows, count(ts) AS answered, avg(delay) / 1e6 AS avg_seconds, median(delay) / 1e6 AS median_seconds, max(delay) / 1e6 AS max_seconds
FROM d GROUP BY day
