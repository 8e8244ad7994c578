WITH f AS (
  SELECT CAST(date_trunc('week', sent_on) AS DATE) AS send_week, clicked_on, answered_on
  FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(cdate, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(cdate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS sent_on, CASE WHEN regexp_full_match(regexp_replace(f_click_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(f_click_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS clicked_on,
    CASE WHEN regexp_full_match(regexp_replace(feedback_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(feedback_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS answered_on FROM campaign_fact)
  WHERE sent_on <= DATE '2024-12-18'
),
w AS (SELECT send_week, CAST(unnest(range(0, (DATE '2024-12-18' - send_week) // 7 + 1)) AS INTEGER) AS week_no FROM (SELECT DISTINCT send_week FROM f))
SELECT w.send_week, w.week_no, count(*) AS sent,
  count(*) FILTER (WHERE clicked_on < w.send_week + 7 * (w.week_no + 1) AND clicked_on <= DATE '2024-12-18') AS clicked,
  count(*) FILTER (WHERE answered_on < w.send_week + 7 * (w.week_no + 1) AND answered_on <= DATE '2024-12-18') AS answered,
  count(*) FILTER (WHERE clicked_on < w.send_week + 7 * (w.week_no + 1) AND clicked_on <= DATE '2024-12-18') / count(*) AS click_rate
FROM w JOIN f ON f.send_week = w.send_week GROUP BY w.send_week, w.week_no
