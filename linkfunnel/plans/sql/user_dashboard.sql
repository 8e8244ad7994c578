WITH f AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(regexp_replace(cdate, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(cdate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS cdate,
    CASE WHEN regexp_full_match(regexp_replace(v_c_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(v_c_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS v_c_date,
    CASE WHEN regexp_full_match(regexp_replace(v_click_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(v_click_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS v_click_date,
    CASE WHEN regexp_full_match(regexp_replace(f_click_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(f_click_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS f_click_date,
    CASE WHEN regexp_full_match(regexp_replace(click_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(click_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS click_date,
    CASE WHEN regexp_full_match(regexp_replace(feedback_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(feedback_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS feedback_date
  )
  FROM campaign_fact
),
k AS (SELECT * FROM f WHERE dealer_code IN (SELECT dealer_code FROM dealer_dim))
SELECT
  count(v_c_date) AS total_video_send_count,
  count(click_date) AS total_feedback_sms_sent,
  count(*) FILTER (WHERE v_c_date = DATE '2024-12-18') AS today_video_send_count,
  count(*) FILTER (WHERE click_date = DATE '2024-12-18') AS today_feedback_sms_sent,
  count(*) FILTER (WHERE date_trunc('week', v_c_date) = DATE '2024-12-16' AND year(v_c_date) = 2024) AS week_video_send_count,
  count(*) FILTER (WHERE date_trunc('week', click_date) = DATE '2024-12-16' AND year(click_date) = 2024) AS week_feedback_sms_sent,
  count(*) FILTER (WHERE v_c_date >= DATE '2024-12-03') AS last_15_days_video_send_count,
  count(*) FILTER (WHERE click_date >= DATE '2024-12-03') AS last_15_days_feedback_sms_sent,
  count(*) FILTER (WHERE month(v_c_date) = 12 AND year(v_c_date) = 2024) AS month_video_send_count,
  count(*) FILTER (WHERE month(click_date) = 12 AND year(click_date) = 2024) AS month_feedback_sms_sent
FROM k
