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
)
SELECT
  count(*) FILTER (WHERE cdate = DATE '2024-12-18') AS today_video_send_count,
  count(*) FILTER (WHERE cdate BETWEEN DATE '2024-12-16' AND DATE '2024-12-18') AS week_video_send_count,
  count(*) FILTER (WHERE cdate BETWEEN DATE '2024-12-03' AND DATE '2024-12-18') AS last_15_days_video_send_count,
  count(*) FILTER (WHERE month(cdate) = 12 AND year(cdate) = 2024) AS month_video_send_count,
  count(*) FILTER (WHERE click_date = DATE '2024-12-18') AS today_feedback_sms_sent,
  count(*) FILTER (WHERE click_date BETWEEN DATE '2024-12-16' AND DATE '2024-12-18') AS week_feedback_sms_sent,
  count(*) FILTER (WHERE click_date BETWEEN DATE '2024-12-03' AND DATE '2024-12-18') AS last_15_days_feedback_sms_sent,
  count(*) FILTER (WHERE month(click_date) = 12 AND year(click_date) = 2024) AS month_feedback_sms_sent,
  '2024/12/18' AS today_date,
  strftime(DATE '2024-12-18' - CAST(isodow(DATE '2024-12-18') - 1 AS INTEGER), '%Y/%m/%d') AS week_start_date,
  strftime(DATE '2024-12-18' + CAST(7 - isodow(DATE '2024-12-18') AS INTEGER), '%Y/%m/%d') AS week_end_date,
  strftime(DATE '2024-12-18' - 15, '%Y/%m/%d') AS last_15_days_start_date,
  '2024/12/18' AS last_15_days_end_date,
  strftime(date_trunc('month', DATE '2024-12-18'), '%Y/%m/%d') AS month_start_date,
  strftime(last_day(DATE '2024-12-18'), '%Y/%m/%d') AS month_end_date
FROM f
