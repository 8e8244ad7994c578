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
p AS (SELECT DISTINCT region, dealer_code FROM dealer_dim WHERE region IS NOT NULL),
t AS (SELECT p.region, f.* FROM f JOIN p ON f.dealer_code = p.dealer_code),
e AS (
  SELECT region, date_trunc('month', cdate)::DATE AS month, 0 AS m FROM t WHERE cdate IS NOT NULL
  UNION ALL SELECT region, date_trunc('month', v_click_date)::DATE, 1 FROM t WHERE v_click_date IS NOT NULL
  UNION ALL SELECT region, date_trunc('month', f_click_date)::DATE, 2 FROM t WHERE f_click_date IS NOT NULL
  UNION ALL SELECT region, date_trunc('month', feedback_date)::DATE, 3 FROM t WHERE feedback_date IS NOT NULL AND click_date IS NOT NULL
)
SELECT region, month,
  count(*) FILTER (WHERE m = 0) AS video_send_count,
  count(*) FILTER (WHERE m = 1) AS video_click_count,
  count(*) FILTER (WHERE m = 2) AS total_feedback_click_count,
  count(*) FILTER (WHERE m = 3) AS feedback_sms_video_count
FROM e GROUP BY region, month
