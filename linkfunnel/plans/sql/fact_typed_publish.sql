WITH t AS (
  SELECT id, regexp_replace(columns(['cdate', 'v_c_date', 'click_date', 'v_click_date', 'f_click_date', 'feedback_date',
                                     'ctime', 'v_click_time', 'f_click_time', 'feedback_time']), '^\s+|\s+$', '', 'g')
  FROM campaign_fact
),
d AS (
  SELECT id,
    CASE WHEN regexp_full_match(cdate, '\d{4}-\d\d-\d\d') THEN try_cast(cdate AS DATE) END AS cdate,
    CASE WHEN regexp_full_match(v_c_date, '\d{4}-\d\d-\d\d') THEN try_cast(v_c_date AS DATE) END AS v_c_date,
    CASE WHEN regexp_full_match(click_date, '\d{4}-\d\d-\d\d') THEN try_cast(click_date AS DATE) END AS click_date,
    CASE WHEN regexp_full_match(v_click_date, '\d{4}-\d\d-\d\d') THEN try_cast(v_click_date AS DATE) END AS v_click_date,
    CASE WHEN regexp_full_match(f_click_date, '\d{4}-\d\d-\d\d') THEN try_cast(f_click_date AS DATE) END AS f_click_date,
    CASE WHEN regexp_full_match(feedback_date, '\d{4}-\d\d-\d\d') THEN try_cast(feedback_date AS DATE) END AS feedback_date,
    coalesce(try_strptime(CASE WHEN length(ctime) = 8 THEN ctime END, '%H:%M:%S'), try_strptime(ctime, '%I:%M:%S %p')) AS ctime,
    coalesce(try_strptime(CASE WHEN length(v_click_time) = 8 THEN v_click_time END, '%H:%M:%S'), try_strptime(v_click_time, '%I:%M:%S %p')) AS v_click_time,
    coalesce(try_strptime(CASE WHEN length(f_click_time) = 8 THEN f_click_time END, '%H:%M:%S'), try_strptime(f_click_time, '%I:%M:%S %p')) AS f_click_time,
    coalesce(try_strptime(CASE WHEN length(feedback_time) = 8 THEN feedback_time END, '%H:%M:%S'), try_strptime(feedback_time, '%I:%M:%S %p')) AS feedback_time
  FROM t
)
SELECT id, CAST(date_trunc('month', cdate) AS DATE) AS send_month, cdate, v_c_date, click_date, v_click_date, f_click_date, feedback_date,
  cdate + CAST(ctime AS TIME) AS sent_at, v_click_date + CAST(v_click_time AS TIME) AS video_clicked_at,
  f_click_date + CAST(f_click_time AS TIME) AS form_clicked_at, feedback_date + CAST(feedback_time AS TIME) AS answered_at
FROM d
