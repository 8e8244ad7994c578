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
g AS (SELECT region, count(*) AS dealer_count FROM dealer_dim GROUP BY region)
SELECT g.region, g.dealer_count,
  (SELECT count(*) FROM f WHERE f.dealer_code IN (SELECT d.dealer_code FROM dealer_dim d WHERE d.region = g.region) AND f.cdate BETWEEN DATE '2024-12-03' AND DATE '2024-12-18') AS video_send_count,
  (SELECT count(*) FROM f WHERE f.dealer_code IN (SELECT d.dealer_code FROM dealer_dim d WHERE d.region = g.region) AND f.v_click_date BETWEEN DATE '2024-12-03' AND DATE '2024-12-18') AS video_click_count,
  (SELECT count(*) FROM f WHERE f.dealer_code IN (SELECT d.dealer_code FROM dealer_dim d WHERE d.region = g.region) AND f.cdate BETWEEN DATE '2024-12-03' AND DATE '2024-12-18') AS total_feedback_sms_sent,
  (SELECT count(*) FROM f WHERE f.dealer_code IN (SELECT d.dealer_code FROM dealer_dim d WHERE d.region = g.region) AND f.f_click_date BETWEEN DATE '2024-12-03' AND DATE '2024-12-18') AS total_feedback_click_count,
  (SELECT count(*) FROM f WHERE f.dealer_code IN (SELECT d.dealer_code FROM dealer_dim d WHERE d.region = g.region) AND f.click_date IS NOT NULL AND f.feedback_date BETWEEN DATE '2024-12-03' AND DATE '2024-12-18') AS feedback_sms_video_count
FROM g
