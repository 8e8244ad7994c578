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
u AS (SELECT * FROM user_territory ORDER BY change_id DESC LIMIT 1),
names AS (SELECT DISTINCT regexp_replace(x, '^\s+|\s+$', '', 'g') AS name FROM (SELECT unnest(string_split(coalesce(region_name, ''), ',')) AS x FROM u) WHERE regexp_replace(x, '^\s+|\s+$', '', 'g') <> ''),
g AS (SELECT DISTINCT region FROM dealer_dim WHERE region IN (SELECT name FROM names))
SELECT g.region,
  (SELECT count(*) FROM f WHERE f.dealer_code IN (SELECT d.dealer_code FROM dealer_dim d WHERE d.region = g.region) AND f.v_c_date IS NOT NULL) AS video_send_count,
  (SELECT count(*) FROM f WHERE f.dealer_code IN (SELECT d.dealer_code FROM dealer_dim d WHERE d.region = g.region) AND f.v_click_date IS NOT NULL) AS video_click_count,
  (SELECT count(*) FROM f WHERE f.dealer_code IN (SELECT d.dealer_code FROM dealer_dim d WHERE d.region = g.region) AND f.click_date IS NOT NULL) AS total_feedback_sms_sent,
  (SELECT count(*) FROM f WHERE f.dealer_code IN (SELECT d.dealer_code FROM dealer_dim d WHERE d.region = g.region) AND f.f_click_date IS NOT NULL) AS total_feedback_click_count,
  (SELECT count(*) FROM f WHERE f.dealer_code IN (SELECT d.dealer_code FROM dealer_dim d WHERE d.region = g.region) AND f.click_date IS NOT NULL AND f.feedback_date IS NOT NULL) AS feedback_sms_video_count
FROM g
