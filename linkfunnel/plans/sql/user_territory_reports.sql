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
g AS (SELECT * FROM user_territory u WHERE change_id = (SELECT max(change_id) FROM user_territory v WHERE v.user_id = u.user_id)),
n AS (
  SELECT user_id, 'region' AS kind, regexp_replace(x, '^\s+|\s+$', '', 'g') AS name FROM (SELECT user_id, unnest(string_split(region_name, ',')) AS x FROM g)
  UNION
  SELECT user_id, 'zone' AS kind, regexp_replace(x, '^\s+|\s+$', '', 'g') AS name FROM (SELECT user_id, unnest(string_split(location, ',')) AS x FROM g)
),
d AS (SELECT DISTINCT 'region' AS kind, region AS name, dealer_code FROM dealer_dim UNION SELECT 'zone', zone, dealer_code FROM dealer_dim)
SELECT n.user_id, n.kind, n.name,
  count(*) FILTER (WHERE v_c_date IS NOT NULL) AS video_send_count,
  count(*) FILTER (WHERE v_click_date IS NOT NULL) AS video_click_count,
  count(*) FILTER (WHERE click_date IS NOT NULL) AS total_feedback_sms_sent,
  count(*) FILTER (WHERE f_click_date IS NOT NULL) AS total_feedback_click_count,
  count(*) FILTER (WHERE click_date IS NOT NULL AND feedback_date IS NOT NULL) AS feedback_sms_video_count
FROM n JOIN d ON d.kind = n.kind AND d.name = n.name LEFT JOIN f ON f.dealer_code = d.dealer_code
GROUP BY ALL
