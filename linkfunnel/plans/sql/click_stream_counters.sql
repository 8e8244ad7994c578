WITH links AS (SELECT code, CASE WHEN min(r) = 0 THEN 'feedback' ELSE 'video' END AS kind FROM (SELECT feedback_code AS code, 0 AS r FROM campaign_fact UNION ALL SELECT video_code, 1 FROM campaign_fact) WHERE code IS NOT NULL GROUP BY code), ev AS (SELECT DISTINCT event_id, ts, received_at, url, ip, nullif(regexp_extract(url, '^[^/]*/[^/]*/[^/]*/([^?#/]*)', 1), '') AS code FROM click_log),
fs AS (
  SELECT l.code, count(DISTINCT ev.event_id) AS n, arg_max(struct_pack(ts := ev.ts, ip := regexp_replace(ev.ip, '^::ffff:', '')), struct_pack(a := ev.ts, b := ev.event_id)) AS w
  FROM ev JOIN links l ON ev.code = l.code WHERE l.kind = 'feedback' GROUP BY l.code
),
fg AS (
  SELECT s.code, s.n, strftime(s.w.ts, '%Y-%m-%d') AS d, strftime(s.w.ts, '%H:%M:%S') AS t,
    coalesce(nullif(r.city, ''), 'Unknown') AS city, coalesce(nullif(r.state, ''), 'Unknown') AS state, coalesce(nullif(r.country, ''), 'Unknown') AS country
  FROM fs s LEFT JOIN ip_ranges r ON CASE WHEN regexp_matches(s.w.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$') AND TRY_CAST(regexp_extract(s.w.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 1) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(s.w.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 2) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(s.w.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 3) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(s.w.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 4) AS BIGINT) <= 255 THEN TRY_CAST(regexp_extract(s.w.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 1) AS BIGINT) * 16777216 + TRY_CAST(regexp_extract(s.w.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 2) AS BIGINT) * 65536 + TRY_CAST(regexp_extract(s.w.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 3) AS BIGINT) * 256 + TRY_CAST(regexp_extract(s.w.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 4) AS BIGINT) END BETWEEN r.start_ip AND r.end_ip
),
vs AS (
  SELECT l.code, count(DISTINCT ev.event_id) AS n, arg_max(struct_pack(ts := ev.ts, ip := regexp_replace(ev.ip, '^::ffff:', '')), struct_pack(a := ev.ts, b := ev.event_id)) AS w
  FROM ev JOIN links l ON ev.code = l.code WHERE l.kind = 'video' GROUP BY l.code
),
vg AS (
  SELECT s.code, s.n, strftime(s.w.ts, '%Y-%m-%d') AS d, strftime(s.w.ts, '%H:%M:%S') AS t,
    coalesce(nullif(r.city, ''), 'Unknown') AS city, coalesce(nullif(r.state, ''), 'Unknown') AS state, coalesce(nullif(r.country, ''), 'Unknown') AS country
  FROM vs s LEFT JOIN ip_ranges r ON CASE WHEN regexp_matches(s.w.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$') AND TRY_CAST(regexp_extract(s.w.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 1) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(s.w.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 2) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(s.w.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 3) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(s.w.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 4) AS BIGINT) <= 255 THEN TRY_CAST(regexp_extract(s.w.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 1) AS BIGINT) * 16777216 + TRY_CAST(regexp_extract(s.w.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 2) AS BIGINT) * 65536 + TRY_CAST(regexp_extract(s.w.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 3) AS BIGINT) * 256 + TRY_CAST(regexp_extract(s.w.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 4) AS BIGINT) END BETWEEN r.start_ip AND r.end_ip
)
SELECT c.id,
  c.feedback_count + coalesce(fg.n, 0) AS feedback_count,
  CASE WHEN fg.code IS NULL THEN c.f_click_date ELSE fg.d END AS f_click_date,
  CASE WHEN fg.code IS NULL THEN c.f_click_time ELSE fg.t END AS f_click_time,
  CASE WHEN fg.code IS NULL THEN c.feedback_click_city ELSE fg.city END AS feedback_click_city,
  CASE WHEN fg.code IS NULL THEN c.feedback_click_state ELSE fg.state END AS feedback_click_state,
  CASE WHEN fg.code IS NULL THEN c.feedback_click_country ELSE fg.country END AS feedback_click_country,
  c.video_count + coalesce(vg.n, 0) AS video_count,
  CASE WHEN vg.code IS NULL THEN c.v_click_date ELSE vg.d END AS v_click_date,
  CASE WHEN vg.code IS NULL THEN c.v_click_time ELSE vg.t END AS v_click_time,
  CASE WHEN vg.code IS NULL THEN c.video_click_city ELSE vg.city END AS video_click_city,
  CASE WHEN vg.code IS NULL THEN c.video_click_state ELSE vg.state END AS video_click_state,
  CASE WHEN vg.code IS NULL THEN c.video_click_country ELSE vg.country END AS video_click_country
FROM campaign_fact c
LEFT JOIN fg ON c.feedback_code = fg.code
LEFT JOIN vg ON c.video_code = vg.code
