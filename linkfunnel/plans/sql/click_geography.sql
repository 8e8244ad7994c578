WITH links AS (SELECT code, CASE WHEN min(r) = 0 THEN 'feedback' ELSE 'video' END AS kind FROM (SELECT feedback_code AS code, 0 AS r FROM campaign_fact UNION ALL SELECT video_code, 1 FROM campaign_fact) WHERE code IS NOT NULL GROUP BY code), ev AS (SELECT DISTINCT event_id, ts, received_at, url, ip, nullif(regexp_extract(url, '^[^/]*/[^/]*/[^/]*/([^?#/]*)', 1), '') AS code FROM click_log),
x AS (SELECT ev.event_id, regexp_replace(ev.ip, '^::ffff:', '') AS ip_clean FROM ev JOIN links l ON ev.code = l.code)
SELECT coalesce(nullif(r.state, ''), 'Unknown') AS state, coalesce(nullif(r.country, ''), 'Unknown') AS country, count(DISTINCT x.event_id) AS clicks
FROM x LEFT JOIN ip_ranges r ON CASE WHEN regexp_matches(x.ip_clean, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$') AND TRY_CAST(regexp_extract(x.ip_clean, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 1) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(x.ip_clean, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 2) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(x.ip_clean, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 3) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(x.ip_clean, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 4) AS BIGINT) <= 255 THEN TRY_CAST(regexp_extract(x.ip_clean, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 1) AS BIGINT) * 16777216 + TRY_CAST(regexp_extract(x.ip_clean, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 2) AS BIGINT) * 65536 + TRY_CAST(regexp_extract(x.ip_clean, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 3) AS BIGINT) * 256 + TRY_CAST(regexp_extract(x.ip_clean, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 4) AS BIGINT) END BETWEEN r.start_ip AND r.end_ip GROUP BY 1, 2
