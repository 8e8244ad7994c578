WITH links AS (SELECT code, CASE WHEN min(r) = 0 THEN 'feedback' ELSE 'video' END AS kind FROM (SELECT feedback_code AS code, 0 AS r FROM campaign_fact UNION ALL SELECT video_code, 1 FROM campaign_fact) WHERE code IS NOT NULL GROUP BY code), ev AS (SELECT DISTINCT event_id, ts, received_at, url, ip, nullif(regexp_extract(url, '^[^/]*/[^/]*/[^/]*/([^?#/]*)', 1), '') AS code FROM click_log)
SELECT l.code, l.kind, count(DISTINCT ev.event_id) AS clicks FROM ev JOIN links l ON ev.code = l.code GROUP BY l.code, l.kind
