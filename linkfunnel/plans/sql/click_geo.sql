WITH x AS (SELECT DISTINCT event_id, regexp_replace(ip, '^::ffff:', '') AS ip_clean FROM click_log)
SELECT x.event_id, x.ip_clean, coalesce(nullif(r.city, ''), 'Unknown') AS city, coalesce(nullif(r.state, ''), 'Unknown') AS state, coalesce(nullif(r.country, ''), 'Unknown') AS country
FROM x LEFT JOIN ip_ranges r ON CASE WHEN regexp_matches(x.ip_clean, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$') AND TRY_CAST(regexp_extract(x.ip_clean, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 1) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(x.ip_clean, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 2) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(x.ip_clean, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 3) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(x.ip_clean, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 4) AS BIGINT) <= 255 THEN TRY_CAST(regexp_extract(x.ip_clean, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 1) AS BIGINT) * 16777216 + TRY_CAST(regexp_extract(x.ip_clean, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 2) AS BIGINT) * 65536 + TRY_CAST(regexp_extract(x.ip_clean, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 3) AS BIGINT) * 256 + TRY_CAST(regexp_extract(x.ip_clean, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 4) AS BIGINT) END BETWEEN r.start_ip AND r.end_ip
