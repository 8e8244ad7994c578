SELECT DISTINCT event_id, url, nullif(regexp_extract(url, '^[^/]*/[^/]*/[^/]*/([^?#/]*)', 1), '') AS code FROM click_log
