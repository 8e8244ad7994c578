SELECT DISTINCT event_id, ts, url, ip FROM click_log
