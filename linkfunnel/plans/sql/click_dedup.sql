SELECT DISTINCT event_id, ts, received_at, url, ip FROM click_log
