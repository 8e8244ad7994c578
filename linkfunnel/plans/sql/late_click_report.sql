WITH ev AS (SELECT DISTINCT event_id, ts, received_at, url, ip, nullif(regexp_extract(url, '^[^/]*/[^/]*/[^/]*/([^?#/]*)', 1), '') AS code FROM click_log)
SELECT CAST(ts AS DATE) AS day, count(*) AS events,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 172800000000) AS late_events,
  max((epoch_us(received_at) - epoch_us(ts)) / 3600000000.0) AS max_delay_hours
FROM ev GROUP BY 1
