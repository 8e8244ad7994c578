WITH k AS (
  SELECT filename, 'a' AS place, mobile, frame_no FROM upload_rows WHERE regexp_full_match(regexp_replace(mobile, '^\s+|\s+$', '', 'g'), '[5-9][0-9]{9}')
  UNION ALL SELECT filename, 'staged', mobile, frame_no FROM campaign_staging
  UNION ALL SELECT filename, 'waiting', mobile, frame_no FROM campaign_outbox
  UNION ALL SELECT filename, 'sent', mobile, frame_no FROM campaign_fact
),
c AS (
  SELECT filename, coalesce(regexp_replace(mobile, '^\s+|\s+$', '', 'g'), '') AS phone, coalesce(frame_no, '') AS frame,
    count(*) FILTER (place = 'a') AS a, count(*) FILTER (place = 'staged') AS s, count(*) FILTER (place = 'waiting') AS w, count(*) FILTER (place = 'sent') AS f
  FROM k GROUP BY ALL
)
SELECT u.filename, u.filename IN (SELECT filename FROM file_manifest) AS loaded,
  coalesce(sum(a), 0)::BIGINT AS accepted, coalesce(sum(s), 0)::BIGINT AS staged, coalesce(sum(w), 0)::BIGINT AS waiting, coalesce(sum(f), 0)::BIGINT AS sent,
  coalesce(sum(greatest(a - s - w - f, 0)), 0)::BIGINT AS missing, coalesce(sum(greatest(s + w + f - a, 0)), 0)::BIGINT AS surplus
FROM (SELECT DISTINCT filename FROM upload_rows) u LEFT JOIN c ON c.filename = u.filename GROUP BY u.filename
