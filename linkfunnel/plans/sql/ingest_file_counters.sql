WITH taken AS (SELECT * FROM upload_rows WHERE starts_with(filename, 'CUST_') AND suffix(filename, '.csv') AND filename NOT IN (SELECT filename FROM file_manifest WHERE filename IS NOT NULL))
SELECT filename, count(*) FILTER (WHERE coalesce(regexp_full_match(regexp_replace(mobile, '^\s+|\s+$', '', 'g'), '[5-9][0-9]{9}'), false)) AS accepted, count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(mobile, '^\s+|\s+$', '', 'g'), '[5-9][0-9]{9}'), false)) AS rejected
FROM taken GROUP BY filename
