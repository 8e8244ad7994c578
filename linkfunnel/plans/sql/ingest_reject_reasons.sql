WITH taken AS (SELECT * FROM upload_rows WHERE starts_with(filename, 'CUST_') AND suffix(filename, '.csv') AND filename NOT IN (SELECT filename FROM file_manifest WHERE filename IS NOT NULL))
SELECT reason, count(*) AS rows FROM (SELECT CASE WHEN regexp_replace(mobile, '^\s+|\s+$', '', 'g') IS NULL OR regexp_replace(mobile, '^\s+|\s+$', '', 'g') = '' THEN 'blank' WHEN regexp_matches(regexp_replace(mobile, '^\s+|\s+$', '', 'g'), '[^0-9]') THEN 'non_digit' WHEN length(regexp_replace(mobile, '^\s+|\s+$', '', 'g')) <> 10 THEN 'length' WHEN regexp_matches(regexp_replace(mobile, '^\s+|\s+$', '', 'g'), '^[0-4]') THEN 'first_digit' END AS reason FROM taken) WHERE reason IS NOT NULL GROUP BY reason
