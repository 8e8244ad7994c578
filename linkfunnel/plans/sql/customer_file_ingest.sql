WITH taken AS (SELECT * FROM upload_rows WHERE starts_with(filename, 'CUST_') AND suffix(filename, '.csv') AND filename NOT IN (SELECT filename FROM file_manifest WHERE filename IS NOT NULL))
SELECT filename, line_no, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS cust_name,
  regexp_replace(mobile, '^\s+|\s+$', '', 'g') AS mobile, frame_no, dealer_code, model_name
FROM taken WHERE coalesce(regexp_full_match(regexp_replace(mobile, '^\s+|\s+$', '', 'g'), '[5-9][0-9]{9}'), false)
